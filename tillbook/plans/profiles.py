"""Visitor profiles, updated incrementally from new shards.

Counts, sums, minima and maxima are merged into the existing row. Distinct session counts are not
additive, so counted sessions are tracked in a separate table, one row each, with no per-user limit.

An update first writes its shards and new sessions under an update ID, then commits the profiles
with that ID as the batch ID. Rows with an uncommitted ID are ignored, so an update is atomic
wherever it is interrupted.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.columns import SESSION, USER
from tillbook.events.selection import (
    DELETION_MARKER,
    PURCHASE,
    event_name_in,
    visitor_events,
)
from tillbook.functions import money
from tillbook.functions.days import day_in, month_start, utc_day
from tillbook.functions.measures import coalesce_not_set
from tillbook.functions.nested import session_id
from tillbook.operators.joins import split_by_key_bitmap
from tillbook.scratch import workspace
from tillbook.sources.shards import SUFFIX_COLUMN
from tillbook.warehouse.catalog import Warehouse
from tillbook.warehouse.specs import (
    PROFILED_SESSIONS,
    PROFILED_SHARDS,
    VISITOR_PROFILES,
)


def read_profiles(warehouse: Warehouse) -> DataFrame:
    """Read the profiles, excluding the internal columns used for incremental updates."""
    return warehouse.table(VISITOR_PROFILES).read().drop("amount", "last_month")


def update_profiles(
    warehouse: Warehouse, events: DataFrame, deletion_marker: str = DELETION_MARKER
) -> list[str]:
    """Merge the unprocessed shards in ``events`` into the profiles and return their suffixes.

    Shards may be replayed or arrive out of order, but each must be complete when first seen.
    Deleted events and events without a user are excluded. The first medium comes from the earliest
    event, with ties broken by the smallest value. Only affected month partitions are rewritten.
    """
    profiles_table, sessions_table = map(
        warehouse.for_writing, (VISITOR_PROFILES, PROFILED_SESSIONS)
    )
    processed_shards, uncommitted_ids = _read_update_history(warehouse)
    new_events_df = events.filter(~F.col(SUFFIX_COLUMN).isin(processed_shards))
    update_id = uuid.uuid4().hex
    with workspace(warehouse.spark) as store:
        shards_df = store(new_events_df.select(SUFFIX_COLUMN).distinct(), "shards")
        suffixes = sorted(row[SUFFIX_COLUMN] for row in shards_df.collect())
        if not suffixes:
            return []
        visits_df = store(_aggregate_visits(new_events_df, deletion_marker), "visits")
        known_sessions_df = sessions_table.read().filter(
            ~F.col("update_id").isin(uncommitted_ids)
        )
        new_sessions_df = store(
            _find_new_sessions(visits_df, known_sessions_df), "sessions"
        )
        affected_df, unaffected_df = split_by_key_bitmap(
            profiles_table.read(), visits_df, [USER]
        )
        affected_df = store(affected_df, "affected")
        merged_df = store(
            _merge_profiles(affected_df, visits_df, new_sessions_df), "profiles"
        )

        warehouse.table(PROFILED_SHARDS).append(
            shards_df.withColumn("update_id", F.lit(update_id))
        )
        sessions_table.append(new_sessions_df.withColumn("update_id", F.lit(update_id)))
        months = profiles_table.days_of(affected_df.unionByName(merged_df))
        unchanged_df = unaffected_df.filter(day_in("last_month", months))
        profiles_table.replace(
            months, unchanged_df.unionByName(merged_df), batch=update_id
        )
    return suffixes


def _read_update_history(warehouse: Warehouse) -> tuple[list[str], list[str]]:
    """Return the shards processed by committed updates and the IDs of uncommitted updates."""
    entries = warehouse.table(PROFILED_SHARDS).read().collect()
    update_ids = {entry.update_id for entry in entries}
    committed_ids = set(filter(warehouse.table(VISITOR_PROFILES).has_batch, update_ids))
    processed_shards = [
        entry[SUFFIX_COLUMN] for entry in entries if entry.update_id in committed_ids
    ]
    return processed_shards, list(update_ids - committed_ids)


def _aggregate_visits(events: DataFrame, deletion_marker: str) -> DataFrame:
    """Aggregate events by user, session and medium. Grouping by medium avoids a sort."""
    medium = coalesce_not_set("traffic_source_medium").alias("first_medium")
    purchase_amount = money.amount(
        F.when(event_name_in(PURCHASE), F.col("event_value_in_usd"))
    )
    return (
        visitor_events(events, deletion_marker)
        .groupBy(USER, session_id().alias(SESSION), medium)
        .agg(
            F.min("event_timestamp").alias("first_timestamp"),
            F.max("event_timestamp").alias("last_timestamp"),
            F.count("*").alias("events"),
            F.count_if(event_name_in(PURCHASE)).alias("purchases"),
            money.total(purchase_amount).alias("amount"),
        )
    )


def _find_new_sessions(visits_df: DataFrame, known_sessions_df: DataFrame) -> DataFrame:
    join_keys = [USER, SESSION]
    month = month_start(utc_day(F.min("first_timestamp")))
    sessions_df = (
        visits_df.dropna(subset=SESSION)
        .groupBy(*join_keys)
        .agg(month.alias("session_month"))
    )
    candidates_df, _ = split_by_key_bitmap(
        known_sessions_df.select(*join_keys), visits_df, join_keys
    )
    return sessions_df.join(candidates_df, join_keys, "anti")


def _merge_profiles(
    profiles_df: DataFrame, visits_df: DataFrame, new_sessions_df: DataFrame
) -> DataFrame:
    """Merge existing profiles with new visits and sessions into one row per user."""
    session_counts_df = new_sessions_df.select(USER, F.lit(1).alias("sessions"))
    increments_df = visits_df.unionByName(session_counts_df, allowMissingColumns=True)
    first_touch = F.when(
        F.col("first_medium").isNotNull(), F.struct("first_timestamp", "first_medium")
    )
    return (
        profiles_df.unionByName(increments_df, allowMissingColumns=True)
        .groupBy(USER)
        .agg(
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
            F.min(first_touch)["first_medium"].alias("first_medium"),
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("events", "sessions", "purchases")
            ),
            money.total("amount").alias("amount"),
        )
        .withColumn("value_usd", money.to_cents("amount"))
        .withColumn("last_month", month_start(utc_day(F.col("last_timestamp"))))
    )
