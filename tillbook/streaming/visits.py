"""Incremental sessionization of out-of-order events into visits, based on an inactivity gap."""

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.columns import USER
from tillbook.events.selection import PURCHASE, event_name_in, visitor_events
from tillbook.functions.days import DAY_MICROS, MINUTE_MICROS, time_bucket, utc_day
from tillbook.operators.joins import split_by_key_bitmap
from tillbook.scratch import workspace
from tillbook.streaming.runner import StreamJob
from tillbook.warehouse.catalog import Warehouse
from tillbook.warehouse.dated import DatePartitionedTable
from tillbook.warehouse.journal import StreamBatch
from tillbook.warehouse.ledgers import compute_net_balances, build_reversal_entries
from tillbook.warehouse.specs import LIVE_VISITS


def keep_visits(
    events: DataFrame, warehouse: Warehouse, gap_minutes: int = 30
) -> StreamJob:
    """Build a job that maintains the ``live_visits`` ledger.

    A visit ends after more than ``gap_minutes`` of inactivity. Each micro-batch is merged with
    its users' stored visits that are close in time, so a late event can extend a visit or merge
    two into one. Only changed visits are reversed and reinserted.
    """
    gap_micros = gap_minutes * MINUTE_MICROS

    def merge_batch(batch_df: DataFrame, batch_id: StreamBatch) -> None:
        table = warehouse.for_writing(LIVE_VISITS)
        if table.has_batch(batch_id):
            return
        with workspace(batch_df.sparkSession) as materialize:
            partial_visits_df = materialize(
                _aggregate_partial_visits(batch_df, gap_micros), "pieces"
            )
            existing_df = materialize(
                compute_net_balances(
                    _read_adjacent_visits(table, partial_visits_df, gap_micros),
                    LIVE_VISITS,
                ),
                "visits",
            )
            merged_df = _merge_spans(
                existing_df.drop("copies").unionByName(partial_visits_df), gap_micros
            )
            entries_df = merged_df.withColumn("copies", F.lit(1))
            changes_df = entries_df.unionByName(
                build_reversal_entries(existing_df, LIVE_VISITS)
            )
            table.append(compute_net_balances(changes_df, LIVE_VISITS), batch=batch_id)

    visitor_events_df = visitor_events(events).select(
        USER, "event_timestamp", "event_name"
    )
    return StreamJob("visits", visitor_events_df, warehouse, merge_batch)


def read_current_visits(warehouse: Warehouse) -> DataFrame:
    """Return the current state of all visits, including those still open."""
    return compute_net_balances(warehouse.table(LIVE_VISITS).read(), LIVE_VISITS).drop(
        "end_day", "copies"
    )


def _end_day() -> Column:
    return utc_day(F.col("last_timestamp"))


def _aggregate_partial_visits(events: DataFrame, gap_micros: int) -> DataFrame:
    """Aggregate events into one partial visit per user and time bucket.

    Buckets are as wide as the inactivity gap, so a user's events in one bucket always belong to
    the same visit.
    """
    event_timestamp = F.col("event_timestamp")
    return (
        events.groupBy(USER, time_bucket(event_timestamp, gap_micros).alias("slot"))
        .agg(
            F.min(event_timestamp).alias("first_timestamp"),
            F.max(event_timestamp).alias("last_timestamp"),
            F.count("*").alias("events"),
            F.count_if(event_name_in(PURCHASE)).alias("purchases"),
        )
        .drop("slot")
        .withColumn("end_day", _end_day())
    )


def _read_adjacent_visits(
    table: DatePartitionedTable, partial_visits_df: DataFrame, gap_micros: int
) -> DataFrame:
    """Read the batch users' ledger entries that overlap any day within the gap of a partial visit.

    The timestamp predicate is pushed down, so Parquet statistics skip the files of other days.
    """
    lower_bound = F.col("first_timestamp") - gap_micros
    upper_bound = F.col("last_timestamp") + gap_micros
    spanned_days = F.explode(
        F.sequence(
            time_bucket(lower_bound, DAY_MICROS), time_bucket(upper_bound, DAY_MICROS)
        )
    )
    days = sorted(
        row[0] for row in partial_visits_df.select(spanned_days).distinct().collect()
    )
    if not days:
        return table.read_days([])
    consecutive_runs = [
        [day for _, day in run]
        for _, run in groupby(enumerate(days), lambda pair: pair[1] - pair[0])
    ]
    time_ranges = (
        (run[0] * DAY_MICROS, (run[-1] + 1) * DAY_MICROS) for run in consecutive_runs
    )
    overlap_predicate = " OR ".join(
        f"last_timestamp >= {start} AND first_timestamp < {end}"
        for start, end in time_ranges
    )
    candidates_df = table.read().filter(
        F.col("end_day") >= F.date_from_unix_date(F.lit(days[0]))
    )
    matched_df, _ = split_by_key_bitmap(
        candidates_df.filter(overlap_predicate), partial_visits_df, [USER]
    )
    return matched_df


def _merge_spans(spans_df: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each user's time spans that overlap or lie within the inactivity gap of each other."""
    user_window = Window.partitionBy(USER).orderBy("first_timestamp", "last_timestamp")
    max_previous_end = F.max("last_timestamp").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "starts_visit", F.col("first_timestamp") > max_previous_end + gap_micros
        )
        .withColumn("visit", F.count_if("starts_visit").over(user_window))
        .groupBy(USER, "visit")
        .agg(
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("visit")
        .withColumn("end_day", _end_day())
    )
