"""Purchase version history (SCD Type 2) for reproducing metrics from before a restatement.

Original facts, including duplicates, are version 0. Each key's restatements are numbered from 1 in
restatement ID order, and each version is valid until the next one's restatement time. Keys
containing a null never match another row.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.columns import FACT_KEY, VERSION
from tillbook.events.facts import purchase_facts
from tillbook.events.selection import DELETION_MARKER
from tillbook.functions.days import day_in
from tillbook.functions.measures import all_not_null
from tillbook.operators.joins import salted_join, split_by_key_bitmap
from tillbook.operators.running import with_preceding_aggregates
from tillbook.scratch import Store, materialize, workspace
from tillbook.warehouse.catalog import Warehouse
from tillbook.warehouse.specs import FACT_VERSIONS, FACTS


def read_versions(warehouse: Warehouse) -> DataFrame:
    """Read all recorded facts with their ``version``, ``valid_from`` and ``valid_to``."""
    return warehouse.table(FACT_VERSIONS).read().drop(VERSION)


def record_versions(
    warehouse: Warehouse,
    facts: DataFrame,
    restated_events: DataFrame,
    deletion_marker: str = DELETION_MARKER,
) -> None:
    """Record restated purchases as new versions, even if their values are unchanged.

    ``facts`` for dates not yet in the table become version 0, so record restatements before
    upserting them into the facts. Existing partitions are rewritten only if restated. Repeated
    restatements are deduplicated, so batches may be replayed or arrive out of order.
    """
    table = warehouse.for_writing(FACT_VERSIONS)
    flattened_df = purchase_facts(
        restated_events, deletion_marker, [VERSION, "restated_at"]
    )
    with workspace(warehouse.spark) as store:
        incoming_df = store(
            flattened_df.withColumnRenamed("restated_at", "valid_from"), "incoming"
        )
        existing_df = table.read_days(table.days_of(incoming_df))
        new_facts_df = facts.filter(
            ~day_in("event_date", table.days()).eqNullSafe(True)
        )
        originals_df = existing_df.filter("version = 0").select(*FACTS.columns)
        originals_df = originals_df.union(new_facts_df.select(*FACTS.columns))
        prior_restatements_df = existing_df.filter("version > 0").select(
            *incoming_df.columns
        )
        restatements_df = store(
            prior_restatements_df.union(incoming_df).distinct(), "restatements"
        )
        table.overwrite_partitions(
            _build_version_history(originals_df, restatements_df, store)
        )


def facts_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the facts. A naive ``as_of`` is treated as UTC.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. Periods overlap when a higher ID was
    restated before a lower one; the highest version then takes precedence, as in an upsert.
    """
    as_of_utc = as_of.astimezone(UTC).replace(tzinfo=None) if as_of.tzinfo else as_of
    as_of_ts = F.lit(as_of_utc.isoformat()).cast("timestamp_ntz")
    start = F.col("valid_from")
    end = F.col("valid_to")
    active_df = versions.filter(
        (start.isNull() | (start <= as_of_ts)) & (end.isNull() | (as_of_ts < end))
    )
    restated_df = active_df.filter("version > 0")
    max_versions_df = restated_df.groupBy(*FACT_KEY).agg(
        F.max("version").alias("highest")
    )
    candidates_df, unmatched_df = split_by_key_bitmap(
        active_df, restated_df.dropna(subset=FACT_KEY), FACT_KEY
    )
    joined_df = salted_join(
        materialize(candidates_df, "contested"), max_versions_df, FACT_KEY, "left"
    )
    latest_df = joined_df.filter("highest IS NULL OR version = highest")
    return unmatched_df.select(*FACTS.columns).union(latest_df.select(*FACTS.columns))


def _build_version_history(
    originals_df: DataFrame, restatements_df: DataFrame, store: Store
) -> DataFrame:
    """Assign versions and validity periods, joining only originals that may have been restated."""
    has_key = all_not_null(*FACT_KEY)
    keyed_df = restatements_df.filter(has_key)
    key_stats_df = keyed_df.groupBy(*FACT_KEY).agg(
        F.count("*").alias("highest"), F.min_by("valid_from", VERSION).alias("valid_to")
    )
    candidates_df, unchanged_df = split_by_key_bitmap(originals_df, keyed_df, FACT_KEY)
    end_dated_df = salted_join(
        store(candidates_df, "candidates"),
        key_stats_df.drop("highest"),
        FACT_KEY,
        "left",
    )
    initial_df = end_dated_df.unionByName(
        unchanged_df, allowMissingColumns=True
    ).withColumn("version", F.lit(0))
    null_key_df = restatements_df.filter(~has_key).withColumn("version", F.lit(1))
    versioned_df = _assign_version_numbers(
        salted_join(keyed_df, key_stats_df.drop("valid_to"), FACT_KEY)
    )
    return versioned_df.unionByName(
        initial_df.unionByName(null_key_df, allowMissingColumns=True)
    )


def _assign_version_numbers(restatements_df: DataFrame) -> DataFrame:
    """Number each key's versions down from ``highest``, processing hot keys in slices."""
    with_successors_df = with_preceding_aggregates(
        restatements_df.withColumn("latest_first", F.bitwise_not(VERSION)),
        FACT_KEY,
        ["latest_first"],
        sums={"successors": F.lit(1)},
        minima={"successor": F.struct(VERSION, "valid_from")},
    )
    version_columns = {
        "version": F.col("highest") - F.col("successors"),
        "valid_to": F.col("successor.valid_from"),
    }
    return with_successors_df.withColumns(version_columns).select(
        *FACT_VERSIONS.columns
    )
