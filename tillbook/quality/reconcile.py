"""Reconciliation between layers to detect stale reports and purchases that were never loaded."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.events.facts import purchase_facts
from tillbook.events.selection import (
    DELETION_MARKER,
    PURCHASE,
    event_name_in,
    not_deleted,
    purchases,
)
from tillbook.functions.days import parse_day
from tillbook.functions.measures import nulls_last
from tillbook.functions.money import amount, to_cents, total
from tillbook.operators.joins import combine_summaries
from tillbook.operators.running import with_preceding_aggregates
from tillbook.warehouse.specs import FACTS

MAX_LOOKBACK_DAYS = 28


def reconcile_report(facts: DataFrame, report: DataFrame) -> DataFrame:
    """Check the report's purchase total against the fact count (null for an empty report)."""
    counts = combine_summaries(
        facts.agg(F.count("*").alias("silver_row_count")),
        report.agg(F.sum("total_purchases").alias("gold_total_purchases")),
    )
    return counts.withColumn(
        "counts_match", F.expr("silver_row_count = gold_total_purchases")
    )


def reconcile_source(
    events: DataFrame,
    facts: DataFrame,
    high_water_mark: date,
    marker: str = DELETION_MARKER,
) -> DataFrame:
    """Count source purchases by load outcome, alongside stored rows, per raw date string."""
    per_day = (
        events.filter(event_name_in(PURCHASE))
        .groupBy("event_date")
        .agg(
            F.count("*").alias("source_purchases"),
            F.count_if(not_deleted(marker=marker)).alias("kept"),
        )
        .withColumn("day", parse_day("event_date"))
    )
    stored = facts.groupBy(F.col("event_date").alias("day")).agg(
        F.count("*").alias("stored")
    )
    day = F.col("day")
    source_count = F.col("source_purchases")
    non_deleted_count = F.col("kept")
    return per_day.join(stored, "day", "left").select(
        "event_date",
        source_count,
        F.when(day.isNull(), source_count).otherwise(0).alias("invalid_day_rows"),
        F.when(day.isNotNull(), source_count - non_deleted_count)
        .otherwise(0)
        .alias("deleted_rows"),
        F.when(day <= high_water_mark, non_deleted_count)
        .otherwise(0)
        .alias("skipped_rows"),
        F.when(day > high_water_mark, non_deleted_count)
        .otherwise(0)
        .alias("loaded_rows"),
        F.coalesce("stored", F.lit(0)).alias("stored_rows"),
    )


def detect_source_drift(
    events: DataFrame, facts: DataFrame, marker: str = DELETION_MARKER
) -> DataFrame:
    """Compare the stored facts with the current source per day to find days to backfill.

    Each side is reduced to a daily row count and sum of row hashes, so only aggregates are
    shuffled. Days corrected by a merge or an erasure also differ, and a backfill would undo
    those corrections.

    Days before the first source shard are ``expired``: the source holds only their late-arriving
    rows, so a backfill would delete the rest. Append those rows instead. Only days with status
    ``differs`` or ``not_loaded`` are safe to backfill.
    """
    shards = events.select("shard_suffix").distinct()
    first_shard_date = (
        shards.agg(F.min(parse_day("shard_suffix"))).first()[0] or date.max
    )

    def compute_daily_checksums(df: DataFrame, prefix: str) -> DataFrame:
        row_hash = F.xxhash64(nulls_last(*FACTS.columns)).cast("decimal(28, 0)")
        return df.groupBy("event_date").agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.sum(row_hash).alias(f"{prefix}_hash"),
        )

    checksums = combine_summaries(
        compute_daily_checksums(purchase_facts(events, marker), "source"),
        compute_daily_checksums(facts, "stored"),
        keys=["event_date"],
    ).fillna(0, ["source_rows", "stored_rows"])
    status = (
        F.when(F.col("event_date") < first_shard_date, "expired")
        .when(F.col("source_rows") == 0, "not_in_source")
        .when(F.col("stored_rows") == 0, "not_loaded")
        .when(
            F.expr("source_rows = stored_rows AND source_hash = stored_hash"), "matches"
        )
        .otherwise("differs")
    )
    return checksums.select(
        "event_date", "source_rows", "stored_rows", status.alias("status")
    )


def missed_purchases(events: DataFrame) -> DataFrame:
    """Summarise the late purchases skipped when loading after every shard, per date and shard.

    ``mark`` is the high-water mark at load time: the latest purchase date in all earlier shards.
    """
    return _filter_behind_high_water_mark(events).select(
        "event_date",
        "shard_suffix",
        "mark",
        F.col("purchases").alias("missed_purchases"),
        to_cents("value").alias("missed_value_usd"),
    )


def compute_lookback_coverage(
    events: DataFrame, max_days: int = MAX_LOOKBACK_DAYS
) -> DataFrame:
    """Summarise recovered and missed late purchases for each lookback from 0 to ``max_days``."""
    lag = F.least(F.datediff("mark", "event_date"), F.lit(max_days + 1)).alias(
        "lookback_days"
    )
    lookbacks = events.sparkSession.range(max_days + 1, numPartitions=1)
    per_lag = (
        _filter_behind_high_water_mark(events)
        .select(lag, "purchases", "value")
        .unionByName(
            lookbacks.selectExpr("int(id) AS lookback_days"), allowMissingColumns=True
        )
        .groupBy("lookback_days")
        .agg(F.sum("purchases").alias("purchases"), total("value").alias("value"))
    )
    # These unpartitioned windows are small: one row per lookback, plus one for all longer lags.
    by_lag = Window.orderBy("lookback_days")
    outcome_windows = {
        "recovered": by_lag.rowsBetween(Window.unboundedPreceding, 0),
        "missed": by_lag.rowsBetween(1, Window.unboundedFollowing),
    }
    metrics = {}
    for outcome, window in outcome_windows.items():
        metrics[f"{outcome}_purchases"] = F.zeroifnull(F.sum("purchases").over(window))
        metrics[f"{outcome}_value_usd"] = F.zeroifnull(to_cents(total("value", window)))
    coverage = per_lag.withColumns(metrics).drop("purchases", "value")
    return coverage.filter(F.col("lookback_days") <= max_days)


def _filter_behind_high_water_mark(events: DataFrame) -> DataFrame:
    deliveries = (
        purchases(events)
        .groupBy("event_date", "shard_suffix")
        .agg(
            F.count("*").alias("purchases"),
            total(amount("event_value_in_usd")).alias("value"),
        )
    )
    # Advance the high-water mark only on a shard's last row, so it only affects later shards.
    max_date = F.max("event_date").over(Window.partitionBy("shard_suffix"))
    new_marks = deliveries.withColumn(
        "new_mark", F.when(F.col("event_date") == max_date, max_date)
    )
    order = ["shard_suffix", "event_date"]
    with_mark = with_preceding_aggregates(
        new_marks, [], order, maxima={"mark": F.col("new_mark")}
    )
    return with_mark.filter("event_date <= mark")
