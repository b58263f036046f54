"""Approximate metrics from fixed-size sketches, which avoid shuffling every user or value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.events.selection import (
    PURCHASE,
    event_name_in,
    purchases,
    select_visitor_days,
)
from tillbook.reports.monthly import medium, month_and_medium

# 2^14 HyperLogLog buckets take at most 16 KB and give a standard error of 0.8%.
SKETCH_BITS = 14

# A KLL sketch of this size takes under 100 KB and gives a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4000
QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}

# Pre-merge partial sketches in this many groups so that no single task has to merge them all.
MERGE_GROUPS = 256


def _user_sketch(condition: Column | None = None) -> Column:
    # Hash the IDs because the sketch ignores empty strings, which are valid user IDs.
    hashed = F.xxhash64("user_pseudo_id")
    return F.hll_sketch_agg(
        hashed if condition is None else F.when(condition, hashed), SKETCH_BITS
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def estimate_monthly_users(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct users and buyers per month and medium."""
    return (
        select_visitor_days(events, "traffic_source_medium", "event_name")
        .groupBy(*month_and_medium())
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_estimate(_user_sketch()).alias("approx_users"),
            F.hll_sketch_estimate(_user_sketch(event_name_in(PURCHASE))).alias(
                "approx_buyers"
            ),
        )
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a mergeable HyperLogLog sketch of users per day and medium."""
    return (
        select_visitor_days(events, "traffic_source_medium")
        .groupBy("event_date", medium())
        .agg(F.count("*").alias("events"), _user_sketch().alias("users"))
    )


def estimate_rolling_users(
    sketches: DataFrame, periods: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Estimate distinct users per medium over rolling windows ending on each of its active days."""
    day_offsets = F.sequence(F.lit(0), F.lit(max(periods) - 1))
    exploded = sketches.withColumn("age", F.explode(day_offsets))

    def estimate_users(days: int) -> Column:
        merged = F.hll_union_agg(F.when(F.col("age") < days, F.col("users")))
        return F.hll_sketch_estimate(merged).alias(f"approx_users_{days}d")

    window_end = F.date_add("event_date", "age").alias("event_date")
    return (
        exploded.groupBy(window_end, "traffic_source_medium")
        .agg(
            F.max(F.when(F.col("age") == 0, F.col("events"))).alias("events"),
            *map(estimate_users, periods),
        )
        .filter("events IS NOT NULL")
    )


def estimate_value_quantiles(events: DataFrame) -> DataFrame:
    """Estimate purchase value quantiles per medium, plus an overall row with a null medium."""
    sketch = F.kll_sketch_agg_double("event_value_in_usd", QUANTILE_SKETCH_SIZE)
    partial_sketches = (
        purchases(events)
        .filter("event_value_in_usd IS NOT NULL")
        .groupBy(medium(), _merge_group())
        .agg(sketch.alias("sketch"))
    )
    merged = partial_sketches.rollup("traffic_source_medium").agg(
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    return merged.select(
        "traffic_source_medium",
        F.kll_sketch_get_n_double("sketch").alias("valued_purchases"),
        *(
            F.kll_sketch_get_quantile_double("sketch", F.lit(fraction)).alias(name)
            for name, fraction in QUANTILES.items()
        ),
    )


def find_heavy_users(events: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Find users with at least ``1 / share_denominator`` of all user events, in a single pass.

    The frequent-items sketch never underestimates, so no heavy hitter is missed. It overestimates
    by less than half the threshold, so users below half the threshold are never reported.
    """
    max_tracked = F.lit(8 * share_denominator)
    top_k = F.lit(2 * share_denominator)
    accumulated = F.call_function(
        "approx_top_k_accumulate", F.col("user_pseudo_id"), max_tracked
    )
    combined = F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked)
    partial_sketches = (
        events.filter("user_pseudo_id IS NOT NULL")
        .groupBy(_merge_group())
        .agg(accumulated.alias("sketch"), F.count("*").alias("events"))
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        combined.alias("sketch"), F.sum("events").alias("total_events")
    )
    top_users = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return merged.select(
        F.inline(top_users).alias("user_pseudo_id", "approx_events"), "total_events"
    ).filter(F.col("approx_events") * share_denominator >= F.col("total_events"))
