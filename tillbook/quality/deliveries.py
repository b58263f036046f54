"""Audits of source deliveries: daily shards and feed lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.events.selection import PURCHASE, event_name_in, not_deleted
from tillbook.functions.days import parse_day
from tillbook.functions.money import sum_to_cents
from tillbook.operators.calendar import fill_missing_days
from tillbook.sources.feed import parse_lines

FEED_ERROR_TYPES = ("unreadable_lines", "bad_day", "null_user", "negative_value")


def build_shard_calendar(events: DataFrame) -> DataFrame:
    """Return shard presence, volume and late event count for every day in the shard range."""
    # Aggregate on the raw date strings first so that only the few distinct pairs are parsed.
    counts = events.groupBy("shard_suffix", "event_date").agg(
        F.count("*").alias("events"),
        F.count_if(event_name_in(PURCHASE)).alias("purchase_events"),
    )
    parsed = counts.withColumns(
        {"shard_day": parse_day("shard_suffix"), "day": parse_day("event_date")}
    )
    late_count = F.when(F.col("day") < F.col("shard_day"), F.col("events")).otherwise(0)
    shards = (
        parsed.filter("shard_day IS NOT NULL")
        .groupBy("shard_day")
        .agg(
            F.lit(True).alias("present"),
            F.sum("events").alias("events"),
            F.sum("purchase_events").alias("purchase_events"),
            F.sum(late_count).alias("late_events"),
            F.min("day").alias("first_event_date"),
            F.max("day").alias("last_event_date"),
        )
    )
    return fill_missing_days(shards, "shard_day").fillna(False).fillna(0)


def summarise_shard_activity(events: DataFrame) -> DataFrame:
    """Return the event count, distinct users and total value per shard and event name."""
    return events.groupBy("shard_suffix", "event_name").agg(
        F.count("*").alias("events"),
        F.count_distinct("user_pseudo_id").alias("distinct_users"),
        sum_to_cents("event_value_in_usd").alias("value_usd"),
    )


def measure_shard_field_coverage(events: DataFrame) -> DataFrame:
    """Count non-null device and geo values per shard to detect schema changes."""
    return events.groupBy("shard_suffix").agg(
        F.count("*").alias("events"),
        F.count("geo.country").alias("with_country"),
        F.count("device.browser").alias("with_browser"),
        F.count("device.category").alias("with_category"),
    )


def count_line_statuses(lines: DataFrame) -> DataFrame:
    """Count lines per feed file and status: loadable, or the first rejection reason."""
    status = (
        F.when(F.col("defect").isNotNull(), F.col("defect"))
        .when(~F.col("event.event_name").eqNullSafe(PURCHASE), "other_event")
        .when(parse_day("event.event_date").isNull(), "invalid_day")
        .when(~not_deleted("event.traffic_source.medium"), "deleted")
        .otherwise("loadable")
    )
    return (
        parse_lines(lines)
        .groupBy("file_name", status.alias("status"))
        .agg(F.count("*").alias("lines"), F.min("line_id").alias("first_line_id"))
    )


def count_feed_errors(lines: DataFrame) -> DataFrame:
    """Count unreadable lines and purchases that would fail an assertion, per feed file."""
    is_purchase = (F.col("event.event_name") == PURCHASE) & not_deleted(
        "event.traffic_source.medium"
    )
    error_checks = {
        "bad_day": parse_day("event.event_date").isNull(),
        "null_user": F.col("event.user_pseudo_id").isNull(),
        "negative_value": F.col("event.event_value_in_usd") < 0,
    }
    return (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            F.count("defect").alias("unreadable_lines"),
            F.count_if(is_purchase).alias("purchases"),
            *(
                F.count_if(is_purchase & cond).alias(name)
                for name, cond in error_checks.items()
            ),
        )
    )
