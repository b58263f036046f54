"""Summary statistics for the source, fact and report layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.events.selection import DELETION_MARKER, PURCHASE, event_name_in
from tillbook.functions.money import sum_to_cents
from tillbook.operators.joins import combine_summaries


def summarise_source(events: DataFrame) -> DataFrame:
    """Profile all raw purchase events before cleaning. Dates are left as strings."""
    return events.filter(event_name_in(PURCHASE)).agg(
        F.count("*").alias("total_purchase_events"),
        F.count_distinct("user_pseudo_id").alias("distinct_users"),
        F.min("event_date").alias("earliest_date"),
        F.max("event_date").alias("latest_date"),
    )


def summarise_facts(facts: DataFrame, marker: str = DELETION_MARKER) -> DataFrame:
    """Profile the facts: row count, users, date range, null values and leaked deleted rows."""
    return facts.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_pseudo_id").alias("distinct_users"),
        F.min("event_date").alias("earliest_date"),
        F.max("event_date").alias("latest_date"),
        F.count_if(F.col("event_value_in_usd").isNull()).alias("null_value_count"),
        F.count_if(F.col("traffic_source_medium").contains(marker)).alias(
            "deleted_rows_leaked"
        ),
    )


def summarise_days(facts: DataFrame) -> DataFrame:
    """Summarise rows, mediums, value and items per day, to compare before and after a rewrite."""
    return facts.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("traffic_source_medium").alias("distinct_mediums"),
        sum_to_cents("event_value_in_usd").alias("value_usd"),
        F.sum("total_items").alias("item_sum"),
    )


def summarise_report(report: DataFrame) -> DataFrame:
    """Return the report's row count, distinct months and mediums, and grand totals."""
    return report.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("report_month").alias("distinct_months"),
        F.count_distinct("traffic_source_medium").alias("distinct_mediums"),
        sum_to_cents("purchased_value_usd").alias("grand_total_usd"),
        F.sum("total_purchases").alias("grand_total_purchases"),
    )


def validate_layers(
    events: DataFrame,
    facts: DataFrame,
    report: DataFrame,
    marker: str = DELETION_MARKER,
) -> DataFrame:
    """Summarise all three layers in one row; ``counts_match`` compares report and fact counts."""
    source = events.filter(event_name_in(PURCHASE)).agg(
        F.count("*").alias("source_purchase_events")
    )
    layers = combine_summaries(
        source, summarise_facts(facts, marker), summarise_report(report)
    )
    return layers.withColumn(
        "counts_match", F.col("row_count") == F.col("grand_total_purchases")
    )
