"""Purchase metrics per traffic medium: by month, by week, and by device and country.

Each report needs one partial aggregation and one shuffle of rows at the report's grain.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.events.selection import purchases
from tillbook.functions.days import month_start
from tillbook.functions.measures import coalesce_not_set
from tillbook.functions.money import sum_to_cents
from tillbook.functions.nested import total_items


def medium() -> Column:
    """Return the traffic medium grouping column, defaulting to the ``NOT_SET`` placeholder."""
    return coalesce_not_set("traffic_source_medium").alias("traffic_source_medium")


def month_and_medium() -> list[Column]:
    """Return the grouping columns that define the grain of the monthly report."""
    return [month_start("event_date").alias("report_month"), medium()]


def report_metrics() -> list[Column]:
    """Return aggregates for total value, item count, purchase count and average basket size."""
    item_count = F.sum("total_items")
    purchase_count = F.count("*")
    return [
        sum_to_cents("event_value_in_usd").alias("purchased_value_usd"),
        item_count.alias("total_purchased_items"),
        purchase_count.alias("total_purchases"),
        F.round(F.try_divide(item_count, purchase_count), 2).alias(
            "avg_items_per_purchase"
        ),
    ]


def report_sort_order() -> list[Column]:
    """Return the sort keys: month and value descending (nulls last), then medium to break ties."""
    return [
        F.desc("report_month"),
        F.desc("purchased_value_usd"),
        F.asc("traffic_source_medium"),
    ]


def monthly_report(facts: DataFrame) -> DataFrame:
    """Aggregate batch or streaming facts into report metrics per month and medium."""
    return facts.groupBy(*month_and_medium()).agg(*report_metrics())


def build_weekly_report(
    facts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate metrics per week (starting Monday) and medium over an inclusive date range."""
    facts_in_range = facts.filter(F.col("event_date").between(start_date, end_date))
    week = F.trunc("event_date", "week").alias("week_start")
    return facts_in_range.groupBy(week, medium()).agg(*report_metrics())


def device_country_report(events: DataFrame) -> DataFrame:
    """Aggregate monthly metrics per medium, device category and country."""
    facts = purchases(events).withColumn("total_items", total_items())
    return facts.groupBy(
        *month_and_medium(),
        coalesce_not_set("device.category").alias("device_category"),
        coalesce_not_set("geo.country").alias("country"),
    ).agg(*report_metrics())
