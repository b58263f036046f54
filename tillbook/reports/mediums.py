"""Traffic medium rankings and trends. Windows run over aggregates, never individual fact rows."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.days import month_start
from tillbook.functions.money import amount, to_cents, total
from tillbook.operators.percentiles import exact_percentiles
from tillbook.reports.monthly import medium, month_and_medium, monthly_report

VALUE_PERCENTILES = {
    "min_usd": 0.0,
    "p50_usd": 0.5,
    "p90_usd": 0.9,
    "p99_usd": 0.99,
    "max_usd": 1.0,
}


def rank_mediums(facts: DataFrame) -> DataFrame:
    """Rank mediums by value and volume within each month, and compute their share of value."""
    by_month = Window.partitionBy("report_month")
    value = F.col("purchased_value_usd")
    return monthly_report(facts.filter("event_date IS NOT NULL")).select(
        "report_month",
        "traffic_source_medium",
        value,
        "total_purchases",
        F.rank().over(by_month.orderBy(value.desc_nulls_last())).alias("value_rank"),
        F.rank().over(by_month.orderBy(F.desc("total_purchases"))).alias("volume_rank"),
        F.try_divide(value, to_cents(total(amount(value), by_month))).alias(
            "value_share"
        ),
    )


def compute_month_over_month(facts: DataFrame) -> DataFrame:
    """Compare consecutive calendar months per medium, even if only one of them has purchases."""
    dated = facts.filter("event_date IS NOT NULL")
    latest_month = dated.agg(month_start(F.max("event_date"))).scalar()
    # Emit each total twice: for its own month, and as the previous total for the next month.
    exploded = monthly_report(dated).withColumn(
        "lag", F.explode(F.array(F.lit(0), F.lit(1)))
    )

    def get_lagged(name: str, lag: int) -> Column:
        return F.coalesce(F.max(F.when(F.col("lag") == lag, F.col(name))), F.lit(0))

    month = F.add_months("report_month", "lag").alias("report_month")
    compared = exploded.groupBy(month, "traffic_source_medium").agg(
        get_lagged("total_purchases", 0).alias("purchases"),
        get_lagged("purchased_value_usd", 0).alias("value_usd"),
        get_lagged("total_purchases", 1).alias("previous_purchases"),
        get_lagged("purchased_value_usd", 1).alias("previous_value_usd"),
    )
    previous = F.col("previous_value_usd")
    growth = F.when(previous > 0, (F.col("value_usd") - previous) / previous)
    return compared.filter(F.col("report_month") <= latest_month).withColumn(
        "value_growth", growth
    )


def compute_daily_trend(facts: DataFrame) -> DataFrame:
    """Return daily value per medium, with rolling 7-day, 28-day and month-to-date totals."""
    daily = (
        facts.filter("event_date IS NOT NULL")
        .groupBy("event_date", medium())
        .agg(
            F.count("*").alias("purchases"),
            total(amount(F.zeroifnull("event_value_in_usd"))).alias("value"),
        )
    )
    by_day = Window.partitionBy("traffic_source_medium").orderBy(
        F.unix_date("event_date")
    )
    by_month = Window.partitionBy("traffic_source_medium", month_start("event_date"))

    def sum_value_over(window: WindowSpec) -> Column:
        return to_cents(total("value", window))

    return daily.select(
        "event_date",
        "traffic_source_medium",
        "purchases",
        to_cents("value").alias("value_usd"),
        sum_value_over(by_day.rangeBetween(-6, 0)).alias("value_7d_usd"),
        sum_value_over(by_day.rangeBetween(-27, 0)).alias("value_28d_usd"),
        sum_value_over(by_month.orderBy("event_date")).alias("value_mtd_usd"),
    )


def compute_value_distribution(facts: DataFrame) -> DataFrame:
    """Compute the exact min, median, p90, p99 and max purchase value per month and medium."""
    values = facts.filter("event_date IS NOT NULL").select(
        *month_and_medium(), "event_value_in_usd"
    )
    keys = ["report_month", "traffic_source_medium"]
    percentiles = exact_percentiles(
        values, keys, "event_value_in_usd", VALUE_PERCENTILES
    )
    return percentiles.withColumnRenamed("count", "valued_purchases")
