"""Purchase anomaly detection: duplicate keys, unusual daily volumes and inconsistent baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.columns import FACT_KEY
from tillbook.events.selection import purchases
from tillbook.functions.days import month_start
from tillbook.functions.measures import all_not_null
from tillbook.functions.nested import has_quantities, item_count, total_items
from tillbook.operators.calendar import fill_missing_days
from tillbook.warehouse.specs import FACTS

HALF_CENT = 0.005


def find_duplicate_keys(facts: DataFrame) -> DataFrame:
    """Return the fact keys that occur more than once.

    ``versions`` is 1 for exact duplicates; ``mergeable`` is true if an upsert can match the key.
    """
    return (
        facts.groupBy(*FACTS.columns)
        .count()
        .groupBy(*FACT_KEY)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter("row_count > 1")
        .withColumn("mergeable", all_not_null(*FACT_KEY))
    )


def detect_volume_anomalies(
    facts: DataFrame, baseline_days: int = 28, factor: float = 2.0
) -> DataFrame:
    """Flag days whose purchase count is over ``factor`` times above or below the trailing median.

    Days without purchases count as 0. The first ``baseline_days`` days have no baseline.
    """
    counts_df = facts.filter("event_date IS NOT NULL").groupBy("event_date").count()
    series_df = fill_missing_days(counts_df, "event_date").fillna(0)
    # Explode each daily count to its own date and every later date whose baseline includes it.
    exploded_df = series_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
    )
    prior_count = F.when(F.col("age") > 0, F.col("count"))
    daily_df = exploded_df.groupBy(
        F.date_add("event_date", "age").alias("event_date")
    ).agg(
        F.max(F.when(F.col("age") == 0, F.col("count"))).alias("purchases"),
        F.when(F.count(prior_count) == baseline_days, F.median(prior_count)).alias(
            "baseline"
        ),
    )
    status = (
        F.when(F.col("baseline").isNull(), "unknown")
        .when(F.col("purchases") < F.col("baseline") / factor, "low")
        .when(F.col("purchases") > F.col("baseline") * factor, "high")
        .otherwise("normal")
    )
    return daily_df.filter("purchases IS NOT NULL").withColumn("status", status)


def audit_baskets(events: DataFrame) -> DataFrame:
    """Aggregate purchases by month, quantity completeness and whether value matches the basket."""
    quantity_basis = (
        F.when(item_count() == 0, "no_items")
        .when(~has_quantities(), "item_count")
        .when(F.exists("items.quantity", F.isnull), "partial")
        .otherwise("complete")
    )
    # A null price or quantity propagates to the basket value and the difference.
    line_totals = F.zip_with(
        "items.price_in_usd", "items.quantity", lambda price, quantity: price * quantity
    )
    basket_value = F.aggregate(line_totals, F.lit(0.0), lambda acc, x: acc + x)
    abs_diff = F.when(
        item_count() > 0, F.abs(F.col("event_value_in_usd") - basket_value)
    )
    value_check = F.when(abs_diff < HALF_CENT, "match").when(
        abs_diff >= HALF_CENT, "mismatch"
    )
    audited_df = purchases(events).select(
        month_start("event_date").alias("report_month"),
        quantity_basis.alias("quantity_basis"),
        value_check.otherwise("unknown").alias("value_check"),
        item_count().alias("entries"),
        total_items().alias("units"),
    )
    return audited_df.groupBy("report_month", "quantity_basis", "value_check").agg(
        F.count("*").alias("purchases"),
        F.sum("entries").alias("item_entries"),
        F.sum("units").alias("total_purchased_items"),
    )
