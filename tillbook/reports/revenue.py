"""Revenue reports: traffic source rollup, net value after refunds and duplicate order impact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.events.facts import (
    deduplicate_orders,
    order_id,
    purchases_with_transaction_id,
)
from tillbook.events.selection import (
    PURCHASE,
    REFUND,
    event_name_in,
    not_deleted,
    purchases,
)
from tillbook.functions.days import month_start, parse_day
from tillbook.functions.measures import coalesce_not_set
from tillbook.functions.money import amount, negate, sum_to_cents, to_cents, total
from tillbook.operators.projection import select_with_pushdown_barrier
from tillbook.reports.monthly import month_and_medium


def build_source_rollup(events: DataFrame) -> DataFrame:
    """Roll up purchases, buyers and value by month, medium, source and campaign, with subtotals.

    ``depth`` is the number of dimensions a row is grouped by, so 0 is the grand total.
    """
    dimensions = ["report_month", "traffic_source_medium", "source", "campaign"]
    purchase_events = purchases(events).select(
        *month_and_medium(),
        coalesce_not_set("traffic_source.source").alias("source"),
        coalesce_not_set("traffic_source.name").alias("campaign"),
        "user_pseudo_id",
        "event_value_in_usd",
    )
    totals = purchase_events.rollup(*dimensions).agg(
        F.count("*").alias("total_purchases"),
        F.count_distinct("user_pseudo_id").alias("buyers"),
        sum_to_cents("event_value_in_usd").alias("purchased_value_usd"),
    )
    depth = sum(F.col(name).isNotNull().cast("int") for name in dimensions)
    return totals.select(depth.alias("depth"), "*")


def compute_net_value(events: DataFrame) -> DataFrame:
    """Compute monthly net value per medium, attributing refunds to each order's first purchase.

    Grouping sets avoid a join between purchases and refunds. A single scan yields the gross value
    per month and medium, as well as the refunds and first purchase per order.
    """
    is_relevant = (event_name_in(REFUND) & order_id().isNotNull()) | (
        event_name_in(PURCHASE) & not_deleted()
    )
    flattened = select_with_pushdown_barrier(
        events.filter(event_name_in(PURCHASE, REFUND) & is_relevant),
        "event_name",
        "event_timestamp",
        order_id().alias("order_id"),
        parse_day("event_date").alias("event_date"),
        coalesce_not_set("traffic_source.medium").alias("traffic_source_medium"),
        F.coalesce("event_value_in_usd", F.lit(0.0)).alias("value"),
    )
    sort_key = F.struct("event_timestamp", "event_date", "traffic_source_medium")
    transactions = flattened.filter(
        event_name_in(REFUND) | F.col("event_date").isNotNull()
    ).select(
        "order_id",
        month_start("event_date").alias("month"),
        F.col("traffic_source_medium").alias("medium"),
        F.when(event_name_in(PURCHASE), sort_key).alias("purchase"),
        "value",
    )
    is_refund = F.col("purchase").isNull()
    grouped = transactions.groupingSets(
        [["month", "medium"], ["order_id"]], "month", "medium", "order_id"
    )
    totals = grouped.agg(
        F.min("purchase").alias("first"),
        total(amount(F.when(is_refund, 0.0).otherwise(F.col("value")))).alias("gross"),
        total(amount(F.when(is_refund, F.col("value")).otherwise(0.0))).alias(
            "refunded"
        ),
        F.count_if(is_refund).alias("refunds"),
    )
    is_order_level = F.col("month").isNull()
    gross = F.when(~is_order_level, F.col("gross"))
    refunded = F.when(is_order_level, F.col("refunded"))
    return (
        totals.filter("first IS NOT NULL")
        .select("*", "first.*")
        .groupBy(*month_and_medium())
        .agg(
            to_cents(total(gross)).alias("gross_usd"),
            F.zeroifnull(to_cents(total(refunded))).alias("refunded_usd"),
            to_cents(total(F.coalesce(gross, negate(refunded)))).alias("net_usd"),
            F.sum(F.when(is_order_level, F.col("refunds")).otherwise(0)).alias(
                "refunds"
            ),
        )
    )


def measure_double_counting(events: DataFrame) -> DataFrame:
    """Measure how much duplicate orders inflate each medium's value in the monthly report.

    An order is attributed to the month and medium of its first purchase. Null values count as 0.
    """
    purchase_events = purchases_with_transaction_id(events)
    orders = deduplicate_orders(purchase_events).withColumn("is_order", F.lit(True))
    combined = purchase_events.withColumn("is_order", F.lit(False)).unionByName(
        orders, allowMissingColumns=True
    )

    def sum_weighted_value(purchase_weight: int, order_weight: int) -> Column:
        weight = F.when(F.col("is_order"), order_weight).otherwise(purchase_weight)
        return sum_to_cents(weight * F.zeroifnull("event_value_in_usd"))

    return combined.groupBy(*month_and_medium()).agg(
        F.count_if(~F.col("is_order")).alias("purchases"),
        F.count_if("is_order").alias("orders"),
        sum_weighted_value(1, 0).alias("reported_usd"),
        sum_weighted_value(0, 1).alias("ordered_usd"),
        sum_weighted_value(1, -1).alias("overstated_usd"),
    )
