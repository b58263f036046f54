"""Item reports: top sellers per medium, conversion funnels and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.events.facts import item_lines
from tillbook.events.selection import (
    CART,
    CHECKOUT,
    ITEM_VIEW,
    PURCHASE,
    REFUND,
    event_name_in,
    purchases,
    filter_not_deleted,
)
from tillbook.functions.measures import NOT_SET
from tillbook.operators.itemsets import find_frequent_itemsets
from tillbook.reports.monthly import month_and_medium
from tillbook.scratch import materialize

# Maps each item funnel column to the event it counts.
ITEM_FUNNEL_STEPS = {
    "views": ITEM_VIEW,
    "carts": CART,
    "checkouts": CHECKOUT,
    "purchases": PURCHASE,
    "refunds": REFUND,
}


def _distinct_item_ids() -> Column:
    """Return an event's distinct item IDs, excluding nulls and the ``NOT_SET`` placeholder."""
    return F.array_except("items.item_id", F.array(F.lit(None), F.lit(NOT_SET)))


def rank_top_items(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` items by units sold per month and medium, with their purchase counts.

    Spark applies the rank limit before the shuffle, so no task receives all rows for a medium.
    """
    totals = (
        item_lines(events)
        .filter(F.col("item_id") != NOT_SET)
        .groupBy(*month_and_medium(), "item_id")
        .agg(
            F.sum("units").alias("units"),
            F.count_if("first_listing").alias("purchases"),
        )
    )
    keys = ["report_month", "traffic_source_medium"]
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("units"), "item_id")
    )
    ranked = totals.select(
        *keys, "item_id", rank.alias("item_rank"), "units", "purchases"
    )
    return ranked.filter(F.col("item_rank") <= top_n)


def build_item_funnel(events: DataFrame) -> DataFrame:
    """Count events per item at each funnel step, and compute conversion and refund rates."""
    item_events = filter_not_deleted(
        events.filter(event_name_in(*ITEM_FUNNEL_STEPS.values()))
    ).select("event_name", F.explode(_distinct_item_ids()).alias("item_id"))
    counts = item_events.groupBy("item_id").agg(
        *(
            F.count_if(event_name_in(event)).alias(name)
            for name, event in ITEM_FUNNEL_STEPS.items()
        )
    )
    return counts.select(
        "*",
        F.try_divide("purchases", "views").alias("purchases_per_view"),
        F.try_divide("refunds", "purchases").alias("refunds_per_purchase"),
    )


def find_items_bought_together(
    events: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets that meet both ``min_support`` and ``min_baskets`` over non-empty baskets."""
    items = F.sort_array(_distinct_item_ids()).alias("items")
    weighted = purchases(events).groupBy(items).agg(F.count("*").alias("weight"))
    baskets = materialize(weighted.filter(F.array_size("items") > 0), "baskets")
    basket_count = baskets.agg(F.sum("weight")).first()[0] or 0
    min_count = max(min_baskets, math.ceil(basket_count * min_support))
    return find_frequent_itemsets(baskets, min_count, max_size).select(
        F.col("item_set").alias("item_ids"),
        F.array_size("item_set").alias("set_size"),
        F.col("count").alias("baskets"),
        F.try_divide("count", F.lit(basket_count)).alias("support"),
    )
