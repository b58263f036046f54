"""Flatten purchase events into facts, line items and orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.columns import SESSION
from tillbook.events.selection import (
    DELETION_MARKER,
    PURCHASE,
    event_name_in,
    purchases,
    filter_not_deleted,
)
from tillbook.functions.days import parse_day
from tillbook.functions.measures import NOT_SET, nulls_last
from tillbook.functions.nested import (
    has_quantities,
    param_count,
    session_id,
    total_items,
)
from tillbook.scratch import materialize
from tillbook.warehouse.specs import FACTS

# Columns taken from an order's earliest purchase event.
ORDER_COLUMNS = (
    "event_date",
    "traffic_source_medium",
    "user_pseudo_id",
    "event_value_in_usd",
    "event_timestamp",
)


def flatten_purchases_for_audit(
    events: DataFrame, marker: str = DELETION_MARKER, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten all non-deleted purchase events, including invalid ones, for load auditing.

    Besides the fact columns and those in ``keep``, each row has the raw date string ``day_text``
    (``event_date`` is null if it is invalid) and a ``repeated_session`` flag.
    """
    return filter_not_deleted(events.filter(event_name_in(PURCHASE)), marker).select(
        parse_day("event_date").alias("event_date"),
        "traffic_source_medium",
        "user_pseudo_id",
        session_id().alias("ga_session_id"),
        "event_value_in_usd",
        "event_timestamp",
        total_items().alias("total_items"),
        F.col("event_date").alias("day_text"),
        (param_count(SESSION) > 1).alias("repeated_session"),
        *keep,
    )


def loadable(flattened: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the fact and ``keep`` columns of flattened purchases that have a valid date."""
    return flattened.filter("event_date IS NOT NULL").select(*FACTS.columns, *keep)


def purchase_facts(
    events: DataFrame, marker: str = DELETION_MARKER, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one fact row per purchase event, without shuffling or deduplicating."""
    return loadable(flatten_purchases_for_audit(events, marker, keep), keep)


def item_lines(events: DataFrame) -> DataFrame:
    """Explode each purchase's items array into one row per line item.

    ``units`` sums to the purchase's item total: a null quantity counts as 1 only if all of the
    purchase's quantities are null. ``first_listing`` flags an item's first line in the purchase.
    """
    item_arrays = purchases(events).select(
        "event_date",
        "traffic_source_medium",
        "user_pseudo_id",
        "event_timestamp",
        F.col("items.item_id").alias("ids"),
        F.col("items.item_category").alias("categories"),
        F.col("items.quantity").alias("quantities"),
        F.col("items.price_in_usd").alias("prices"),
        F.when(has_quantities(), 0).otherwise(1).alias("default_units"),
    )
    quantity = F.get("quantities", "index")
    units = F.coalesce(quantity, "default_units")
    position = F.col("index") + 1
    return item_arrays.select(
        "*", F.posexplode("ids").alias("index", "item_id")
    ).select(
        "event_date",
        "traffic_source_medium",
        "user_pseudo_id",
        "event_timestamp",
        position.alias("item_position"),
        "item_id",
        F.get("categories", "index").alias("item_category"),
        quantity.alias("quantity"),
        units.alias("units"),
        (units * F.get("prices", "index")).alias("line_value_usd"),
        (F.array_position("ids", F.col("item_id")) == position).alias("first_listing"),
    )


def order_id() -> Column:
    """Return the event's transaction ID, or null if it is empty or a placeholder."""
    transaction_id = F.col("ecommerce.transaction_id")
    return F.when(~transaction_id.isin("", NOT_SET), transaction_id)


def purchases_with_transaction_id(events: DataFrame) -> DataFrame:
    """Return purchases with their transaction ID, materialized to avoid rescanning the events."""
    projected = purchases(events).select(
        "ecommerce.transaction_id",
        *ORDER_COLUMNS,
        order_id().isNotNull().alias("identified"),
    )
    return materialize(projected, "orders")


def deduplicate_orders(purchases_df: DataFrame) -> DataFrame:
    """Keep the earliest purchase per order, with the order's row count in ``copies``.

    Expects the output of ``purchases_with_transaction_id``. A purchase without a valid
    transaction ID is treated as a separate order and skips the shuffle.
    """
    sort_key = nulls_last(
        "event_timestamp",
        "event_value_in_usd",
        "event_date",
        "user_pseudo_id",
        "traffic_source_medium",
    )
    with_id = (
        purchases_df.filter("identified")
        .groupBy("transaction_id")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .select(
            "transaction_id", *(f"first.{name}" for name in ORDER_COLUMNS), "copies"
        )
    )
    without_id = (
        purchases_df.filter("NOT identified")
        .drop("identified")
        .withColumn("copies", F.lit(1))
    )
    return with_id.unionByName(without_id)
