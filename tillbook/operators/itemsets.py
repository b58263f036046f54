"""Frequent itemset mining with a size limit, extending frequent prefixes one item at a time.

MLlib's FP-growth has no size limit, so it would enumerate every subset of a large, frequent
basket. Here an itemset is extended only if it is frequent, and only by items that are frequent
together with its prefix. Identical baskets are processed once, with a weight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.scratch import materialize


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Find itemsets of up to ``max_size`` items that occur in at least ``min_count`` baskets.

    ``baskets`` is a materialized table of ``items`` (a sorted array without duplicates) and
    ``weight`` (the number of identical baskets). Returns each sorted ``item_set`` and its ``count``.
    """
    empty_set = F.slice("items", 1, 0)
    projections = baskets.select(
        empty_set.alias("prefix"), F.col("items").alias("rest"), "weight"
    )
    level = itemsets = _filter_frequent(_candidates(projections), min_count)
    for size in range(2, max_size + 1):
        if level.isEmpty():
            break
        if size == 2:
            # Every frequent item extends the empty prefix, which is too many to collect in one row.
            frequent_items = level.select("item")
            projections = _extend_prefixes(
                _generate_candidates(projections).join(frequent_items, "item", "semi")
            )
            candidates = _candidates(projections).join(frequent_items, "item", "semi")
        else:
            projections = _extend_prefixes(
                _generate_candidates(_prune_branches(projections, level))
            )
            candidates = _candidates(projections)
        level = _filter_frequent(candidates, min_count)
        itemsets = itemsets.unionByName(level)
    return itemsets.select(_extended_prefix().alias("item_set"), "count")


def _extended_prefix() -> Column:
    return F.concat("prefix", F.array("item"))


def _candidates(projections: DataFrame) -> DataFrame:
    return projections.select("prefix", F.explode("rest").alias("item"), "weight")


def _filter_frequent(candidates: DataFrame, min_count: int) -> DataFrame:
    """Return the (prefix, item) pairs with a support count of at least ``min_count``.

    The result is materialized so that Spark broadcasts it only if its actual size allows.
    Otherwise both sides are shuffled, which lets adaptive execution split a skewed prefix.
    """
    counts = candidates.groupBy("prefix", "item").agg(F.sum("weight").alias("count"))
    return materialize(counts.filter(F.col("count") >= min_count), "item-sets")


def _prune_branches(projections: DataFrame, level: DataFrame) -> DataFrame:
    """Filter ``rest`` to the items that are frequent together with the prefix."""
    extensions = level.groupBy("prefix").agg(F.collect_list("item").alias("followers"))
    matched = projections.join(materialize(extensions, "followers"), "prefix")
    return matched.withColumn("rest", F.array_intersect("rest", "followers"))


def _generate_candidates(projections: DataFrame) -> DataFrame:
    """Return one row per item that can extend a prefix, with its position in ``rest``."""
    return projections.filter(F.array_size("rest") > 1).select(
        "prefix", "rest", "weight", F.posexplode("rest").alias("position", "item")
    )


def _extend_prefixes(candidates: DataFrame) -> DataFrame:
    """Append each candidate item to its prefix and keep the items after it as the new ``rest``."""
    suffix = F.slice("rest", F.col("position") + 2, F.array_size("rest"))
    return candidates.select(
        _extended_prefix().alias("prefix"), suffix.alias("rest"), "weight"
    )
