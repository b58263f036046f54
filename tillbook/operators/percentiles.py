"""Exact percentiles that, unlike ``percentile``, do not need a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.running import with_preceding_aggregates


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the non-null ``count`` and one column per named quantile for each group.

    Quantile q lies at position q * (count - 1) of the sorted values, with linear interpolation
    between adjacent values.
    """
    # The subtotal row holds the group size. Its null value sorts first, so all other rows see it.
    value_counts = (
        rows.filter(F.col(column).isNotNull())
        .groupingSets([[*keys, column], list(keys)], *keys, column)
        .agg(F.count("*").alias("_copies"))
    )
    is_subtotal = F.col(column).isNull()
    ranked = with_preceding_aggregates(
        value_counts,
        keys,
        [column],
        sums={"_below": F.when(~is_subtotal, F.col("_copies"))},
        maxima={"count": F.when(is_subtotal, F.col("_copies"))},
    ).filter(~is_subtotal)

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("_below") <= index, F.col(column)))

    def interpolate(quantile: float) -> Column:
        position = (F.col("count") - 1) * quantile
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return low + (high - low) * (position - F.floor(position))

    return ranked.groupBy(*keys, "count").agg(
        *(interpolate(quantile).alias(name) for name, quantile in quantiles.items())
    )
