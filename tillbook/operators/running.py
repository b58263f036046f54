"""Running aggregates over ordered groups of any size.

A window function needs a whole group in one task, so only small groups use one directly. Large
groups are sorted in parallel by their key and order columns, then split into slices. Each slice is
windowed independently, starting from an offset that aggregates the group's preceding slices.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.days import time_bucket
from tillbook.operators.joins import has_key_hash
from tillbook.scratch import materialize

# Maximum number of input rows per window partition.
SLICE_ROWS = 2**14

# Above this many large groups, slice all groups instead of filtering by key hash.
MAX_LISTED_GROUPS = 10_000


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows, partitioned by ``keys`` and sorted by ``order_by``.

    ``sums``, ``maxima`` and ``minima`` map output column names to input expressions. A group's
    first row gets 0 for sums and null for maxima and minima. Rows tied on key and order columns
    are sorted by a single task in nondeterministic order, so pre-aggregate them.
    """
    sums = dict(sums or {})
    agg_specs = {F.sum: sums, F.max: maxima or {}, F.min: minima or {}}
    inputs = {
        name: value for columns in agg_specs.values() for name, value in columns.items()
    }
    aggregates = {
        name: agg_fn(name) for agg_fn, columns in agg_specs.items() for name in columns
    }

    small, large = _split_by_group_size(rows, keys)
    parts = []
    if small is not None:
        parts.append(
            small.withColumns(inputs | {"_slice": F.lit(0), "_place": F.lit(0)})
        )
    if large is not None:
        sliced = _assign_slices(large, keys, order_by).withColumns(inputs)
        parts.append(
            sliced.unionByName(
                _compute_slice_offsets(sliced, keys, aggregates),
                allowMissingColumns=True,
            )
        )
    # An offset row has a null _place, so it sorts first in its slice.
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_place", *order_by)
    return (
        reduce(DataFrame.unionByName, parts)
        .withColumns(_aggregate_preceding_rows(aggregates, slice_window))
        .filter("_place IS NOT NULL")
        .withColumns({name: F.coalesce(name, F.lit(0)) for name in sums})
        .drop("_slice", "_place")
    )


def with_covering_span_sums(
    points: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    duration: int,
) -> DataFrame:
    """For each distinct point, add sums over the spans that share its ``keys`` and contain it.

    Points have an integer ``instant``; spans run from ``start`` to ``start + duration`` inclusive.
    Equivalent to a range join followed by an aggregation, without generating the pairs. Time is
    split into buckets as long as a span, so each span covers the end of one bucket and the start
    of the next. Each bucket is swept with one forward and one backward running total. Nothing is
    subtracted, so a very large amount cannot cause precision loss outside its own span.
    """

    def sweep_position(instant: Column, direction: int) -> Column:
        period = time_bucket(instant, duration + 1).alias("_period")
        return F.struct(
            period, F.lit(direction).alias("_way"), (instant * direction).alias("_at")
        )

    instant, start = F.col("instant"), F.col("start")
    # A span aligned with a bucket is only counted in the forward sweep.
    num_directions = F.when(F.pmod(start, F.lit(duration + 1)) == 0, 1).otherwise(2)
    span_events = spans.select(
        *keys,
        *(amount.alias(name) for name, amount in sums.items()),
        F.inline(
            F.slice(
                F.array(sweep_position(start, 1), sweep_position(start + duration, -1)),
                1,
                num_directions,
            )
        ),
        F.lit(False).alias("_is_point"),
    )
    point_events = points.select(
        "*", F.inline(F.array(sweep_position(instant, 1), sweep_position(instant, -1)))
    )
    sweep = point_events.withColumn("_is_point", F.lit(True)).unionByName(
        span_events, allowMissingColumns=True
    )
    sum_columns = {name: F.col(name) for name in sums}
    totals = with_preceding_aggregates(
        sweep, [*keys, "_period", "_way"], ["_at", "_is_point"], sum_columns
    )
    by_point = totals.filter("_is_point").groupBy(*points.columns)
    return by_point.agg(*(F.sum(name).alias(name) for name in sums))


def _split_by_group_size(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split rows into groups known to fit in one slice and all others. None means no rows."""
    if not keys:
        return None, rows
    materialized = materialize(rows, "groups")
    sizes = (
        materialized.groupBy(F.xxhash64(*keys))
        .count()
        .filter(F.col("count") > SLICE_ROWS)
    )
    large_groups = sizes.orderBy(F.desc("count")).take(MAX_LISTED_GROUPS + 1)
    if not large_groups:
        return materialized, None
    if len(large_groups) > MAX_LISTED_GROUPS:
        return None, materialized
    is_large = has_key_hash(keys, [key_hash for key_hash, _ in large_groups])
    return materialized.filter(~is_large), materialized.filter(is_large)


def _assign_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range partitioning samples its boundaries, so materialize the row IDs before reusing them.
    indexed = rows.orderBy(*keys, *order_by).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    slice_number = F.call_function("div", F.col("_place"), F.lit(SLICE_ROWS))
    return materialize(indexed, "sorted").withColumn("_slice", slice_number)


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return a row aggregating the preceding slices for each slice except a group's first."""
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    return (
        sliced.groupBy(*keys, "_slice")
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregates.items()))
        .withColumn("_rank", F.row_number().over(group_window))
        .withColumns(_aggregate_preceding_rows(aggregates, group_window))
        .filter("_rank > 1")
        .drop("_rank")
    )


def _aggregate_preceding_rows(
    aggregates: Mapping[str, Column], window: WindowSpec
) -> dict[str, Column]:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return {name: agg_expr.over(preceding) for name, agg_expr in aggregates.items()}
