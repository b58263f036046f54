"""A projection that evaluates expensive expressions only once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_with_pushdown_barrier(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and block predicate pushdown so later filters reuse the results.

    The optimizer pushes a filter below a projection by inlining the projected expressions, which
    repeats work such as parsing or array lookups for every row. A generator prevents this. Apply
    filters that should reach the scan before this call, and filters on the new columns after it.
    """
    selected = rows.select(*columns)
    return selected.select(F.inline(F.array(F.struct(*selected.columns))))
