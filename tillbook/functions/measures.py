"""Labels and sort orders that must be consistent across reports."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report placeholder for a missing medium, source, campaign, device or country.
NOT_SET = "(not set)"

# The z-score for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96


def coalesce_not_set(dimension: Column | str) -> Column:
    """Replace nulls in a dimension with '(not set)', so they group with that literal value."""
    return F.coalesce(dimension, F.lit(NOT_SET))


def all_not_null(*col_names: str) -> Column:
    """Return whether all of the given columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def nulls_last(*col_names: str) -> Column:
    """Build a struct sort key that orders the columns like ``ORDER BY ... NULLS LAST``.

    Taking its ``min`` selects a group's first row with partial aggregation, whereas a window would
    shuffle the whole group to one task.
    """
    fields = []
    for name in col_names:
        fields += [F.col(name).isNull().alias(f"{name}_is_null"), F.col(name)]
    return F.struct(*fields)
