"""Append-only ledger tables, which let each micro-batch write only its deltas.

A row's current state is the sum of the table's ``summed`` columns, grouped by all other columns.
A row is retracted by a reversal entry with negated amounts, and compaction merges each row's
entries into one.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.warehouse.specs import TableSpec


def compute_net_balances(entries_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Sum ledger entries per key, dropping rows whose amounts all net to zero."""
    group_keys = [name for name in entries_df.columns if name not in spec.summed]
    totals_df = entries_df.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in spec.summed)
    )
    return totals_df.filter(reduce(or_, (F.col(name) != 0 for name in spec.summed)))


def build_reversal_entries(entries_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Negate the ``summed`` columns to produce entries that cancel the given ones."""
    return entries_df.withColumns({name: -F.col(name) for name in spec.summed})
