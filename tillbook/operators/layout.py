"""Repartitioning helpers that avoid small files and task skew in partitioned writes."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import row_salt
from tillbook.session import temporary_settings

# Per-file overhead dominates a partitioned write, so even a small one needs all cores.
MAX_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4KB"
}

# Partitions with over 1 / MAX_PARTS of the rows are split, subject to these count and size limits.
MAX_PARTS = 16
MIN_PART_ROWS = 25_000

# The number of rows per value of a partition column.
PartitionSizes = Mapping[Any, int]


def count_rows_per_partition(rows: DataFrame, column: str) -> PartitionSizes:
    """Collect per-partition row counts, which is safe as a write tracks every partition anyway."""
    return dict(rows.groupBy(column).count().collect())


@contextmanager
def grouped_for_writing(
    rows: DataFrame, column: str, sizes: PartitionSizes | None = None
) -> Iterator[DataFrame]:
    """Yield ``rows`` rebalanced by ``column``, to be written inside the ``with`` block.

    A small partition goes to one task and produces one file. Adaptive execution splits a large
    partition by compressed size, which underestimates near-duplicate rows. For rows read directly
    from files, pass ``sizes`` to also split skewed partitions by row count.
    """
    sizes = sizes or {}
    skew_threshold = max(sum(sizes.values()) / MAX_PARTS, 2 * MIN_PART_ROWS)
    salt_counts = [
        F.when(F.col(column).eqNullSafe(value), min(size // MIN_PART_ROWS, MAX_PARTS))
        for value, size in sizes.items()
        if size > skew_threshold
    ]
    if salt_counts:
        salted = rows.withColumn("_part", row_salt(F.coalesce(*salt_counts, F.lit(1))))
        rebalanced = salted.hint("rebalance", column, "_part").drop("_part")
    else:
        rebalanced = rows.hint("rebalance", column)
    with temporary_settings(rows.sparkSession, MAX_PARALLELISM_SETTINGS):
        yield rebalanced


def repartition_for_write(
    rows: DataFrame, column: str, file_counts: PartitionSizes, salt: Column
) -> DataFrame:
    """Repartition so that each value of ``column`` is spread over one task per target file.

    ``salt`` must be a uniformly distributed number that is deterministic across task retries.
    """
    spark = rows.sparkSession
    data_type = rows.schema[column].dataType.simpleString()
    plan = spark.createDataFrame(
        list(
            zip(
                file_counts,
                file_counts.values(),
                accumulate(file_counts.values(), initial=0),
            )
        ),
        f"_value {data_type}, _files INT, _first INT",
    ).coalesce(1)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(
        sum(file_counts.values()), max(shuffle_partitions, *file_counts.values())
    )
    task_id = (F.col("_first") + F.pmod(salt, "_files")) % num_tasks
    # The plan has one row per output partition, so it is small enough to broadcast.
    joined = rows.join(F.broadcast(plan), F.col(column).eqNullSafe(F.col("_value")))
    assigned = joined.withColumn("_task", task_id.cast("int"))
    return assigned.repartitionById(num_tasks, "_task").select(*rows.columns)
