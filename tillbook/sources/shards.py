"""Write raw events partitioned by daily shard and read them back as a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.layout import grouped_for_writing
from tillbook.session import configure_listing_parallelism
from tillbook.sources.declarations import WEB_EVENTS
from tillbook.sources.files import Location
from tillbook.sources.partitions import parse_partition_value

SUFFIX_COLUMN = "shard_suffix"

# Shuffle events only if the output files would otherwise average fewer rows than this.
MIN_FILE_ROWS = 100_000


def write_shards(
    events: DataFrame, root: str, min_file_rows: int = MIN_FILE_ROWS
) -> None:
    """Append events from a file source to the ``root/shard_suffix=<suffix>`` partitions.

    Existing files are not modified. Shuffling full events is the most expensive shuffle in the
    project, so the suffix column is scanned first to check if they are already clustered by shard.
    """
    partition_counts = events.groupBy(SUFFIX_COLUMN, F.spark_partition_id()).count()
    shard_stats = (
        partition_counts.groupBy(SUFFIX_COLUMN)
        .agg(F.sum("count"), F.count("*"))
        .collect()
    )
    rows_per_shard = {suffix: row_count for suffix, row_count, _ in shard_stats}
    if sum(rows_per_shard.values()) >= min_file_rows * sum(
        task_count for _, _, task_count in shard_stats
    ):
        _append_sorted(events, root)
    else:
        with grouped_for_writing(
            events, SUFFIX_COLUMN, rows_per_shard
        ) as repartitioned:
            _append_sorted(repartitioned, root)


def _append_sorted(events: DataFrame, root: str) -> None:
    """Append events sorted by event name, so scans for purchases can skip most of each file."""
    sorted_events = events.sortWithinPartitions(
        SUFFIX_COLUMN, "event_name", "event_date"
    )
    sorted_events.write.partitionBy(SUFFIX_COLUMN).mode("append").parquet(root)


def read_shards(
    spark: SparkSession,
    root: str,
    start_suffix: str | None = None,
    end_suffix: str | None = None,
) -> DataFrame:
    """Read the shards from ``start_suffix`` to ``end_suffix``, both inclusive and optional.

    Partitions outside the range are pruned before their files are listed. Shards with an older
    schema do not need rewriting, because missing fields are read as null.
    """
    location = Location(spark, root)
    if not location.exists():
        raise FileNotFoundError(f"there is no shard folder {root}")

    def is_in_range(suffix: str) -> bool:
        return (start_suffix is None or start_suffix <= suffix) and (
            end_suffix is None or suffix <= end_suffix
        )

    partition_names = (
        name for name in location.entry_names() if name.startswith(f"{SUFFIX_COLUMN}=")
    )
    paths = [
        f"{root}/{name}"
        for name in partition_names
        if is_in_range(parse_partition_value(name))
    ]
    configure_listing_parallelism(spark)
    events = (
        spark.read.schema(WEB_EVENTS.schema).option("basePath", root).parquet(*paths)
    )
    return events.fillna({SUFFIX_COLUMN: ""})
