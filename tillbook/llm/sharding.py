"""Split a corpus into size-bounded shards by extendible hashing, using only Spark SQL.

Every row has an address made of hash bits, and a shard holds the addresses that start with its
prefix. Starting from the empty prefix, a shard is split on the next bit only if it exceeds the byte
limit. A document therefore stays in its shard as the corpus grows, unless that shard has to split.

An address is 40 bits of the hash of ``doc_id``, followed by 22 derived from the row's input
position. The position bits only separate rows with the same id (or hash). If such rows exceed the
shard size, read the documents from stored files so that positions are stable across passes.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import broadcast_if_small
from tillbook.scratch import materialize, workspace

SHARD_BYTES = 16 * 2**20

KEY_BITS = 40
ADDRESS_BITS = 62

# Number of split levels resolved in one pass over the row sizes.
BITS_PER_PASS = 10

# Prefixes are numbered as in a binary heap: a 1, followed by their bits.
ROOT = 1


def directory(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build a directory (``shard_id``, ``depth``) of shards with at most ``max_bytes`` of text.

    Every address belongs to exactly one shard, so some shards may be empty. Size is the UTF-8
    length of ``text``, or 0 for null. A single text that exceeds the limit gets its own shard.
    """
    spark = documents.sparkSession
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    with workspace(spark) as store:
        rows = store(
            documents.select(_row_address().alias("address"), n_bytes.alias("bytes")),
            "sizes",
        )
        splits_by_pass, depth = [], 0
        while True:
            last_depth = min(depth + BITS_PER_PASS, ADDRESS_BITS)
            splits_by_pass.append(
                store(
                    _find_oversized_prefixes(rows, depth, last_depth, max_bytes),
                    "splits",
                )
            )
            pending_prefixes = splits_by_pass[-1].filter(F.col("depth") == last_depth)
            if pending_prefixes.isEmpty():
                break
            join_condition = _prefix_at_depth(
                F.col("address"), ADDRESS_BITS, F.lit(last_depth)
            ) == F.col("shard_id")
            rows, depth = (
                store(rows.join(pending_prefixes, join_condition, "semi"), "sizes"),
                last_depth + 1,
            )

        splits = reduce(DataFrame.union, splits_by_pass)
        child_ids = F.explode(F.array(F.col("shard_id") * 2, F.col("shard_id") * 2 + 1))
        root = spark.range(ROOT, ROOT + 1, numPartitions=1).select("id", F.lit(0))
        candidates = root.union(splits.select(child_ids, F.col("depth") + 1)).toDF(
            "shard_id", "depth"
        )
        return materialize(candidates.join(splits, "shard_id", "anti"), "directory")


def assign(documents: DataFrame, shards: DataFrame) -> DataFrame:
    """Add each row's ``shard_id`` and ``shard_prefix`` bit string from the shard directory.

    All rows and other columns are preserved. Null ids hash like any other value, and duplicate rows
    share a shard as long as they fit in one.
    """
    # Use the prefix at the minimum depth as the join key: all entries have one, and few share it.
    min_depth = F.lit(shards.agg(F.min("depth")).first()[0])
    entries = broadcast_if_small(shards, 32).select(
        "shard_id",
        "depth",
        _prefix_at_depth(F.col("shard_id"), F.col("depth"), min_depth).alias("index"),
    )
    rows = documents.drop("shard_id", "shard_prefix").select(
        F.struct("*").alias("row"), _row_address().alias("address")
    )
    address = F.col("address")
    join_condition = (
        _prefix_at_depth(address, ADDRESS_BITS, min_depth) == F.col("index")
    ) & (_prefix_at_depth(address, ADDRESS_BITS, F.col("depth")) == F.col("shard_id"))
    shard_prefix = F.substring(F.bin("shard_id"), 2, ADDRESS_BITS).alias("shard_prefix")
    return rows.join(entries, join_condition).select("row.*", "shard_id", shard_prefix)


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to ``path/shard_id=N`` and return a DataFrame over them.

    The path must not exist yet. The output includes the columns added by ``assign``.
    """
    assigned_df = assign(documents, directory(documents, max_bytes))
    assigned_df.repartition("shard_id").write.partitionBy("shard_id").parquet(path)
    return documents.sparkSession.read.schema(assigned_df.schema).parquet(path)


def _row_address() -> Column:
    """Return the row's address, encoded as a full-depth prefix."""
    position_bits = ADDRESS_BITS - KEY_BITS
    key_hash = F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long")), 64 - KEY_BITS
    )
    position_hash = F.shiftrightunsigned(
        F.xxhash64(F.monotonically_increasing_id()), 64 - position_bits
    )
    return (
        F.lit(ROOT << ADDRESS_BITS)
        + F.shiftleft(key_hash, position_bits)
        + position_hash
    )


def _prefix_at_depth(
    prefix: Column, current_depth: Column | int, target_depth: Column
) -> Column:
    return F.call_function("shiftright", prefix, current_depth - target_depth)


def _find_oversized_prefixes(
    rows: DataFrame, first: int, last: int, max_bytes: int
) -> DataFrame:
    """Return the splittable prefixes from depth ``first`` to ``last`` that exceed ``max_bytes``."""
    aggregations = (
        F.sum("bytes").alias("bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    return (
        rows.withColumns({"lowest": F.col("address"), "highest": F.col("address")})
        .groupBy(
            _prefix_at_depth(F.col("address"), ADDRESS_BITS, F.lit(last)).alias("cell")
        )
        .agg(*aggregations)
        .withColumn("depth", F.explode(F.sequence(F.lit(first), F.lit(last))))
        .groupBy(
            _prefix_at_depth(F.col("cell"), last, F.col("depth")).alias("shard_id"),
            "depth",
        )
        .agg(*aggregations)
        .filter((F.col("bytes") > max_bytes) & (F.col("lowest") < F.col("highest")))
        .select("shard_id", "depth")
    )
