"""Skew-resistant join helpers that avoid sending all rows of a hot key to one task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_THRESHOLD = 0.005
NUM_SALTS = 128

BROADCAST_BYTES = 32 * 2**20

# Stored as (index, 64-bit word) rows, a full bitmap takes up BROADCAST_BYTES.
SIEVE_BITS = 2**27


def broadcast_if_small(rows: DataFrame, max_row_bytes: int) -> DataFrame:
    """Add a broadcast hint to materialized ``rows`` if their estimated size is within the limit.

    Use this when the other side of the join is wide, so avoiding its shuffle is worth a count.
    """
    return (
        F.broadcast(rows) if rows.count() * max_row_bytes <= BROADCAST_BYTES else rows
    )


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of all keys whose share of the rows exceeds ``HOT_KEY_THRESHOLD``.

    Scans the key columns once. The result may include false positives and has at most
    ``1 / HOT_KEY_THRESHOLD`` entries.
    """
    hashes = rows.select(F.xxhash64(*keys).alias("key_hash"))
    return hashes.stat.freqItems(["key_hash"], HOT_KEY_THRESHOLD).first()[0]


def has_key_hash(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Return a predicate that checks whether the hash of the key columns is in ``hashes``."""
    if not hashes:
        return F.lit(False)
    # A SQL string sends a long list to the JVM in one call instead of one per element.
    columns = ", ".join(f"`{key}`" for key in keys)
    return F.expr(f"xxhash64({columns}) IN ({', '.join(map(str, hashes))})")


def row_salt(num_salts: Column) -> Column:
    """Assign salts round-robin by row position, so that even exact duplicates are spread out.

    Use this only on rows read directly from files. Their positions are stable across task
    retries, whereas row order after a shuffle is nondeterministic.
    """
    return (F.monotonically_increasing_id() + F.spark_partition_id()) % num_salts


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``lookup`` that has few rows per key.

    Each hot key is salted into ``NUM_SALTS`` buckets, and only the lookup rows for those keys are
    replicated. ``how`` is 'inner', 'left', 'semi' or 'anti', and the join keys must have the same
    types on both sides. ``rows`` must be read from stored or materialized tables without a
    shuffle. Unless ``hot`` provides the hot key hashes, an extra scan is needed to find them.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"a salted join cannot be {how!r}: it would repeat lookup rows"
        )
    if hot is None:
        hot = find_hot_key_hashes(rows, keys)
    num_salts = F.when(has_key_hash(keys, hot), NUM_SALTS).otherwise(1)
    salted = rows.withColumn("_salt", row_salt(num_salts).cast("int"))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def split_by_key_bitmap(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches without shuffling them.

    The keys of ``build_side`` are hashed into a fixed-size bitmap, which is broadcast. The false
    positive rate grows with the number of keys. The keys must have the same types on both sides.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(SIEVE_BITS))
    word_index = F.shiftright(slot, 6)
    bit_index = (slot % 64).cast("int")
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index))
    bitmap = F.broadcast(
        build_side.groupBy(word_index.alias("_word")).agg(bitmask.alias("_marks"))
    )
    is_bit_set = (word_index == F.col("_word")) & (F.getbit("_marks", bit_index) == 1)
    return rows.join(bitmap, is_bit_set, "semi"), rows.join(bitmap, is_bit_set, "anti")


def combine_summaries(*summaries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Combine the columns of summaries that each have one row per key, or a single row.

    Equivalent to a null-safe full outer join, implemented as a single aggregation.
    """
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries)
    values = (F.max(name).alias(name) for name in unioned.columns if name not in keys)
    return unioned.groupBy(*keys).agg(*values)
