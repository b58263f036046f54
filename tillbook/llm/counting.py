"""Count words or n-grams over a corpus, and sum per-occurrence lookup values for each text.

Both operations are exact at any key cardinality, and neither shuffles one row per occurrence.
Counts are pre-aggregated within tasks. Sums use a bounded-size broadcast for the most frequent
keys, which are few but make up most of any text, and join only the occurrences of the other keys.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import RaggedArray, map_slices, dictionary_encode, iter_slices
from tillbook.scratch import Store

# A task merges its partial counts when they exceed this many rows.
COUNTS_IN_MEMORY = 2**20

# Use larger slices than usual to amortize the cost of building a hash table of keys per slice.
SLICE_SCALE = 4

BROADCAST_KEYS = 2**18
BROADCAST_KEY_BYTES = 64


@dataclass(frozen=True)
class KeyExtractor:
    """A function that extracts the keys to count from each text, and the keys' Spark type."""

    of: Callable[[pa.Array], RaggedArray]
    kind: str


def count(texts: DataFrame, keys: KeyExtractor) -> DataFrame:
    """Count the ``occurrences`` of each ``key`` in ``text``, overall and in ``marked`` rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in iter_slices(batch["text"], SLICE_SCALE)
            ):
                row_keys = keys.of(rows["text"])
                is_marked = np.repeat(
                    rows["marked"].to_numpy(zero_copy_only=False), row_keys.sizes
                )
                partial_counts.append(
                    _aggregate_by_key(row_keys.values, None, is_marked)
                )
                if sum(map(len, partial_counts)) > COUNTS_IN_MEMORY:
                    partial_counts = [
                        _aggregate_by_key(*pa.concat_batches(partial_counts).columns)
                    ]
                    if len(partial_counts[0]) > COUNTS_IN_MEMORY // 2:
                        yield from _split_batch(partial_counts.pop())
        if partial_counts:
            yield from _split_batch(
                _aggregate_by_key(*pa.concat_batches(partial_counts).columns)
            )

    return (
        texts.select("text", "marked")
        .mapInArrow(count_partition, f"key {keys.kind}, occurrences long, marked long")
        .groupBy("key")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("marked").alias("marked"))
    )


def most_frequent_keys(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` materialized counts: all short keys above a frequency cutoff."""
    short_keys = counts.filter(
        F.octet_length(F.col("key").cast("string")) <= BROADCAST_KEY_BYTES
    )
    # Eight buckets per power of two limit the histogram to 512 rows.
    bucket_col = F.floor(8 * F.log2("occurrences"))
    total_keys, cutoff = 0, -1
    for bucket, num_keys in sorted(
        short_keys.groupBy(bucket_col).count().collect(), reverse=True
    ):
        total_keys += num_keys
        if total_keys > limit:
            cutoff = bucket
            break
    return short_keys.filter(bucket_col > cutoff).toArrow()


def with_lookup_sums(
    texts: DataFrame, lookups: Sequence[tuple[KeyExtractor, DataFrame]], store: Store
) -> DataFrame:
    """Replace ``text`` with the sums of lookup values over all of its key occurrences.

    Each materialized lookup table has ``key``, ``occurrences`` and the numeric columns to sum. The
    output columns use the same names. Keys missing from a table contribute zero.
    """
    partial_cols = {
        f"part_{n}": _sum_frequent_keys(*lookup) for n, lookup in enumerate(lookups)
    }
    partial_sums = texts.withColumns(partial_cols).drop("text")
    partial_sums = store(
        partial_sums.withColumn("row", F.monotonically_increasing_id()), "sums"
    )

    result = partial_sums
    for partial_col, (_, table) in zip(partial_cols, lookups):
        value_cols = _value_column_names(table)
        # Force sort-merge joins: compressed counts and key lists can wrongly look broadcastable.
        rare_sums = (
            partial_sums.select(
                "row", F.explode(f"{partial_col}.rare_keys").alias("key")
            )
            .join(table.hint("merge"), "key")
            .groupBy("row")
            .agg(*(F.sum(name).alias(name) for name in value_cols))
        )
        totals = {
            name: F.col(f"{partial_col}.{name}") + F.coalesce(name, F.lit(0))
            for name in value_cols
        }
        result = result.join(rare_sums.hint("merge"), "row", "left").withColumns(totals)
    return result.drop("row", *partial_cols)


def _value_column_names(table: DataFrame) -> list[str]:
    return table.drop("key", "occurrences").columns


def _sum_frequent_keys(keys: KeyExtractor, table: DataFrame) -> Column:
    """Return a struct of each text's sums over frequent keys and its remaining ``rare_keys``."""
    value_cols = _value_column_names(table)
    broadcast_lookup = table.sparkSession.sparkContext.broadcast(
        most_frequent_keys(table, BROADCAST_KEYS)
        .select(["key", *value_cols])
        .combine_chunks()
    )

    def sum_batch(texts: pa.Array) -> pa.Array:
        row_keys = keys.of(texts)
        indices = (
            pc.index_in(row_keys.values, broadcast_lookup.value["key"])
            .fill_null(-1)
            .to_numpy()
        )
        fields = {
            name: row_keys.sums(
                np.append(broadcast_lookup.value[name].to_numpy(), 0)[indices]
            )
            for name in value_cols
        }
        rare_positions = np.flatnonzero(indices < 0)
        rare_keys = RaggedArray(
            row_keys.values.take(rare_positions),
            np.searchsorted(rare_positions, row_keys.bounds),
        )
        return pa.record_batch(
            fields | {"rare_keys": rare_keys.lists()}
        ).to_struct_array()

    sums_ddl = "".join(
        f"{name}: {dtype}, " for name, dtype in table.select(*value_cols).dtypes
    )
    result_type = f"struct<{sums_ddl}rare_keys: array<{keys.kind}>>"
    return map_slices(sum_batch, F.col("text"), result_type, SLICE_SCALE)


def _aggregate_by_key(keys, occurrences, marked) -> pa.RecordBatch:
    """Sum the counts per distinct key. If ``occurrences`` is None, each entry counts once."""
    indices, distinct_keys = dictionary_encode(keys)
    count_columns = {"occurrences": occurrences, "marked": marked}
    totals = {
        name: np.bincount(indices, weights).astype(np.int64)
        for name, weights in count_columns.items()
    }
    return pa.record_batch({"key": distinct_keys} | totals)


def _split_batch(counts: pa.RecordBatch) -> list[pa.RecordBatch]:
    return pa.Table.from_batches([counts]).to_batches(2**16)
