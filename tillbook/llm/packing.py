"""Pack tokenized documents into fixed-capacity training sequences with little padding.

Only documents longer than a sequence are split. Piece lengths are counted over the whole corpus,
and ``packing_plan`` turns this histogram (at most ``capacity`` entries) into packing patterns. Each
piece is then assigned a slot by its rank among pieces of the same length. Packing is therefore
global, but the pieces are shuffled only once and never collected to the driver.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm import packing_plan
from tillbook.llm.batches import RaggedArray, concat_ranges, iter_slices, sanitize_text
from tillbook.llm.tokenizing import TOKEN_DTYPE, make_document_encoder
from tillbook.scratch import materialize

# Pieces of the same length are ranked in hash buckets (``stripe``) of about sqrt(total pieces)
# rows, which bounds both the rows per stripe and the stripes per length.
MIN_STRIPE_ROWS = 64


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``tokens`` (little-endian uint32 ids). Every piece of a document except the first is full.
    A null or empty text yields one piece containing the end id. Duplicate rows are not removed.
    """
    encode = make_document_encoder(documents.sparkSession, tokenizer_path, end_id)

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids = encode(batch["text"])
        piece_counts = (token_ids.sizes + capacity - 1) // capacity
        piece_idx = concat_ranges(0, piece_counts)
        unused_capacity = np.repeat(
            piece_counts * capacity - token_ids.sizes, piece_counts
        )
        start = np.maximum(piece_idx * capacity - unused_capacity, 0)
        length = (piece_idx + 1) * capacity - unused_capacity - start
        columns = {
            "doc_id": batch["doc_id"].take(
                np.repeat(np.arange(len(piece_counts)), piece_counts)
            ),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": length,
            "tokens": RaggedArray.sized(token_ids.values, length).binary(),
        }
        return pa.record_batch(columns)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            split(batch[chunk])
            for batch in batches
            for chunk in iter_slices(batch["text"])
        )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, tokens binary"
    return texts.mapInArrow(split_batches, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a 0-based ``sequence_id`` and an ``offset``, based on its ``length``.

    The pieces of a sequence are contiguous from offset 0. Pieces of equal length are
    interchangeable and are assigned pseudo-randomly. Rows whose length is null or outside 1 to
    ``capacity`` get nulls in both columns. All rows and other columns are preserved.
    """
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    numbered = pieces.drop("sequence_id", "offset").select(
        F.struct("*"), F.coalesce(length, F.lit(0)), F.monotonically_increasing_id()
    )
    materialized = materialize(numbered.toDF("row", "size", "number"), "pieces")

    # The histogram and slot table sizes are bounded by the capacity, regardless of the piece count.
    counts = dict(materialized.groupBy("size").count().collect())
    patterns = packing_plan.plan(
        {size: n for size, n in counts.items() if size}, capacity
    )
    slots = F.broadcast(_build_slots(pieces.sparkSession, patterns))

    in_slot = F.expr(
        "size = slot_size AND rank >= first_rank AND rank < first_rank + sequences"
    )
    sequence_id = F.col("first_sequence") + F.col("rank") - F.col("first_rank")
    assigned = _rank_within_size(materialized, counts).join(slots, in_slot, "left")
    return assigned.select("row.*", sequence_id.alias("sequence_id"), "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into ``sequence_id``, ``n_tokens``, ``tokens`` and ``pieces``.

    ``pieces`` lists each piece's offset, length, document id and index, from which a trainer builds
    attention masks. Sequences are not padded, and pieces with a null ``sequence_id`` are dropped.
    """
    metadata_cols = ("offset", "length", "doc_id", "piece")
    grouped = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*metadata_cols, "tokens"))).alias(
                "parts"
            )
        )
    )
    tokens = F.aggregate(
        "parts.tokens", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return grouped.withColumn("tokens", tokens).select(
        "sequence_id",
        (F.length("tokens") / TOKEN_DTYPE.itemsize).cast("long").alias("n_tokens"),
        "tokens",
        F.transform("parts", lambda part: part.dropFields("tokens")).alias("pieces"),
    )


def _rank_within_size(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add a 0-based ``rank`` among rows with the same ``size``."""
    stripe_rows = max(MIN_STRIPE_ROWS, math.isqrt(sum(counts.values())))
    stripe_counts = [
        counts.get(size, 0) // stripe_rows + 1
        for size in range(max(counts, default=0) + 1)
    ]
    num_stripes = F.expr(f"array({', '.join(map(str, stripe_counts))})[int(size)]")
    striped = pieces.withColumn("stripe", F.pmod(F.xxhash64("number"), num_stripes))

    # Seed each stripe's running total with an extra row holding the row count of earlier stripes.
    by_size = Window.partitionBy("size").orderBy("stripe")
    stripe_offsets = (
        striped.groupBy("size", "stripe")
        .count()
        .select(
            "size",
            "stripe",
            (F.sum("count").over(by_size) - F.col("count")).alias("before"),
        )
    )
    by_stripe = Window.partitionBy("size", "stripe").orderBy(
        F.asc_nulls_first("number")
    )
    running_window = by_stripe.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        striped.unionByName(stripe_offsets, allowMissingColumns=True)
        .withColumn(
            "rank", F.sum(F.coalesce("before", F.lit(1))).over(running_window) - 1
        )
        .filter(F.col("number").isNotNull())
    )


def _build_slots(
    spark: SparkSession, patterns: Counter[packing_plan.Pattern]
) -> DataFrame:
    """Build one row per slot in each pattern, with the range of piece ranks assigned to it."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, num_sequences in sorted(patterns.items()):
        for size, offset in zip(pattern, accumulate(pattern, initial=0)):
            slots.append((size, next_rank[size], num_sequences, first_sequence, offset))
            next_rank[size] += num_sequences
        first_sequence += num_sequences
    column_names = ["slot_size", "first_rank", "sequences", "first_sequence", "offset"]
    columns = np.array(slots, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), names=column_names))
