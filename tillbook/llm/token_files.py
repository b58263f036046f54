"""Write and read a tokenized corpus as a single Huffman-encoded stream in document order.

A corpus directory holds three Parquet tables, so Spark's commit protocol handles executor loss:

- ``code``: ``token_id``, ``occurrences`` and ``bits`` (the code length), which define the codebook.
- ``documents``: ``doc_id``, ``part``, ``part_start`` (the token offset within the partition),
  ``n_tokens``, ``payload`` (the encoded ids) and ``checkpoints`` (the bit offset of each block in
  the payload). Rows are sorted by ``doc_id`` within and across files.
- ``parts``: ``part`` and ``first_token``, the partition's offset in the stream. This table is
  written last, so its presence marks the corpus as complete.

Documents are encoded before they are sorted, so the only shuffle moves compressed bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm import huffman
from tillbook.llm.batches import (
    RaggedArray,
    map_slices,
    cache_per_worker,
    prefix_sums,
    iter_slices,
    sanitize_text,
)
from tillbook.llm.tokenizing import make_document_encoder, narrowest_id_type
from tillbook.operators.joins import broadcast_if_small
from tillbook.scratch import working_copy

# Supports 262,144 token ids and limits the decoding table to about a megabyte.
MAX_CODE_BITS = 18

CODE_SCHEMA = "token_id long, occurrences long, bits int"
PARTS_SCHEMA = "part int, first_token long"
DOCUMENTS_SCHEMA = "doc_id long, n_tokens long, payload binary, checkpoints array<long>, part int, part_start long"


def write(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_bits: int = MAX_CODE_BITS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the corpus to a new directory.

    A null or empty text produces only ``end_id``. Null document ids sort last. Rows with duplicate
    ids are all written, in an order that depends only on their tokens.
    """
    spark = documents.sparkSession
    encode = make_document_encoder(spark, tokenizer_path, end_id)
    id_dtype = narrowest_id_type(tokenizer_path, end_id)

    def tokenize(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return RaggedArray(ids.values.astype(id_dtype), ids.bounds).binary()

    tokens = map_slices(tokenize, sanitize_text(), "binary").alias("tokens")
    with working_copy(
        documents.select(F.col("doc_id").cast("long"), tokens), "tokens"
    ) as tokenized_df:
        counts = _count_tokens(tokenized_df, id_dtype)
        code_lengths = huffman.code_lengths(counts, max_bits)
        used_ids = np.flatnonzero(counts)
        codebook = pa.table(
            {
                "token_id": used_ids,
                "occurrences": counts[used_ids],
                "bits": code_lengths[used_ids],
            }
        )
        spark.createDataFrame(codebook, CODE_SCHEMA).coalesce(1).write.parquet(
            f"{path}/code"
        )
        _sort_documents(
            _encode_documents(tokenized_df, id_dtype, code_lengths)
        ).write.parquet(f"{path}/documents")

    # The unpartitioned window processes only one row per file.
    written_df = spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    parts_df = written_df.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    first_token = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts_df.select("part", first_token.alias("first_token")).write.parquet(
        f"{path}/parts"
    )


def read(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Decode the tokens at offsets ``[start, stop)``, or the whole stream by default.

    Returns one row per document, clipped to the range: ``doc_id``, ``start`` (the offset in the
    stream), ``n_tokens`` and ``tokens`` (little-endian unsigned 32-bit ids).
    """
    codebook = spark.read.schema(CODE_SCHEMA).parquet(f"{path}/code").toArrow()
    code_lengths = _scatter_by_id(
        codebook["token_id"].to_numpy(), codebook["bits"].to_numpy()
    ).astype(np.uint8)
    get_codec = cache_per_worker(spark, huffman.CanonicalCode, code_lengths)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice] for row_slice in iter_slices(batch["payload"])
            ):
                bit_offsets = rows["checkpoints"]
                starts = rows["skipped"].to_numpy()
                checkpoints = RaggedArray.sized(
                    bit_offsets.flatten().to_numpy(), bit_offsets.value_lengths()
                )
                stops = starts + rows["n_tokens"].to_numpy()
                ids = get_codec().decode(
                    RaggedArray.of(rows["payload"]), checkpoints, starts, stops
                )
                metadata = rows.select(["doc_id", "start", "n_tokens"])
                yield metadata.append_column("tokens", ids.binary())

    parts_df = spark.read.schema(PARTS_SCHEMA).parquet(f"{path}/parts")
    documents_df = spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    stop = F.lit(np.iinfo(np.int64).max if stop is None else stop)
    # Each file holds one partition, so Parquet statistics let the scan skip out-of-range files.
    first_part, last_part = parts_df.agg(
        F.max(F.when(F.col("first_token") <= start, F.col("part"))),
        F.max(F.when(F.col("first_token") < stop, F.col("part"))),
    ).first()
    doc_offset = F.col("first_token") + F.col("part_start")
    begin = F.greatest(doc_offset, F.lit(start))
    end = F.least(doc_offset + F.col("n_tokens"), stop)
    return (
        documents_df.filter(F.col("part").between(first_part or 0, last_part or 0))
        .join(broadcast_if_small(parts_df, 16), "part")
        .filter(begin < end)
        .select(
            "doc_id",
            begin.alias("start"),
            (end - begin).alias("n_tokens"),
            (begin - doc_offset).alias("skipped"),
            "payload",
            "checkpoints",
        )
        .mapInArrow(
            decode_batches, "doc_id long, start long, n_tokens long, tokens binary"
        )
    )


def _count_tokens(tokenized_df: DataFrame, id_dtype: np.dtype) -> np.ndarray:
    """Count occurrences per token id. Task outputs and the result have at most one count per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch[0]):
                ids = RaggedArray.of(batch[0][row_slice], id_dtype)
                counts = np.bincount(ids.values, minlength=len(totals))
                counts[: len(totals)] += totals
                totals = counts
        used_ids = np.flatnonzero(totals)
        yield pa.record_batch({"id": used_ids, "n": totals[used_ids]})

    partial_counts_df = tokenized_df.select("tokens").mapInArrow(
        count_partition, "id long, n long"
    )
    ids, counts = partial_counts_df.groupBy("id").sum("n").toArrow().columns
    return _scatter_by_id(ids.to_numpy(), counts.to_numpy())


def _scatter_by_id(ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    dense = np.zeros(ids.max(initial=0) + 1, np.int64)
    dense[ids] = values
    return dense


def _encode_documents(
    tokenized_df: DataFrame, id_dtype: np.dtype, code_lengths: np.ndarray
) -> DataFrame:
    get_codec = cache_per_worker(
        tokenized_df.sparkSession, huffman.CanonicalCode, code_lengths
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice] for row_slice in iter_slices(batch["tokens"])
            ):
                ids = RaggedArray.of(rows["tokens"], id_dtype)
                payload, checkpoints = get_codec().encode(ids)
                yield pa.record_batch(
                    {name: rows[name] for name in ("doc_id", "content", "place")}
                    | {
                        "n_tokens": ids.sizes,
                        "payload": payload.binary(),
                        "checkpoints": checkpoints.lists(),
                    }
                )

    # "place" is a unique tiebreaker, so the sort can spread identical rows across partitions.
    sort_keys = {
        "content": F.xxhash64("tokens"),
        "place": F.monotonically_increasing_id(),
    }
    return tokenized_df.withColumns(sort_keys).mapInArrow(
        encode_batches,
        "doc_id long, content long, place long, n_tokens long, payload binary, "
        "checkpoints array<long>",
    )


def _sort_documents(encoded_df: DataFrame) -> DataFrame:
    def add_token_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            starts = offset + prefix_sums(batch["n_tokens"].to_numpy())
            yield batch.append_column("part_start", pa.array(starts[:-1]))
            offset = starts[-1]

    return (
        encoded_df.orderBy(F.asc_nulls_last("doc_id"), "content", "place")
        .select("doc_id", "n_tokens", "payload", "checkpoints")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(add_token_offsets, DOCUMENTS_SCHEMA)
    )
