"""Test Huffman codes against exhaustive search and check that token files round-trip losslessly."""

import zlib
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    edge_case_rows,
    token_bytes,
)
from tillbook.llm import huffman, queries, token_files
from tillbook.llm.batches import RaggedArray
from tillbook.llm.tokenizing import TOKEN_DTYPE, resolve_tokenizer_path

TOKENIZER = resolve_tokenizer_path(queries.STORAGE_TOKENIZER)


@given(st.lists(st.integers(1, 10**12), min_size=2, max_size=8), st.integers(3, 5))
@settings(deadline=None, derandomize=True, database=None)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = huffman.code_lengths(np.array([0, *counts]), max_bits).tolist()
    min_total_bits = min(
        sum(n * bits for n, bits in zip(sorted(counts, reverse=True), candidate))
        for candidate in combinations_with_replacement(
            range(1, max_bits + 1), len(counts)
        )
        if sum(2.0**-bits for bits in candidate) <= 1
    )
    assert lengths[0] == 0 and max(lengths) <= max_bits
    assert sum(2.0**-bits for bits in lengths[1:]) == 1
    assert sum(n * bits for n, bits in zip(counts, lengths[1:])) == min_total_bits


def test_canonical_encoding_matches_known_example():
    # Token IDs 2, 0, 1 and 4 map to codes 0, 10, 110 and 111.
    code = huffman.CanonicalCode(np.array([2, 3, 1, 0, 3], np.uint8))
    payload, checkpoints = code.encode(
        RaggedArray.sized(np.array([0, 4, 2, 1, 4], TOKEN_DTYPE), [4, 0, 1])
    )
    assert payload.binary().to_pylist() == [
        bytes([0b10111011, 0]),
        b"",
        bytes([0b11100000]),
    ]
    assert checkpoints.lists().to_pylist() == [[0], [], [0]]
    with pytest.raises(ValueError, match="no code"):
        code.encode(RaggedArray.sized(np.array([3], TOKEN_DTYPE), [1]))


def test_rejects_too_many_token_ids_for_max_bits():
    with pytest.raises(ValueError, match="9 ids"):
        huffman.code_lengths(np.ones(9, np.int64), 3)


def test_decodes_block_when_preceding_bytes_are_corrupt():
    ids = RaggedArray.sized(
        (np.random.default_rng(1).zipf(1.3, 3000) % 5000).astype(TOKEN_DTYPE), [3000]
    )
    code = huffman.CanonicalCode(huffman.code_lengths(np.bincount(ids.values) ** 4, 25))
    payload, checkpoints = code.encode(ids)
    payload.values[: checkpoints.values[4] // 8] = 0xFF
    decoded = code.decode(payload, checkpoints, np.array([1030]), np.array([2049]))
    assert decoded.values.tolist() == ids.values[1030:2049].tolist()


def test_edge_case_rows_round_trip_in_order(spark, as_if_large, tmp_path):
    rows = edge_case_rows() + [(5, "the same row")] * 40
    path = str(tmp_path / "corpus")
    token_files.write(
        corpora.with_conflicting_columns(documents(rows)), path, TOKENIZER, 2
    )
    stored = token_files.read(spark, path).orderBy("start").collect()

    ids = reference_token_ids(TOKENIZER, (text for _, text in rows))
    expected = [
        (doc_id, token_bytes(token_ids)) for (doc_id, _), token_ids in zip(rows, ids)
    ]
    assert_same_rows([(row.doc_id, row.tokens) for row in stored], expected)
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None) + [None]
    assert [row.doc_id for row in stored] == sorted_doc_ids
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]

    files = sorted(tmp_path.glob("corpus/documents/*.parquet"))
    assert len(files) > 2
    assert [
        n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()
    ] == sorted_doc_ids

    stream = b"".join(row.tokens for row in stored)
    for start, stop in [
        (0, 1),
        (3, 900),
        (1000, 1256),
        (5000, 10**9),
        (7, 7),
        (10**9, None),
    ]:
        range_rows = (
            token_files.read(spark, path, start, stop).orderBy("start").collect()
        )
        assert (
            b"".join(row.tokens for row in range_rows)
            == stream[4 * start : stop and 4 * stop]
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_with_zero_or_one_distinct_token(spark, tmp_path, rows):
    token_files.write(documents(rows), str(tmp_path / "corpus"), TOKENIZER, 2)
    expected = [(doc_id, doc_id - 1, 1, token_bytes([2])) for doc_id, _ in rows]
    assert_same_rows(token_files.read(spark, str(tmp_path / "corpus")), expected)


def test_round_trip_query(spark, small_data):
    doc_ids, texts = zip(
        *sorted(corpora.stored_rows(small_data, "documents", "doc_id", "text"))
    )
    ids = reference_token_ids(TOKENIZER, texts)
    starts = accumulate(map(len, ids), initial=0)
    checksums = map(zlib.crc32, map(token_bytes, ids))
    expected = zip(doc_ids, starts, map(len, ids), checksums)
    assert_same_rows(queries.token_file_round_trip(spark, small_data), expected)
