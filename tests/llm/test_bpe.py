"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import time
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    stored_rows,
    with_conflicting_columns,
)
from tests.rows import make_df
from tillbook.llm import bpe, queries, tokenizing
from tillbook.llm.tokenizing import resolve_tokenizer_path

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    pattern = bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(resolve_tokenizer_path(queries.RANKS_FILE))


def test_queue_orders_by_rank_then_position_with_pushes_during_drain():
    queue, drained = bpe.RankQueue(70_000), []
    for entry in [(70_000, 0), (256, 9), (255, 4), (256, 2), (0, 5)]:
        queue.push(*entry)
    for entry in queue.drain():
        drained.append(entry)
        if entry == (256, 2):
            queue.push(3, 1)
    assert drained == [(0, 5), (255, 4), (256, 2), (3, 1), (256, 9), (70_000, 0)]
    assert not list(queue.drain())


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1),
)
@settings(deadline=None, derandomize=True, database=None)
def test_merges_match_tiktoken_even_if_longer_tokens_rank_lower(tokens, text):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + 100 * index for index, token in enumerate(tokens)
    }
    ids = bpe.merge_pairs(text.encode(), ranks, bpe.RankQueue(max(ranks.values())))
    assert ids == reference_encoding(ranks).encode_ordinary(text)


def test_long_pre_token_merges_in_near_linear_time(ranks):
    for text in ("a" * 200_000, "".join(Random(1).choices("etaoinshr", k=200_000))):
        start_time = time.process_time()
        ids = bpe.merge_pairs(text.encode(), ranks, bpe.RankQueue(max(ranks.values())))
        assert time.process_time() - start_time < 10
        assert ids == reference_encoding(ranks).encode_ordinary(text)


def test_word_boundary_splits_and_cache_eviction_preserve_token_ids(ranks, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_CHUNKS", 1000)
    rng = Random(2)
    encoder = bpe._build_encoder(ranks, bpe.SPLIT_PATTERN)
    reference = reference_encoding(ranks)
    alphabet = [*"  \n\t'.,!sSta1é \u0085 \x1c日́", "'ll", "'re"]
    for _ in range(20):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(200)
        ]
        ids = encoder.encode(pa.array(texts)).lists().to_pylist()
        assert ids == list(map(reference.encode_ordinary, texts))


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    text = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    reference = tiktoken.Encoding(
        "", pat_str=kind, mergeable_ranks=BYTE_RANKS, special_tokens={}
    )
    ids = bpe._build_encoder(BYTE_RANKS, kind, bpe.too_new()).encode(pa.array([text]))
    assert ids.values.tolist() == reference.encode_ordinary(text)


def test_recent_unicode_letters_and_digits_match_tiktoken(spark, ranks):
    rows = list(
        enumerate(
            f"it{char}'s 1{char}2 .{char}'t" for char in "\u0558\U00011de0\U000323b0"
        )
    )
    expected = [
        (doc_id, reference_encoding(ranks).encode_ordinary(text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        bpe.encode(documents(rows), ranks).select("doc_id", "ids"), expected
    )


@pytest.mark.parametrize("file", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_rows_match_tiktoken_and_round_trip(as_if_large, file):
    ranks = bpe.read_ranks(resolve_tokenizer_path(file))
    rows = edge_case_rows()
    result_df = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(rows)), ranks), ranks
    )
    encode = reference_encoding(ranks).encode_ordinary
    expected = [
        (doc_id, encode(text or ""), (text or "").encode(), "x")
        for doc_id, text in rows
    ]
    assert_same_rows(result_df.select("doc_id", "ids", "decoded", "row"), expected)


def test_null_or_unknown_ids_decode_to_null(spark):
    rows = [
        (0, None),
        (1, [65, None]),
        (2, [65, 999]),
        (3, [-1]),
        (4, []),
        (5, [65, 0xC3]),
    ]
    decoded_df = bpe.decode(
        make_df("n INT, ids ARRAY<BIGINT>", rows), BYTE_RANKS
    ).select("n", "decoded")
    assert_same_rows(decoded_df, enumerate([None, None, None, None, b"", b"A\xc3"]))


def test_empty_table_and_incomplete_vocabulary(spark):
    assert bpe.decode(bpe.encode(documents([]), BYTE_RANKS), BYTE_RANKS).collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(documents([]), {b"a": 0})


def test_round_trip_query(spark, small_data, ranks):
    expected = []
    encode = reference_encoding(ranks).encode_ordinary
    for doc_id, text in stored_rows(small_data, "documents", "doc_id", "text"):
        ids = encode(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, small_data), expected)
