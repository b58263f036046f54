"""Tests that splitting and packing place every token exactly once and use few sequences."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    token_bytes,
    with_conflicting_columns,
)
from tests.rows import make_df
from tillbook.llm import packing, packing_plan, queries
from tillbook.llm.tokenizing import resolve_tokenizer_path

TOKENIZER = resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    gaps = []
    for length in sorted(lengths, reverse=True):
        best_gap = min((gap for gap in gaps if gap >= length), default=capacity)
        if best_gap in gaps:
            gaps.remove(best_gap)
        gaps.append(best_gap - length)
    return sorted(gaps)


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for (doc_id, _), ids in zip(
        rows, corpora.reference_token_ids(TOKENIZER, (text for _, text in rows))
    ):
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            pieces.append(
                (doc_id, piece_index, start, end - start, token_bytes(ids[start:end]))
            )
    return pieces


def validate_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@given(st.lists(st.integers(1, 24), max_size=30))
@settings(deadline=None, derandomize=True, database=None, max_examples=300)
def test_plan_packs_all_pieces_and_prefers_exact_fit_for_longest(lengths):
    patterns = list(packing_plan.plan(Counter(lengths), 24).elements())
    assert sorted(length for pattern in patterns for length in pattern) == sorted(
        lengths
    )
    assert all(sum(pattern) <= 24 for pattern in patterns)
    assert all(sum(left) + sum(right) > 24 for left, right in combinations(patterns, 2))

    *other_lengths, longest = [0, *sorted(lengths)]
    if any(
        longest + sum(subset) == 24
        for n in range(4)
        for subset in combinations(other_lengths, n)
    ):
        assert sum(patterns[0]) == 24


def test_exact_fit_pairs_and_triples_outperform_best_fit():
    counts = Counter({51: 600, 27: 600, 26: 600, 22: 600, 24: 600})
    assert packing_plan.plan(counts, 100) == {(51, 27, 22): 600, (26, 26, 24, 24): 300}
    assert len(reference_best_fit(list(counts.elements()), 100)) > 900


@pytest.mark.parametrize("pieces", [100, 1000, 5000])
def test_plan_uses_no_more_sequences_than_best_fit(pieces):
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 1.1, pieces).astype(int) % 1024 + 1
    ).tolist()
    assert packing_plan.plan(Counter(lengths), 1024).total() <= len(
        reference_best_fit(lengths, 1024)
    )


def test_plan_scales_to_billions_of_pieces_with_negligible_padding():
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 1.1, 500_000).astype(int) % 1024 + 1
    )
    counts = {length: n * 10_007 for length, n in Counter(lengths.tolist()).items()}
    patterns = packing_plan.plan(counts, 1024)
    assert patterns.total() * 1024 < 1.0005 * sum(
        length * n for length, n in counts.items()
    )
    assert len(patterns) < 50_000


def test_plan_rejects_lengths_exceeding_capacity():
    with pytest.raises(ValueError, match="capacity"):
        packing_plan.plan({9: 1}, 8)


def test_edge_case_rows_are_split_packed_and_concatenated_into_sequences(as_if_large):
    rows = [*edge_case_rows(), (60, " a" * 63), (61, " a" * 64), (62, " a" * 127)]
    pieces_df = packing.tokenize_and_split(
        with_conflicting_columns(documents(rows)), TOKENIZER, 64, 2
    )
    packed_df = packing.pack(pieces_df, 64)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"), reference_pieces(rows, 64)
    )

    pieces_by_sequence = validate_sequences(packed_df.collect(), 64)
    sequences = packing.sequences(packed_df).collect()
    assert len(sequences) == len(pieces_by_sequence)
    for sequence_id, n_tokens, tokens, layout in sequences:
        assert tokens == b"".join(row.tokens for row in pieces_by_sequence[sequence_id])
        assert n_tokens == sum(piece.length for piece in layout)


def test_duplicate_rows_get_distinct_positions_and_invalid_lengths_are_unassigned(
    as_if_large,
):
    lengths_df = make_df("n BIGINT", [(4,)] * 900 + [(None,), (0,), (-1,), (13,)])
    input_df = with_conflicting_columns(lengths_df).withColumn(
        "length", lengths_df["n"]
    )
    packed_rows = packing.pack(input_df, 12).collect()
    assert {row.n for row in packed_rows if row.sequence_id is None} == {
        None,
        0,
        -1,
        13,
    }
    assert (
        len(validate_sequences([row for row in packed_rows if row.n == 4], 12)) == 300
    )
    assert {row["rank"] for row in packed_rows} == {"x"} and len(packed_rows) == 904


def test_empty_table(spark):
    packed_df = packing.pack(
        packing.tokenize_and_split(documents([]), TOKENIZER, 64, 2), 64
    )
    assert packed_df.collect() == packing.sequences(packed_df).collect() == []


def test_packing_query(spark, small_data):
    packed_df = queries.sequence_packing(spark, small_data)
    pieces = reference_pieces(
        corpora.stored_rows(small_data, "documents", "doc_id", "text"), 1024
    )
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    min_sequences = math.ceil(sum(piece[3] for piece in pieces) / 1024)
    assert len(validate_sequences(packed_df.collect(), 1024)) <= min_sequences + 1
