"""Tests for near-duplicate clustering, checked against brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    stored_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tillbook.llm import near_duplicates, probminhash, queries


def weights(text: str | None, shingle_size: int = 5) -> dict[tuple, float]:
    words = split_on_whitespace((text or "").lower())
    counts = Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    )
    return {shingle: 1 + math.log(n) for shingle, n in counts.items()}


def probability_jaccard(x: dict, y: dict) -> float:
    weight_pair_counts = Counter(
        (x.get(key, 0), y.get(key, 0)) for key in x.keys() | y.keys()
    )
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weight_pair_counts.items())
        for (a, b), n in weight_pair_counts.items()
        if a and b
    )


def brute_force_classes(rows: list[tuple]) -> list[tuple]:
    shingles, labels = [weights(text) for _, text in rows], list(range(len(rows)))
    for (i, x), (j, y) in combinations(enumerate(shingles), 2):
        if not x.keys().isdisjoint(y) and probability_jaccard(x, y) >= 0.8 - 1e-9:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = {
        label: [row[0] for row, row_label in zip(rows, labels) if row_label == label]
        for label in labels
    }
    return [
        (
            doc_id,
            min(set(ids_by_label[label]) - {None}, default=None),
            len(ids_by_label[label]),
        )
        for (doc_id, _), label in zip(rows, labels)
    ]


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def make_duplicate_clusters() -> list[tuple]:
    """Build a large cluster with borderline matches, an edit chain, boilerplate and exact duplicates."""
    rng = Random(4)
    original = generate_text(10, 150)
    boilerplate = generate_text(11, 70)
    texts = [
        apply_random_edits(original, rng.randrange(7), rng) for _ in range(120)
    ] + [generate_text(12, 120)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [f"{boilerplate} {generate_text(100 + n, 2 + n)}" for n in range(50)] + [
        generate_text(13, 60)
    ] * 90
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_similarity_matches_definition_and_upper_bound_holds():
    rng = Random(5)
    texts = [" ".join(rng.choices("abcdefg", k=rng.randrange(40))) for _ in range(25)]
    shingles = probminhash.weighted_shingles(pa.array(texts), 2)
    upper_bounds = probminhash.SimilarityUpperBounds(shingles)
    for i, j in combinations(range(len(texts)), 2):
        expected = probability_jaccard(weights(texts[i], 2), weights(texts[j], 2))
        assert probminhash.similarity(shingles, i, j) == pytest.approx(expected)
        assert upper_bounds.between(i, np.array([j]))[0] >= expected - 1e-12


def test_signatures_estimate_weighted_rather_than_set_similarity():
    texts = ["a " * 500 + "b c d", "a " + "b " * 500 + "c d", "a b", "a b c d e f g h"]
    shingles = probminhash.weighted_shingles(pa.array(texts), 1)
    signatures = probminhash.compute_signatures(shingles, 8192)
    assert probminhash.similarity(shingles, 0, 1) < 0.5
    for i, j in combinations(range(len(texts)), 2):
        match_rate = (signatures[i] == signatures[j]).mean()
        assert match_rate == pytest.approx(
            probminhash.similarity(shingles, i, j), abs=0.025
        )


def test_signatures_are_independent_of_batching():
    texts = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([0, 3, 9, 200, 20_000])
    ]

    def compute_signatures(batch: list[str]) -> list:
        shingles = probminhash.weighted_shingles(pa.array(batch), 5)
        return probminhash.compute_signatures(shingles, 192).tolist()

    assert compute_signatures(texts) == [
        compute_signatures([text])[0] for text in texts
    ]


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    rows = enumerate(
        [
            make_text("a", 100),
            make_text("A", 80),
            make_text("b", 100),
            make_text("b", 79),
        ]
    )
    clusters_df = near_duplicates.classes(documents(rows))
    assert_same_rows(clusters_df, [(0, 0, 2), (1, 0, 2), (2, 2, 1), (3, 3, 1)])


def test_clusters_match_brute_force_when_groups_span_many_tiles(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates, "TILE_BYTES", 4 * near_duplicates.MIN_TEXT_BYTES
    )
    monkeypatch.setattr(near_duplicates, "HOT_GROUP_ROWS", 20)
    rows = make_duplicate_clusters()
    expected = brute_force_classes(rows)
    assert_same_rows(near_duplicates.classes(documents(rows)), expected)
    assert {1, 26, 90} <= {size for _, _, size in expected}


@pytest.mark.parametrize("with_template", [False, True])
def test_templated_texts_cluster_only_when_template_is_present(
    spark, monkeypatch, with_template
):
    monkeypatch.setattr(
        near_duplicates, "TILE_BYTES", 16 * near_duplicates.MIN_TEXT_BYTES
    )
    # Similarity is 0.83 to the template and 0.71 between texts. All pairs would need 250,000 tiles.
    template = " ".join(f"w{n}" for n in range(54))
    rows = [
        (n, template + "".join(f" {n}x{k}" for k in range(10))) for n in range(8000)
    ]
    clusters_df = near_duplicates.classes(
        documents(rows + [(8000, template)] * with_template)
    )
    assert_same_rows(
        clusters_df.select("class_size").distinct(), [(8001 if with_template else 1,)]
    )


def test_all_edge_case_rows_are_assigned_a_cluster(spark):
    rows = edge_case_rows()
    rows += [
        (50, rows[9][1].upper().replace("É", "é") + " and more"),
        (None, rows[10][1]),
    ]
    clusters_df = near_duplicates.classes(with_conflicting_columns(documents(rows)))
    assert_same_rows(clusters_df, brute_force_classes(rows))


def test_deduplicate_keeps_one_row_per_cluster(as_if_large):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a + " more"),
        (3, text_a + " more"),
        (None, text_a),
        (None, text_b),
        (None, text_b),
    ]
    input_df = with_conflicting_columns(
        documents([*rows, (5, text_c), (9, None), (8, ""), (10, " ")])
    )
    deduplicated_df = near_duplicates.deduplicate(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [(3, text_a + " more"), (None, text_b), (5, text_c), (8, "")]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_table(spark):
    assert near_duplicates.classes(documents([])).collect() == []


def test_classes_query(spark, small_data):
    expected = brute_force_classes(
        stored_rows(small_data, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.near_duplicate_classes(spark, small_data), expected)
