"""Test text statistics against reference counts, and learned rules against held-out labels."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.rows import make_df
from tillbook.llm import decision_lists, quality, queries
from tillbook.llm.decision_lists import Condition, Rule
from tillbook.llm.tables import read_table

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def reference_base_stats(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_stats_for_edge_cases_and_threshold_boundaries(as_if_large):
    def make_repetitive_text(num_filler_words: int) -> str:
        return (
            "a b c d e "
            + " ".join(f"w{n}" for n in range(num_filler_words))
            + " a b c d e"
        )

    texts = [
        make_repetitive_text(40),
        make_repetitive_text(39),
        "a b c d e",
        "a b c",
        "d e",
        "x " * 6,
        "#*$%&|<> é",
    ]
    rows = edge_case_rows() + list(
        enumerate([*texts, generate_text(7, 9), generate_text(7, 10)], 100)
    )
    verdicts_df = quality.assess_quality(with_conflicting_columns(documents(rows)), [])
    assert_same_rows(
        verdicts_df.select("doc_id", *BASE_COLUMNS),
        [(n, *reference_base_stats(t)) for n, t in rows],
    )
    assert {
        row.doc_id for row in verdicts_df.filter("kept AND doc_id >= 100").collect()
    } == {100, 108}


def test_additional_stats_match_hand_computed_values(spark):
    verdicts_df = quality.assess_quality(
        documents([(1, "GO go go, 42!\n\ngo go"), (2, "go")]), []
    )
    columns = (
        "n_lines",
        "n_capitals",
        "n_digits",
        "n_punctuation",
        "n_echo_words",
        "top_word_count",
    )
    assert_same_rows(
        verdicts_df.select(*columns), [(2, 2, 2, 2, 1, 3), (1, 0, 0, 0, 0, 1)]
    )


def test_fit_rules_learns_conjunctions_and_prunes_label_noise():
    rng = np.random.default_rng(1)

    def generate_examples(size: int) -> tuple[dict, np.ndarray]:
        features = {name: rng.random(size) for name in "abcd"}
        return features, (features["a"] > 0.7) & (features["b"] <= 0.4) | (
            features["c"] > 0.9
        )

    train_features, labels = generate_examples(4000)
    rules = decision_lists.fit_rules(train_features, labels ^ (rng.random(4000) < 0.03))
    test_features, labels = generate_examples(4000)
    assert (
        np.any([rule.holds(test_features) for rule in rules], axis=0) == labels
    ).mean() > 0.98
    assert sum(len(rule.conditions) for rule in rules) <= 8


def test_single_class_or_constant_features_produce_no_rules():
    features = {"a": np.arange(30.0)}
    assert decision_lists.fit_rules(features, np.ones(30, bool)) == []
    assert decision_lists.fit_rules(features, np.zeros(30, bool)) == []
    assert decision_lists.fit_rules({"a": np.ones(30)}, np.arange(30) < 15) == []


def test_rejection_reason_is_first_matching_rule(spark):
    is_long = Condition("n_words", True, 30.0)
    mostly_uppercase = Condition("capital_share", True, 0.5)
    rules = [Rule((is_long, mostly_uppercase)), Rule((mostly_uppercase,))]
    texts = [
        generate_text(1, 40).upper(),
        generate_text(2, 30).upper(),
        generate_text(3, 40),
        "SHORT",
    ]
    input_df = with_conflicting_columns(documents(enumerate(texts)))
    expected_reasons = [
        "n_words > 30.0 AND capital_share > 0.5",
        "capital_share > 0.5",
        None,
        "base",
    ]
    verdicts_df = quality.assess_quality(input_df, rules)
    assert_same_rows(
        verdicts_df.select("doc_id", "rejected_by"), enumerate(expected_reasons)
    )
    assert (
        quality.filter_by_quality(input_df, rules).collect()
        == input_df.filter("doc_id = 2").collect()
    )


def test_learn_rules_ignores_null_duplicate_and_conflicting_labels(as_if_large):
    rows = [
        (n, generate_text(n, 60).replace(" ", " | ") if n % 3 else generate_text(n, 60))
        for n in range(60)
    ]
    labels = [(n, int(n % 3 == 0)) for n in range(50)]
    rules = quality.learn_rules(documents(rows), make_df(LABELS_SCHEMA, labels))
    dirty_labels = [(None, 0), (51, None), (52, 0), (52, 1), (53, 7), (999, 0), *labels]
    dirty_docs_df = with_conflicting_columns(
        documents(rows[::-1] + rows[:9] + [(None, None)])
    )
    assert (
        rules
        and quality.learn_rules(
            dirty_docs_df, make_df(LABELS_SCHEMA, labels + dirty_labels)
        )
        == rules
    )
    rules_from_sample = quality.learn_rules(
        documents(rows), make_df(LABELS_SCHEMA, labels), max_examples=12
    )
    assert 0 < sum(rule.positives for rule in rules_from_sample) <= 12


def test_empty_tables(spark):
    assert quality.learn_rules(documents([]), make_df(LABELS_SCHEMA, [(1, 0)])) == []
    assert (
        quality.learn_rules(documents(edge_case_rows()), make_df(LABELS_SCHEMA, []))
        == []
    )
    assert quality.assess_quality(documents([]), []).collect() == []


@pytest.mark.parametrize(
    "examples, junk_kept", [(400, 0.03), (quality.MAX_EXAMPLES, 0.02)]
)
def test_learned_rules_generalize_to_held_out_labels(
    spark, large_data, examples, junk_kept
):
    docs_df, labels_df = (
        read_table(spark, large_data, name) for name in ("documents", "labels")
    )
    rules = quality.learn_rules(docs_df, labels_df.filter("doc_id % 2 = 0"), examples)
    verdicts_df = quality.assess_quality(docs_df, rules).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rate_by_label = dict(
        verdicts_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    good_passing_base_df = verdicts_df.filter("quality = 1 AND NOT base_failed")
    assert pass_rate_by_label[0] < junk_kept
    assert good_passing_base_df.agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.995


def test_verdicts_query(spark, small_data):
    rows = corpora.stored_rows(small_data, "documents", "doc_id", "text")
    verdicts_df = queries.quality_verdicts(spark, small_data)
    assert_same_rows(
        verdicts_df.select("doc_id", *BASE_COLUMNS),
        [(n, *reference_base_stats(t)) for n, t in rows],
    )
    assert verdicts_df.filter("kept AND base_failed").isEmpty()
    assert not verdicts_df.filter("NOT kept AND NOT base_failed").isEmpty()
