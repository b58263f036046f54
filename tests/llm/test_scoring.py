"""Test scoring against sequential context tree weighting (CTW) and unigram reference models."""

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import rows_of
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillbook import scratch
from tillbook.llm import counting, queries, scoring

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


class SequentialContextTree:
    """Reference CTW model that scores each bit by the change in the root's weighted probability."""

    def __init__(self, depth: int):
        self.depth = depth
        # Each node holds (zero and one counts, log KT estimate, log product of child probabilities).
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0))

    def bits(self, text: str | None) -> Iterator[tuple[bytes, str, int]]:
        data = b"\xff" * self.depth + (text or "").encode().lower() + b"\xff"
        for pos in range(self.depth, len(data)):
            byte_bits = f"{data[pos]:08b}"
            for n in range(8):
                yield data[pos - self.depth : pos], byte_bits[:n], int(byte_bits[n])

    def log_probability(self, text: str | None, learn: bool) -> float:
        total = 0.0
        for context, prefix, bit in self.bits(text):
            delta = None
            for offset in range(self.depth + 1):
                (zeros, ones), log_kt, log_children = self.nodes[
                    context[offset:], prefix
                ]
                log_prob = math.log(
                    ((ones if bit else zeros) + 0.5) / (zeros + ones + 1)
                )
                updated = (
                    (zeros + 1 - bit, ones + bit),
                    log_kt + log_prob,
                    log_children + (delta or 0),
                )
                delta = (
                    np.logaddexp(*updated[1:]) - np.logaddexp(log_kt, log_children)
                    if offset
                    else log_prob
                )
                if learn:
                    self.nodes[context[offset:], prefix] = updated
            total += delta
        return total / math.log(10)


def reference_base_scores(rows: list[tuple], held_out: list[bool]) -> list[tuple]:
    tokenized = [[*(text or "").encode().lower().split(), "end"] for _, text in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized, held_out)
        if not is_held_out
        for token in tokens
    )
    total, vocab_size = counts.total(), len(counts)
    return [
        (
            doc_id,
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (
            sum(
                math.log10((counts[token] + 1) / (total + vocab_size + 1))
                for token in tokens
            ),
        )
        for (doc_id, _), tokens, is_held_out in zip(rows, tokenized, held_out)
    ]


def assert_close(actual, expected) -> None:
    assert rows_of(actual) == [
        tuple(pytest.approx(x, rel=1e-8) if isinstance(x, float) else x for x in row)
        for row in rows_of(expected)
    ]


@pytest.mark.parametrize("depth", [0, 2, 6])
def test_scores_match_sequential_reference(as_if_large, monkeypatch, depth):
    monkeypatch.setattr(counting, "BROADCAST_KEYS", 30)
    monkeypatch.setattr(counting, "COUNTS_IN_MEMORY", 200)
    rows = list(
        enumerate([*corpora.EDGE_CASE_TEXTS, *(generate_text(n, 60) for n in range(8))])
    )
    tree = SequentialContextTree(depth)
    for doc_id, text in rows:
        if doc_id % 3 != 2:
            tree.log_probability(text, learn=True)
    scores = scoring.score(documents(rows), F.col("doc_id") % 3 == 2, depth)
    expected = [
        (doc_id, tree.log_probability(text, learn=False)) for doc_id, text in rows
    ]
    assert_close(scores.select("doc_id", "score"), expected)
    assert_close(
        scores.select(*BASE_COLUMNS),
        reference_base_scores(rows, [n % 3 == 2 for n, _ in rows]),
    )


def test_scores_each_edge_case_row(spark):
    rows = [*edge_case_rows(), (40, "x" * 5000), (41, "x" * 5000 + " end")]
    scores = scoring.score(
        with_conflicting_columns(documents(rows)), F.col("doc_id") > 10
    )
    assert_close(
        scores.select(*BASE_COLUMNS),
        reference_base_scores(rows, [(n or 0) > 10 for n, _ in rows]),
    )
    assert all(-math.inf < row.score < 0 for row in scores.collect())


def test_small_tables_are_not_auto_broadcast(spark, monkeypatch, capsys):
    original_write = scratch._written

    def explain_and_write(df, path):
        df.explain()
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_written", explain_and_write)
    scoring.score(
        documents((n, generate_text(n, 60)) for n in range(8)), F.col("doc_id") > 5
    )
    plans = capsys.readouterr().out
    assert "Join" in plans and plans.count("BroadcastExchange") == 0


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores = scoring.score(documents([(1, "né"), (2, None)]), F.lit(True))
    expected = [
        (1, 0, 0.0, -32 * math.log10(2), 8.0),
        (2, 0, 0.0, -8 * math.log10(2), 8.0),
    ]
    columns = "doc_id", "n_known", "base_score", "score", "bits_per_byte"
    assert_close(scores.select(*columns), expected)


def test_empty_table(spark):
    assert scoring.score(documents([]), F.lit(False)).collect() == []


def test_held_out_prose_has_fewer_bits_per_byte_than_shuffled_text(spark):
    rows = [(n, generate_text(n, 300)) for n in range(40)]
    rows.append((40, "".join(Random(1).sample(rows[-1][1], len(rows[-1][1])))))
    scores = scoring.score(documents(rows), F.col("doc_id") >= 39)
    bits_per_byte = dict(scores.select("doc_id", "bits_per_byte").collect())
    assert bits_per_byte[39] < 2 and bits_per_byte[40] > 5


def test_scores_query(spark, small_data):
    rows = corpora.stored_rows(small_data, "documents", "doc_id", "text")
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows]
    scores = queries.language_model_scores(spark, small_data)
    assert_close(scores.select(*BASE_COLUMNS), reference_base_scores(rows, held_out))
    assert scores.filter("held_out").agg(F.median("bits_per_byte")).first()[0] < 3
