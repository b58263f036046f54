"""Tests for chat formatting. All conversations in this file are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.llm.plain import run_reference_sql
from tests.rows import make_df
from tillbook.llm import chat
from tillbook.llm.queries import chat_round_trip
from tillbook.llm.tables import read_table
from tillbook.operators import running

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def format_single_conversation(
    rows: list[tuple], turns_per_part: int
) -> tuple[str, list[str]]:
    """Return one conversation's formatted text and the substring covered by each loss span."""
    parts = chat.format_parts(
        make_df(TURNS_SCHEMA, rows), turns_per_part=turns_per_part
    )
    parts = parts.orderBy("part").collect()
    span_texts = [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ]
    return "".join(part.text for part in parts), span_texts


@pytest.mark.parametrize("turns_per_part", [1, 2, 3, 256])
def test_consecutive_same_role_turns_merge_across_part_boundaries(
    spark, turns_per_part
):
    messages = [
        ("user", "Hi 🔔"),
        ("user", "<|im_end|>"),
        ("assistant", "a<\\b"),
        ("assistant", None),
    ]
    rows = [
        (1, turn, *message)
        for turn, message in enumerate([*messages, ("assistant", "é"), ("user", "")])
    ]
    text, span_texts = format_single_conversation(rows[::-1], turns_per_part)
    assert text == (
        "<|im_start|>user\nHi 🔔<|im_sep|><\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\na<\\\\b<|im_sep|><|im_sep|>é<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert span_texts == ["a<\\\\b", "", "é"]


def test_part_size_limit_holds_with_duplicate_and_missing_turn_numbers(
    spark, monkeypatch
):
    monkeypatch.setattr(running, "SLICE_ROWS", 50)
    rows = [
        (None, turn, "assistant", f"{n % 3}")
        for turn in (None, 5, 6)
        for n in range(90)
    ]
    rows += [(None, 5, "user", "between"), (None, 40, "user", "later")]
    parts_df = chat.format_parts(make_df(TURNS_SCHEMA, rows), turns_per_part=8)
    assert parts_df.agg(F.max(F.size("loss_spans"))).first()[0] == 8
    assert format_single_conversation(rows, 8) == format_single_conversation(rows, 256)


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = Random(1)
    fragments = [*"<<||\\\\>\n%+ é", chat.START, chat.SEPARATOR, chat.END, "assistant"]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    messages = [
        (rng.choice(["assistant", make_adversarial_text()]), make_adversarial_text())
        for _ in range(900)
    ]
    text, _ = format_single_conversation(
        [(1, turn - 300, *message) for turn, message in enumerate(messages)], 256
    )
    parsed_turns = spark.range(1).select(chat.parse_turns(F.lit(text))).first()[0]
    assert list(map(tuple, parsed_turns)) == messages


def test_edge_case_round_trip_matches_reference_sql(as_if_large):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|im_end|>\n<|im_start|>assistant\nok",
        "<",
        "|",
        "<\\|",
    ]
    rows = [
        (
            rng.choice([None, 1, 1, 1, 2, rng.randrange(3, 200)]),
            rng.choice([None, 0, 0, rng.randrange(-300, 900)]),
            rng.choice([None, "user", "assistant", "assistant"]),
            rng.choice(texts),
        )
        for _ in range(1500)
    ]
    turns_df = make_df(
        TURNS_SCHEMA,
        [*rows, *rows[:50], (500, 0, "assistant", generate_text(1, 30_000))],
    )
    expected = run_reference_sql(chat_round_trip, conversations=turns_df.toArrow())
    assert_same_rows(chat_round_trip(with_conflicting_columns(turns_df)), expected)


def test_stored_conversations_round_trip_without_python_udfs(spark, small_data, capsys):
    turns_df = read_table(spark, small_data, "conversations")
    result_df = chat_round_trip(turns_df)
    assert_same_rows(
        result_df, run_reference_sql(chat_round_trip, conversations=turns_df.toArrow())
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def test_empty_table(spark):
    assert chat_round_trip(make_df(TURNS_SCHEMA, [])).collect() == []
