"""Tests for secret scanning and redaction. All keys and passwords in this file are fake."""

import re
import time
from functools import cache
from hashlib import sha256
from itertools import islice, product
from math import log10
from random import Random

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from tillbook.llm import guess_costs, queries, secret_scans

WORDS = "password dragon summer required stored the vault correct horse battery staple".split()
RANKS = {word: 2 + 300 * index for index, word in enumerate(WORDS)}
ACCESS_KEY = "AKIA" + "MADEUP12" * 2


def reference_pattern_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    keywords = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = keywords + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.I | re.A), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end, _ in secret_scans.find_secrets(text, RANKS)
    ]


@pytest.mark.parametrize(
    "value, expected",
    [
        ("Dr@g0n1987", [("word", "Dr@g0n"), ("date", "1987")]),
        ("summer24.12.2003", [("word", "summer"), ("date", "24.12.2003")]),
        ("asdfghjkl#7Kq", [("walk", "asdfghjkl"), ("brute", "#7Kq")]),
        ("x9!x9!x9!mnopqrs", [("repeat", "x9!x9!x9!"), ("walk", "mnopqrs")]),
        ("", []),
    ],
)
def test_segmentation_matches_known_examples(value, expected):
    segments = guess_costs.segmentation(value, RANKS)
    assert [
        (segment.kind, value[segment.start : segment.end]) for segment in segments
    ] == expected


def test_segmentation_minimizes_guess_cost():
    rng = Random(1)
    parts = [*WORDS[:3], "1999", "0102", "qwer", "aaa", "ab", "Z", "7", "é", "$"]
    for _ in range(300):
        value = "".join(rng.choices(parts, k=rng.randint(1, 5)))
        matches_by_start = list(guess_costs.match_patterns(value, RANKS))

        @cache
        def min_cost(start: int) -> float:
            if start == len(value):
                return 0.0
            ends = range(start + 1, len(value) + 1)
            candidates = [
                (end, sum(map(guess_costs.character_cost, value[start:end])))
                for end in ends
            ]
            candidates += [
                (segment.end, segment.cost) for segment in matches_by_start[start]
            ]
            return guess_costs.SEGMENT_COST + min(
                cost + min_cost(end) for end, cost in candidates
            )

        segments = guess_costs.segmentation(value, RANKS)
        assert (
            "".join(value[segment.start : segment.end] for segment in segments) == value
        )
        assert guess_costs.total_cost(segments) == pytest.approx(min_cost(0))


@pytest.mark.parametrize(
    "text, expected",
    [
        ("pwd: Zk8#vQ2!mW9x.", [("strong", "Zk8#vQ2!mW9x")]),
        ("My password is Summer2019, sadly", [("weak", "Summer2019")]),
        ("the password was dragon", [("weak", "dragon")]),
        ("db://ann:qwerty12@host/x", [("weak", "qwerty12")]),
        ("run --token 'Jx7 Pq2 Lm9 Vb4' now", [("strong", "Jx7 Pq2 Lm9 Vb4")]),
        ("Authorization: Bearer uT7xP0qLz3Vb9Km2", [("strong", "uT7xP0qLz3Vb9Km2")]),
        (
            "passphrase=correcthorsebatterystaple",
            [("strong", "correcthorsebatterystaple")],
        ),
        (
            'Token = "Zk8vQ2mW9x!r"',
            [("assign", "Zk8vQ2mW9x"), ("strong", "Zk8vQ2mW9x!r")],
        ),
        ("password: required", [("assign", "required")]),
        ("A password is required. The password is stored.", []),
        (
            'pwd="stored in the vault" pwd=${DB_PWD} pwd=******** pwd=read_pwd(1) pwd=1',
            [],
        ),
    ],
)
def test_detects_secrets_in_credential_contexts(text, expected):
    assert detect_secrets(text) == expected


# These passwords are fake test data.
@pytest.mark.parametrize(
    "form, value, kind",
    [
        ("password={}", "admin", "weak"),
        ("mysql://root:{}@host", "root", "weak"),
        ("pwd: {}", "Guest", "weak"),
        ("pwd: {}", "r00t", "weak"),
        ("password: {}", "$7kQ!x9Lm#2v", "strong"),
        ("password: {}", "$kQ7x9Lm2vZp", "strong"),
        ("pwd={}", "Xk9(aB3#zQ7!", "strong"),
        ("(pwd={})", "Xk9(aB3#zQ7!", "strong"),
        ("connect(pwd='{}')", "Xk9(aB3zQ7Lm", "strong"),
        ("pwd={}", "Xk9[aB3]zQ7!", "strong"),
        ("pwd={}", "%7kQ!x9Lm#2v", "strong"),
        ("pwd={}", "<7kQ!x9Lm#2v>", "strong"),
        ("pwd={}", "{Xk9aB3zQ7Lm}", "strong"),
        ("pwd={}", "[kQ]x9Lm#2v", "strong"),
        ("pwd={}", "${A}7kQ!x9Lm#2v", "strong"),
        ("pwd={}", "Xk9#your!zQ7", "strong"),
        ("pwd={}", "Example#7kQ!x9", "strong"),
    ],
)
def test_detects_short_common_and_placeholder_like_passwords(form, value, kind):
    assert detect_secrets(form.format(value)) == [(kind, value)]


@pytest.mark.parametrize(
    "value",
    [
        *"${DB_PWD} '${K8S_PWD}' $DB_PWD $dbPassword $this->pwd %DB_PWD% %(db_pwd)s".split(),
        *"{db_pwd} {{db.pwd}} <db-pwd> [SECRET] getpass() settings[name] ${DB_PWD}}".split(),
        *"YOUR_API_KEY yourPasswordHere example placeholder ***REDACTED*** short".split(),
        "<database password>",
        "$(fetch /run/db | head -1)",
        "vault.read(path, field='db').strip()",
        "os.environ['DB']",
        "str(decode(os.getenv('DB')))",
        "vault.read(\n    path\n)",
    ],
)
def test_ignores_placeholder_values(value):
    assert detect_secrets(f"pwd={value}, and more") == []


@pytest.mark.parametrize(
    "filler", [" pwd=a(", " pwd=a(\"' ", " pwd=<a", "{", "a(", "your_", "$a."]
)
def test_scans_unclosed_placeholders_in_near_linear_time(filler):
    start_time = time.process_time()
    secret_scans.find_secrets("pwd=" + filler * (40_000 // len(filler)) + "#", RANKS)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    "filler", ["a", "ab1", "token=", 'token="', "://a:", " ", ".", "pwd:."]
)
def test_scans_long_values_in_near_linear_time(filler):
    start_time = time.process_time()
    secret_scans.find_secrets(
        "password=" + filler * (40_000 // len(filler)) + "z", RANKS
    )
    assert time.process_time() - start_time < 10


def test_pattern_findings_match_regex_reference_on_edge_cases(as_if_large):
    rng = Random(2)
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "é🔔",
        "\n",
        "abcdefg",
    ]
    parts += ["0123456789abcdef", "AKIA", "ABCDEFGHIJ1", "2"]
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(800)]
    texts += [
        "token=secret:abcdefghij",
        f"{generate_text(1, 30_000)} secret={ACCESS_KEY}",
    ]
    rows = edge_case_rows() + list(enumerate(texts))
    scanned = secret_scans.scan(
        with_conflicting_columns(documents(rows)), RANKS
    ).collect()
    pattern_spans = [
        [span[:3] for span in row.secrets if span.guess_cost is None] for row in scanned
    ]
    assert pattern_spans == [reference_pattern_spans(text) for _, text in rows]
    assert {span[0] for spans in pattern_spans for span in spans} == set(
        secret_scans.PATTERNS
    )
    expected_secrets = [
        secret_scans.find_secrets(text or "", RANKS) for _, text in rows
    ]
    assert [list(map(tuple, row.secrets)) for row in scanned] == expected_secrets


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, f"🔔 token={ACCESS_KEY}!x9 and {'0f' * 16}."),
        (2, None),
        (3, ""),
        (4, "plain"),
    ]
    redacted = secret_scans.redact(with_conflicting_columns(documents(rows)), RANKS)
    expected = [(1, "🔔 token=[SECRET] and [SECRET]."), *rows[1:]]
    assert_same_rows(redacted.select("doc_id", "text"), expected)
    assert secret_scans.scan(redacted, RANKS).filter("size(secrets) > 0").isEmpty()


def test_dictionary_ranks_words_by_corpus_frequency(as_if_large):
    rows = enumerate(
        ["Oak oak, elm (ash) once x1y2 x1y2", None, "OAK. elm ash of of of of"]
    )
    first_corpus_rank = len(secret_scans.COMMON_PASSWORDS) + 1

    def get_corpus_ranks(ranks: dict[str, int]) -> dict[str, int]:
        return {
            word: rank - first_corpus_rank
            for word, rank in ranks.items()
            if rank >= first_corpus_rank
        }

    input_df = with_conflicting_columns(documents(rows))
    assert get_corpus_ranks(secret_scans.build_word_ranks(input_df)) == {
        "oak": 0,
        "elm": 2,
        "ash": 2,
    }
    assert get_corpus_ranks(secret_scans.build_word_ranks(input_df, size=2)) == {
        "oak": 0
    }


@pytest.mark.parametrize("copies", [1, 2, 1000])
def test_duplicate_documents_do_not_add_passwords_to_dictionary(spark, copies):
    # The password is fake test data.
    password = "xkqzvbtrwlmqpd"
    templates = ["the password is {}", "é pwd: {}.", "run --token '{}' now"]
    rows = [(n, template.format(password)) for n, template in enumerate(templates)]
    input_df = documents([(3, None), *rows, (4, "plain")] * copies)
    ranks = secret_scans.build_word_ranks(input_df)
    findings = secret_scans.scan(input_df, ranks).selectExpr(
        "doc_id", "inline(secrets)"
    )
    starts = [template.index("{") for template in templates]
    expected = [
        (n, "strong", start, start + len(password), 20.5)
        for n, start in enumerate(starts)
    ]
    rounded = findings.selectExpr(*findings.columns[:4], "round(guess_cost, 1) AS cost")
    assert_same_rows(rounded, expected * copies)
    assert (
        secret_scans.redact(input_df, ranks)
        .filter(f"contains(text, '{password}')")
        .isEmpty()
    )


def test_word_counts_exclude_credential_values(spark):
    # The passphrase is fake test data.
    passage = "Tea is required. The password is required. passphrase: 'vqzk xjwm plgh'"
    input_df = documents((n, f"{generate_text(n, 20)} {passage}") for n in range(3))
    ranks = secret_scans.build_word_ranks(input_df)
    assert "required" in ranks and not {"vqzk", "xjwm", "plgh"} & set(ranks)
    masked = passage.replace("vqzk xjwm plgh", "[SECRET]")
    assert all(
        row.text.endswith(masked)
        for row in secret_scans.redact(input_df, ranks).collect()
    )


def test_words_beyond_broadcast_limit_keep_their_ranks(spark):
    words = [
        "enascococi",
        *map("".join, islice(product("bdfghjklmp", repeat=6), 100_000)),
    ]
    # The passwords are fake test data.
    texts = [
        "the password is enascococi",
        "pwd: Enascococi1987",
        *[" ".join(words)] * 2,
    ]
    input_df = documents(enumerate(texts))
    scanned = (
        secret_scans.scan(input_df, secret_scans.build_word_ranks(input_df))
        .orderBy("doc_id")
        .collect()
    )
    rank = len(secret_scans.COMMON_PASSWORDS) + len(words)
    cost = pytest.approx(log10(2 * rank * 200) + 2 * guess_costs.SEGMENT_COST)
    spans = [list(map(tuple, row.secrets)) for row in scanned]
    assert spans == [[], [("weak", 5, 19, cost)], [], []]


@pytest.mark.parametrize("size", [0, 40, 100_000])
def test_findings_are_independent_of_broadcast_size(as_if_large, size):
    # The passwords are fake test data.
    rng = Random(3)
    cjk_word = "".join(map(chr, range(0x4E00, 0x4E18)))
    words = sorted(
        word
        for word in set(re.findall(r"\w+", generate_text(1, 120).lower()))
        if len(word) > 2
    )
    counts = {word: rng.randint(2, 9) for word in [*words, cjk_word, "dragon"]}
    reference_ranks = {
        word: rank for rank, word in enumerate(secret_scans.COMMON_PASSWORDS, 1)
    }
    for word, count in counts.items():
        corpus_rank = sum(other_count >= count for other_count in counts.values())
        reference_ranks.setdefault(
            word, len(secret_scans.COMMON_PASSWORDS) + corpus_rank
        )
    texts = [None, "", *(f"{word} " * count for word, count in counts.items())]
    texts += [
        f"pwd={w.title().replace('a', '@')}1999 --token {w * 3}#{words[0]}"
        for w in counts
    ]
    rows = [(n % 5 or None, text) for n, text in enumerate(texts + texts[-3:] * 5)]

    input_df = with_conflicting_columns(documents(rows))
    ranks = secret_scans.build_word_ranks(input_df, size)
    for transform in (secret_scans.scan, secret_scans.redact):
        result = transform(input_df, ranks)
        expected = transform(input_df, reference_ranks)
        assert result.dtypes == expected.dtypes
        assert sorted(map(repr, result.collect())) == sorted(
            map(repr, expected.collect())
        )


def test_empty_table(spark):
    assert (
        secret_scans.scan(
            documents([]), secret_scans.build_word_ranks(documents([]))
        ).collect()
        == []
    )


def test_findings_query_includes_key_name_in_assignment_spans(spark, tmp_path):
    # The keys and passwords are fake test data.
    cases = [
        (
            f'🔔 Token = "{"0f" * 16}"',
            (1, 0, 1),
            "assign:2:43,hex:11:43",
            ",weak:11:43",
        ),
        (f"APIKEY:{ACCESS_KEY}", (1, 1, 0), "assign:0:27,access:7:27", ",strong:7:27"),
        (f"{'0' * 31}api_key=xxxxxxxx", (1, 0, 1), "hex:0:32,assign:31:47", ""),
        ("password=xxxxxxx", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    documents(enumerate(case[0] for case in cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (
            doc_id,
            *counts,
            sha256(pattern_spans.encode()).hexdigest(),
            pattern_spans + scored_spans,
        )
        for doc_id, (_, counts, pattern_spans, scored_spans) in enumerate(cases)
    ]
    findings = queries.secret_findings(spark, str(tmp_path))
    assert_same_rows(findings.drop("lowest_guess_cost"), expected)


def test_findings_query(spark, large_data):
    expected = []
    for doc_id, text in stored_rows(large_data, "documents", "doc_id", "text"):
        spans = reference_pattern_spans(text, whole_matches=True)
        counts = (
            sum(span[0] == kind for span in spans) for kind in secret_scans.PATTERNS
        )
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                bool(spans),
            )
        )
    findings = queries.secret_findings(spark, large_data)
    assert_same_rows(
        findings.selectExpr(*findings.columns[:5], "spans != ''"), expected
    )
