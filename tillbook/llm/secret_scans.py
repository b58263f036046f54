"""Detect and redact credentials in text.

Three patterns detect secrets with a known format; their findings are always reported. In addition,
``guess_costs`` scores every value in a credential context against a dictionary ranked by word
frequency over the whole corpus. A hard-to-guess value is a ``strong`` secret, and an easily guessed
but password-like value is a ``weak`` one. Ordinary words, masks and placeholders are ignored.
"""

import re
from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import counting, guess_costs
from tillbook.llm.batches import RaggedArray, as_list, iter_slices, sanitize_text
from tillbook.llm.words import split_words
from tillbook.operators.joins import split_by_key_bitmap
from tillbook.scratch import materialize

# For each kind, a regex that captures the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KINDS = (*PATTERNS, "strong", "weak")

NAME_PATTERN = r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"
VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'`]*[^\s"'`.,;:)]))"""
# Credential contexts: assignments, prose, command-line options, headers and URLs.
CONTEXT_PATTERNS = (
    rf"""{NAME_PATTERN}["']? *(?::=|=>|[:=]) *{VALUE_PATTERN}""",
    rf"(?i:pass(?:word|phrase|code) (?:is|was)):? +{VALUE_PATTERN}",
    rf"--{NAME_PATTERN} +{VALUE_PATTERN}",
    r"(?i:authorization: *(?:bearer|basic)) +([A-Za-z0-9+/_.=~-]+)",
    r"://[^\s/:@]+:([^\s/@]+)@",
)

# Common placeholders such as "your_key_here", matched against the whole value.
PLACEHOLDER_PATTERN = (
    rf"(?i)(?:(?:put|enter|insert)[_ -]?)?your[a-z_ -]*(?:{NAME_PATTERN}|key|here)"
    rf"|\**(?:{NAME_PATTERN}[_ -]?)?(?:example|placeholder|redacted)(?:[_ -]?(?:{NAME_PATTERN}|key|value))?\**"
)
# Unlike random strings, identifiers have digits only at the ends of their words.
LABEL_PATTERN = r"(?:[A-Za-z_. -]|\d(?![A-Za-z]))++"
ARGUMENT_PATTERN = r"""(?:[\w .,:=/$*+|~-]|"[^"\n]*+"|'[^'\n]*+')"""
INNER_BRACKETS_PATTERN = rf"\({ARGUMENT_PATTERN}*+\)|\[{ARGUMENT_PATTERN}*+\]"
BRACKETS_PATTERN = rf"\((?:{ARGUMENT_PATTERN}|{INNER_BRACKETS_PATTERN})*+\)|\[(?:{ARGUMENT_PATTERN}|{INNER_BRACKETS_PATTERN})*+\]"
# Expressions that reference a value stored elsewhere: calls and lookups, templates, and variables.
EXPRESSION_PATTERNS = (
    rf"\$?[A-Za-z_][\w.]*+(?:{BRACKETS_PATTERN})(?:\.[A-Za-z_]+|{BRACKETS_PATTERN})*+",
    r"""(?:[A-Za-z_][\w.]*+[(\[])++(?=["'\r\n])""",
    rf"\$\{{+[\w. -]++\}}|\$\({ARGUMENT_PATTERN}++\)|%{LABEL_PATTERN}%|%\({LABEL_PATTERN}\)s",
    rf"\{{+{LABEL_PATTERN}\}}|<{LABEL_PATTERN}>|\[{LABEL_PATTERN}\]",
    r"\$(?:env:)?[A-Z_][A-Z0-9_]*",
    r"\$[a-z_]+(?:[A-Z][a-z]{2,}|(?:\.|->)[a-z_]+)*",
)

# Well-known passwords, most common first. They rank ahead of the corpus's own words.
COMMON_PASSWORDS = """
    123456 password qwerty abc123 letmein welcome admin iloveyou monkey dragon football baseball
    sunshine princess master shadow superman trustno1 changeme hunter secret login root guest
""".split()

# Broadcast at most this many of the most frequent words. Other ranks are looked up with a join.
MAX_BROADCAST_WORDS = 100_000
LOOKUP_BATCH_ROWS = 2**16

# A strong secret takes at least 10 ** STRONG_GUESS_COST guesses.
STRONG_GUESS_COST = 12
# Shorter values are secrets only if they are well-known passwords.
MIN_SECRET_LENGTH = 6

MASK = "[SECRET]"

SPAN_FIELDS = {
    "kind": ("string", pa.string()),
    "start": ("long", pa.int64()),
    "end": ("long", pa.int64()),
    "guess_cost": ("double", pa.float64()),
}
Span = tuple[str, int, int, float | None]


class WordRanks(dict[str, int]):
    """Ranks of the most frequent words, backed by a ``table`` of every ``key`` and its ``rank``.

    ``scan`` and ``redact`` fall back to the table for words missing from the mapping. If ``table``
    is None, the mapping is complete.
    """

    def __init__(self, common_ranks: Mapping[str, int], table: DataFrame | None):
        super().__init__(common_ranks)
        self.table = table


def build_word_ranks(
    documents: DataFrame, size: int = MAX_BROADCAST_WORDS
) -> WordRanks:
    """Build an attack dictionary: common passwords, then corpus words by descending frequency.

    Words are lower-cased, stripped of surrounding punctuation and counted over all texts. Ties get
    the maximum rank of their group. Only alphabetic words that occur more than once are included.
    Credential values are not counted, so that a duplicated secret does not look easy to guess.
    At most ``size`` words are held in memory, which does not affect ``scan`` or ``redact`` results.
    """

    def extract_words(texts: pa.Array) -> RaggedArray:
        words = split_words(pc.ascii_lower(_mask_credentials(texts)))
        return RaggedArray(
            pc.ascii_trim(words.values.view(pa.string()), ".,;:!?\"'()"), words.bounds
        )

    texts = documents.select(
        sanitize_text().alias("text"), F.lit(False).alias("marked")
    )
    word_pattern = rf"^\p{{L}}{{{guess_costs.MIN_PATTERN_LENGTH},{guess_costs.MAX_PATTERN_LENGTH}}}\z"
    counts = counting.count(texts, counting.KeyExtractor(extract_words, "string")).drop(
        "marked"
    )
    repeated_words = materialize(counts.filter("occurrences > 1"), "words")
    words = repeated_words.filter(F.col("key").rlike(word_pattern))

    # Rank depends only on the count, and n occurrences give fewer than sqrt(2n) distinct counts.
    rank_rows, n_words = [], 0
    for occurrences, n_tied in sorted(
        words.groupBy("occurrences").count().collect(), reverse=True
    ):
        n_words += n_tied
        rank_rows.append(
            {"occurrences": occurrences, "rank": len(COMMON_PASSWORDS) + n_words}
        )
    schema = pa.schema({"occurrences": pa.int64(), "rank": pa.int64()})
    rank_by_count = documents.sparkSession.createDataFrame(
        pa.Table.from_pylist(rank_rows, schema)
    )
    ranked_words = words.join(F.broadcast(rank_by_count), "occurrences")

    top_words = counting.most_frequent_keys(ranked_words, size)
    ranks = dict(zip(top_words["key"].to_pylist(), top_words["rank"].to_pylist()))
    password_ranks = {word: rank for rank, word in enumerate(COMMON_PASSWORDS, 1)}
    return WordRanks(
        ranks | password_ranks,
        ranked_words.select("key", "rank") if len(ranks) < n_words else None,
    )


def scan(
    documents: DataFrame, ranks: Mapping[str, int], whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start``, ``end`` and ``guess_cost``.

    A span covers the secret value, in code points with an exclusive end. Spans may overlap, and are
    sorted by start and then in ``KINDS`` order. Only strong and weak secrets have a guess cost. A
    null or empty text has no spans. All rows and other columns are preserved.

    With ``whole_matches``, pattern findings cover the entire regex match, so an ``assign`` span
    starts at the name that the secret is assigned to.
    """
    arrow_type = pa.list_(
        pa.struct({name: types[1] for name, types in SPAN_FIELDS.items()})
    )
    fields = ", ".join(f"{name}: {types[0]}" for name, types in SPAN_FIELDS.items())

    def to_span_array(texts: pa.Array, spans_by_row: dict[int, list[Span]]) -> pa.Array:
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], arrow_type
        )

    result_type = f"array<struct<{fields}>>"
    return _with_findings(
        documents, ranks, "secrets", to_span_array, result_type, whole_matches
    )


def redact(
    documents: DataFrame, ranks: Mapping[str, int], mask: str = MASK
) -> DataFrame:
    """Replace the spans of ``text`` that ``scan`` finds with ``mask``. Nothing else changes."""

    def mask_texts(texts: pa.Array, spans_by_row: dict[int, list[Span]]) -> pa.Array:
        masked = {
            row: _masked(texts[row].as_py(), [span[1:3] for span in spans], mask)
            for row, spans in spans_by_row.items()
        }
        return pa.array(map(masked.get, range(len(texts))), pa.string())

    masked_df = _with_findings(documents, ranks, "_masked", mask_texts, "string")
    return masked_df.withColumn("text", F.coalesce("_masked", "text")).drop("_masked")


def find_secrets(
    text: str, ranks: Mapping[str, int], whole_matches: bool = False
) -> list[Span]:
    """Return the spans that ``scan`` reports for a single text, using in-memory word ranks."""
    spans: list[Span] = [
        (kind, *match.span(0 if whole_matches else 1), None)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    for start, end in _find_credential_spans(text):
        if not _is_placeholder(text, start, end) and (
            classification := _classify_credential(text[start:end], ranks)
        ):
            spans.append((classification[0], start, end, classification[1]))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _values(pattern: str, text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span(match.lastindex) for match in re.finditer(pattern, text, re.ASCII)
    )


def _find_credential_spans(text: str) -> list[tuple[int, int]]:
    """Return the sorted (start, end) offsets of the values in credential contexts."""
    return sorted(
        {span for pattern in CONTEXT_PATTERNS for span in _values(pattern, text)}
    )


def _mask_credentials(texts: pa.Array) -> pa.Array:
    """Replace each value in a credential context with a mask that is not ranked as a word."""
    has_credential = pc.match_substring_regex(texts, "|".join(CONTEXT_PATTERNS))
    masked = [
        _masked(text, _find_credential_spans(text), MASK)
        for text in as_list(texts.filter(has_credential))
    ]
    return pc.replace_with_mask(texts, has_credential, pa.array(masked, texts.type))


def _is_placeholder(text: str, start: int, end: int) -> bool:
    """Return whether a single placeholder, variable, template or call covers the entire value."""
    if re.fullmatch(PLACEHOLDER_PATTERN, text[start:end], re.ASCII):
        return True
    # An unquoted value may end before its expression does, or include enclosing brackets.
    limit = end if text[start - 1] in "\"'" else len(text)
    regexes = (
        re.compile(rf"(?:{pattern})[)\]}}]*", re.ASCII)
        for pattern in EXPRESSION_PATTERNS
    )
    return any(
        (match := regex.match(text, start, limit)) and match.end() >= end
        for regex in regexes
    )


def _classify_credential(
    value: str, ranks: Mapping[str, int]
) -> tuple[str, float] | None:
    """Return the kind and guess cost of a credential value, or None if it is not a secret."""
    is_common = any(
        spelling in COMMON_PASSWORDS
        for spelling in guess_costs.spelling_variants(value)
    )
    if (len(value) < MIN_SECRET_LENGTH and not is_common) or len(set(value)) == 1:
        return None
    segments = guess_costs.segmentation(value, ranks)
    cost = guess_costs.total_cost(segments)
    parts = [(segment.kind, value[segment.start : segment.end]) for segment in segments]
    # Prose consists of dictionary words and short fragments such as suffixes, spaces and short words.
    is_prose = value.replace(" ", "").isalpha() and all(
        kind == "word"
        or max(map(len, part.split()), default=0) <= guess_costs.MIN_PATTERN_LENGTH
        for kind, part in parts
    )
    if cost >= STRONG_GUESS_COST and not (is_prose and " " in value):
        return "strong", cost
    return ("weak", cost) if not is_prose or is_common else None


def _with_findings(
    documents: DataFrame,
    ranks: Mapping[str, int],
    column_name: str,
    build_result: Callable[[pa.Array, dict[int, list[Span]]], pa.Array],
    result_type: str,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a column that ``build_result`` computes from the texts and any findings, keyed by row."""
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(dict(ranks))
    # Prefilter in one linear pass with Arrow's regex engine, as few texts need a full scan.
    prefilter_pattern = "|".join(
        [*(pattern for pattern, _ in PATTERNS.values()), *CONTEXT_PATTERNS]
    )

    def scan_slice(texts: pa.Array, rare_ranks: pa.Array) -> pa.Array:
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, prefilter_pattern))
        common_ranks = broadcast_ranks.value
        findings = (
            find_secrets(
                text,
                ChainMap(common_ranks, dict(row_ranks)) if row_ranks else common_ranks,
                whole_matches,
            )
            for text, row_ranks in zip(
                as_list(texts.take(rows)), rare_ranks.take(rows).to_pylist()
            )
        )
        return build_result(
            texts, {row: spans for row, spans in zip(as_list(rows), findings) if spans}
        )

    def scan_batch(texts: pa.Array, rare_ranks: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                scan_slice(texts[row_slice], rare_ranks[row_slice])
                for row_slice in iter_slices(texts)
            ]
        )

    if isinstance(ranks, WordRanks) and ranks.table is not None:
        input_df = _with_rare_ranks(documents, ranks.table, broadcast_ranks)
    else:
        input_df = documents.withColumn(
            "_rare_ranks", F.lit(None).cast("map<string, long>")
        )
    # Mark as nondeterministic, or the optimizer may repeat the UDF wherever its result is used.
    scan_udf = F.arrow_udf(scan_batch, result_type).asNondeterministic()
    return input_df.withColumn(
        column_name, scan_udf(sanitize_text(), "_rare_ranks")
    ).drop("_rare_ranks")


def _with_rare_ranks(
    documents: DataFrame, table: DataFrame, broadcast_ranks: Broadcast
) -> DataFrame:
    """Add ``_rare_ranks``: ranks of each text's credential words missing from ``broadcast_ranks``.

    Only texts that have such words need a shuffle. On a hash collision, texts also receive each
    other's words, which does not affect any guess cost.
    """

    def iter_lookup_keys(batch: pa.RecordBatch) -> Iterator[tuple[int, str]]:
        candidates = batch.filter(
            pc.match_substring_regex(batch["text"], "|".join(CONTEXT_PATTERNS))
        )
        common_ranks = broadcast_ranks.value
        for text, text_hash in set(zip(*map(as_list, candidates.columns))):
            for value in {
                text[start:end] for start, end in _find_credential_spans(text)
            }:
                words = guess_costs.candidate_words(value)
                yield from (
                    (text_hash, word) for word in words if word not in common_ranks
                )

    def iter_lookup_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"_text_hash": pa.int64(), "key": pa.string()})
        for batch in batches:
            pairs = (
                pair
                for row_slice in iter_slices(batch["text"])
                for pair in iter_lookup_keys(batch[row_slice])
            )
            while chunk := list(islice(pairs, LOOKUP_BATCH_ROWS)):
                yield pa.record_batch(list(zip(*chunk)), schema=schema)

    hashed_df = documents.withColumn("_text_hash", F.xxhash64("text"))
    texts = hashed_df.select(sanitize_text().alias("text"), "_text_hash")
    matched_words = texts.mapInArrow(
        iter_lookup_batches, "_text_hash long, key string"
    ).join(table, "key")
    rank_map = F.map_from_entries(F.collect_set(F.struct("key", "rank"))).alias(
        "_rare_ranks"
    )
    rare_ranks = materialize(
        matched_words.groupBy("_text_hash").agg(rank_map), "rare-words"
    )
    candidate_df, unmatched_df = split_by_key_bitmap(
        hashed_df, rare_ranks, ["_text_hash"]
    )
    # Force a sort-merge join: the maps compress so well that file size understates broadcast size.
    joined_df = candidate_df.join(rare_ranks.hint("merge"), "_text_hash", "left")
    return unmatched_df.unionByName(joined_df, allowMissingColumns=True).drop(
        "_text_hash"
    )


def _masked(text: str, spans: list[tuple[int, int]], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
