"""Per-text counts for quality filtering, and the ratio features used to learn rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.batches import RaggedArray, map_slices, dictionary_encode
from tillbook.llm.words import split_words

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b".,;:!?"
REPEAT_NGRAM_SIZE = 5

COUNTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a five-word window that occurs more than once in the text",
    "n_lines": "lines with a word",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_punctuation": "characters among PUNCTUATION",
    "n_echo_words": "words equal to the word before",
    "top_word_count": "occurrences of the most frequent word",
}

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "top_word_share": ("top_word_count", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def compute_text_counts(text: Column) -> Column:
    """Return a struct of the ``COUNTS`` for a text. All counts are 0 for a null or empty text."""
    fields = ", ".join(f"{name}: long" for name in COUNTS)
    return map_slices(_compute_batch_counts, text, f"struct<{fields}>")


def compute_text_features(counts: Column) -> dict[str, Column]:
    """Return the word count and the ``RATIOS``. A ratio is 0 when its denominator is 0."""
    ratios = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {"n_words": counts["n_words"].cast("double")} | ratios


def _compute_batch_counts(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    bytes_by_word = RaggedArray.of(words.values)
    word_bytes = RaggedArray(bytes_by_word.values, bytes_by_word.bounds[words.bounds])

    def count_bytes(byte_values: bytes | range) -> np.ndarray:
        is_match = np.isin(np.arange(256), list(byte_values))
        positions = np.flatnonzero(is_match[word_bytes.values])
        return np.diff(np.searchsorted(positions, word_bytes.bounds))

    # Equal ids mean the same word in the same text.
    word_ids = _encode_pairs(words.owners(), dictionary_encode(words.values)[0])
    repeats_previous = np.zeros(len(word_ids), bool)
    repeats_previous[1:] = word_ids[1:] == word_ids[:-1]
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, words.owners(), np.bincount(word_ids)[word_ids])
    n_lines, n_distinct_lines = _count_lines(texts)
    counts = {
        "n_words": words.sizes,
        "word_chars": word_bytes.sizes - count_bytes(range(0x80, 0xC0)),
        "n_symbols": count_bytes(SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.sums(_repeated_ngram_mask(word_ids)),
        "n_lines": n_lines,
        "n_capitals": count_bytes(range(ord("A"), ord("Z") + 1)),
        "n_digits": count_bytes(range(ord("0"), ord("9") + 1)),
        "n_punctuation": count_bytes(PUNCTUATION),
        "n_echo_words": words.sums(repeats_previous),
        "top_word_count": top_word_count,
    }
    return pa.record_batch(counts).to_struct_array()


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode element-wise (left, right) pairs, truncating to the shorter input."""
    size = min(len(left), len(right))
    return dictionary_encode(left[:size].astype(np.int64) << 32 | right[:size])[0]


def _repeated_ngram_mask(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in repeated n-grams. N-grams that span two texts never repeat."""
    ngram_ids, width = word_ids, 1
    while width < REPEAT_NGRAM_SIZE:
        step = min(width, REPEAT_NGRAM_SIZE - width)
        ngram_ids = _encode_pairs(ngram_ids, ngram_ids[step:])
        width = width + step
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    mask = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        mask[offset : offset + len(is_repeated)] |= is_repeated
    return mask


def _count_lines(texts: pa.Array) -> np.ndarray:
    """Return the total and distinct counts of non-blank lines in each text."""
    counts = []
    for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        counts.append((len(lines), len(set(lines))))
    return np.array(counts, np.int64).reshape(-1, 2).T
