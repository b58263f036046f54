"""Byte-level BPE encoding and decoding with a vocabulary of ranked byte strings.

Text is split into pre-tokens by a regex. Within each pre-token, the adjacent symbol pair with the
lowest rank is merged, leftmost first, until no pair is in the vocabulary. Symbols form a linked
list and merge candidates are held in a ``RankQueue``, so no merge rescans the pre-token and the
runtime is nearly linear in its length. Neither encoding nor decoding requires a shuffle.
"""

import base64
import sys
from collections.abc import Iterator, Mapping
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from tillbook.llm.batches import (
    RaggedArray,
    as_list,
    map_slices,
    cache_per_worker,
    prefix_sums,
    sanitize_text,
)
from tillbook.llm.tokenizing import TextEncoder, as_token_bytes

# Pre-tokenizer for common 50k vocabularies: contractions, letters, digits, punctuation, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A code point that no version of Unicode will ever assign.
UNASSIGNED = 0xFFFF

WORD_BITS = 256
BIT_MASKS = [1 << bit for bit in range(WORD_BITS)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        lines = [line.split() for line in file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def too_new() -> str:
    """Return the characters that are assigned in ``regex`` but unassigned in tokenizer libraries.

    Those libraries use an older Unicode version and split such letters and digits as punctuation.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    all_chars = code_points.decode("utf-32-le", "surrogatepass")
    assigned = regex.sub(r"[\p{Cn}\p{Co}\p{Cs}]+", "", all_chars)
    return normalizers.Replace(Regex(r"\P{Cn}+"), "").normalize_str(assigned)


def encode(
    documents: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each row's full ``text`` and add the token ranks as an ``ids`` array column.

    Null or empty text has no ids. No special tokens are added. All rows and other columns are kept.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    get_encoder = cache_per_worker(
        documents.sparkSession, _build_encoder, dict(ranks), pattern, too_new()
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = get_encoder().encode(texts)
        return RaggedArray(ids.values.view("<i4"), ids.bounds).lists()

    return documents.withColumn(
        "ids", map_slices(encode_batch, sanitize_text(), "array<int>")
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column.

    The output is binary because a token sequence may end mid-character. The result is null if the
    array is null, or contains a null or an out-of-vocabulary id.
    """
    tokens = pa.table({"id": list(ranks.values()), "bytes": list(ranks)})
    vocabulary = encoded.sparkSession.sparkContext.broadcast(tokens)

    def decode_batch(ids: pa.Array) -> pa.Array:
        vocab_ids, vocab_bytes = (
            column.combine_chunks() for column in vocabulary.value.columns
        )
        token_bytes = vocab_bytes.take(
            pc.index_in(ids.flatten(), vocab_ids.cast(ids.type.value_type))
        )
        bounds = prefix_sums(ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(RaggedArray(token_bytes, bounds).lists(), b"")
        return pc.if_else(ids.is_valid(), joined, None)

    return encoded.withColumn(
        "decoded", map_slices(decode_batch, F.col("ids"), "binary")
    )


class RankQueue:
    """A priority queue of positions, bucketed by rank, with a two-level bitmap of non-empty buckets.

    Each bit in ``_words`` represents a rank, and each bit in ``_summary`` marks a nonzero word.
    A find-first-set on the summary and then on that word gives the lowest queued rank.
    """

    def __init__(self, max_rank: int):
        self._buckets: dict[int, list[int]] = {}
        self._words = [0] * (max_rank // WORD_BITS + 1)
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        """Enqueue a position with the given rank."""
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
            return
        self._buckets[rank] = [position]
        index = rank // WORD_BITS
        self._words[index] |= BIT_MASKS[rank % WORD_BITS]
        self._summary |= 1 << index

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield ``(rank, position)``, lowest first, including entries pushed meanwhile."""
        buckets, words = self._buckets, self._words
        while summary := self._summary:
            first_word = summary & -summary
            index = first_word.bit_length() - 1
            word = words[index]
            first_bit = word & -word
            rank = index * WORD_BITS + first_bit.bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                del buckets[rank]
                words[index] = word ^ first_bit
                if word == first_bit:
                    self._summary = summary ^ first_word
            yield rank, position


def merge_pairs(
    piece: bytes, ranks: Mapping[bytes, int], queue: RankQueue
) -> list[int]:
    """BPE-encode one pre-token into token ids. ``queue`` must be empty and is left empty."""
    get_rank = ranks.get
    push = queue.push
    size = len(piece)
    if piece in ranks:
        return [ranks[piece]]
    # Each symbol is identified by the offset of its first byte.
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    # The rank of each symbol paired with the next. Queue entries with a different rank are stale.
    pair_ranks: list[int | None] = [None] * size
    for left in range(size - 1):
        pair_ranks[left] = rank = get_rank(piece[left : left + 2])
        if rank is not None:
            push(rank, left)

    for queued_rank, left in queue.drain():
        if pair_ranks[left] != queued_rank:
            continue
        right = next_pos[left]
        next_pos[left] = end = next_pos[right]
        prev_pos[end] = left
        pair_ranks[left] = pair_ranks[right] = None
        if end < size:
            pair_ranks[left] = rank = get_rank(piece[left : next_pos[end]])
            if rank is not None:
                push(rank, left)
        if left:
            previous = prev_pos[left]
            pair_ranks[previous] = rank = get_rank(piece[previous:end])
            if rank is not None:
                push(rank, previous)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def _build_encoder(
    ranks: dict[bytes, int], pattern: str, unassigned: str = ""
) -> TextEncoder:
    splitter = regex.compile(pattern)
    queue = RankQueue(max(ranks.values()))
    masked_chars = frozenset(unassigned)
    mask_table = dict.fromkeys(map(ord, unassigned), UNASSIGNED)

    def pre_tokenize(text: str) -> list[str]:
        if masked_chars.isdisjoint(text) and not splitter.groups:
            return splitter.findall(text)
        return [
            text[slice(*match.span())]
            for match in splitter.finditer(text.translate(mask_table))
        ]

    def encode_chunk(chunk: bytes) -> list[int]:
        ids = []
        for piece in pre_tokenize(chunk.decode()):
            ids += merge_pairs(piece.encode(), ranks, queue)
        return ids

    return TextEncoder(
        lambda chunks: as_token_bytes(list(map(encode_chunk, as_list(chunks))))
    )
