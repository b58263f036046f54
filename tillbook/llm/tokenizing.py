"""Tokenize texts, encoding each distinct word only once.

Most tokenizers never merge characters across word boundaries. For these, a batch of texts is split
at word boundaries, the chunks are deduplicated and encoded, and the ids are reassembled in order.
"""

import os
import string
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillbook.llm.batches import (
    RaggedArray,
    as_list,
    dictionary_encode,
    cache_per_worker,
    concat_ranges,
)

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

# Capacity of each worker's chunk cache, which uses 80 bytes per entry and is cleared when full.
REMEMBERED_CHUNKS = 1_500_000

# Batch size for calls to the tokenizers library.
CHUNKS_PER_CALL = 256

# Punctuation that ends a word. Apostrophes are excluded because they can occur within a word.
PUNCTUATION = string.punctuation.replace("'", "")

# Texts are split only after one- or two-byte UTF-8 characters.
SHORT_CHARACTERS = "".join(map(chr, range(0x21, 0x800)))

# Chunking is enabled only if it leaves the tokenization of this text unchanged.
PROBE_TEXT = " ".join(
    [
        *(f"the{sign}of" for sign in PUNCTUATION),
        *(f"{character}. {character}" for character in SHORT_CHARACTERS),
        "It's one of the  2 000 tests, e.g. of A.B.,c . \n\n Go.\tOn,\r\n in the end... ",
    ]
)

# Maps an array of UTF-8 chunks to their token ids, serialized as ``TOKEN_DTYPE`` bytes.
ChunkEncoder = Callable[[pa.Array], pa.Array]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def as_token_bytes(ids: list[list[int]]) -> pa.Array:
    """Serialize each list of token ids as ``TOKEN_DTYPE`` bytes."""
    flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE)
    return RaggedArray.sized(flat_ids, np.fromiter(map(len, ids), np.int64)).binary()


class TextEncoder:
    """Encodes arrays of texts, using a bounded cache of token ids per chunk.

    ``added_tokens`` are strings that the tokenizer matches before it splits a text.
    """

    def __init__(self, encode_chunks: ChunkEncoder, added_tokens: Sequence[str] = ()):
        self._encode_chunks = encode_chunks
        self._memory = _ChunkCache(REMEMBERED_CHUNKS)
        self._ending, self._needed = _build_word_boundary_tables()
        probe = RaggedArray.of(pa.array([" ".join([*added_tokens, PROBE_TEXT])]))
        unsplit_ids, chunked_ids = (
            encode_chunks(texts.binary()) for texts in (probe, self._chunks(probe))
        )
        self._separable = np.array_equal(
            RaggedArray.of(unsplit_ids).values, RaggedArray.of(chunked_ids).values
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        text_bytes = RaggedArray.of(texts)
        chunks = self._chunks(text_bytes) if self._separable else text_bytes
        indices, unique_chunks = dictionary_encode(chunks.binary())
        ids = RaggedArray.of(
            self._memory.ids_of(unique_chunks, self._encode_chunks).take(indices),
            TOKEN_DTYPE,
        )
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(chunks.bounds, text_bytes.bounds)]
        )

    def _chunks(self, texts: RaggedArray) -> RaggedArray:
        """Split where a space follows a visible character or punctuation follows a letter."""
        data = texts.values
        min_classes = self._needed[data]
        candidates = np.flatnonzero(min_classes[2:] > 0) + 2
        prev_classes = self._ending[data[candidates - 2], data[candidates - 1]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = prev_classes >= min_classes[candidates]
        is_boundary[texts.bounds] = True
        return RaggedArray(data, np.flatnonzero(is_boundary))


class _ChunkCache:
    """A vectorized hash cache of token ids. Lookups compare chunk bytes to detect collisions."""

    def __init__(self, entries: int):
        self._multipliers = np.random.default_rng(0).integers(1, 2**44, 64)
        self._entry_by_hash = np.zeros(5 * entries, np.int32)
        # Entry n stores its chunk in row 2n and its token ids in row 2n + 1. Entry 0 is empty.
        self._rows = RaggedArray(
            np.zeros(44 * entries, np.uint8), np.zeros(2 * entries + 1, np.int64)
        )
        self._used = 1

    def ids_of(self, chunks: pa.Array, encode: ChunkEncoder) -> pa.Array:
        """Return the token ids of distinct chunks, encoding and caching any misses."""
        chunk_bytes = RaggedArray.of(chunks)
        hash_terms = (
            self._multipliers[concat_ranges(0, chunk_bytes.sizes) & 63]
            * chunk_bytes.values
        )
        slots = chunk_bytes.sums(hash_terms) % len(self._entry_by_hash)
        key_rows = 2 * self._entry_by_hash[slots]
        buffers = [
            None,
            pa.py_buffer(self._rows.bounds),
            pa.py_buffer(self._rows.values),
        ]
        cached = pa.Array.from_buffers(pa.large_binary(), 2 * self._used, buffers)
        is_miss = pc.not_equal(cached.take(key_rows), chunks)
        new_chunks = chunks.filter(is_miss)
        new_ids = encode(new_chunks)
        ids = pc.replace_with_mask(
            cached.take(key_rows + 1).cast(pa.binary()), is_miss, new_ids
        )
        self._add(slots[is_miss.to_numpy(zero_copy_only=False)], new_chunks, new_ids)
        return ids

    def _add(self, slots: np.ndarray, chunks: pa.Array, ids: pa.Array) -> None:
        interleave_order = np.arange(2 * len(slots)).reshape(2, -1).T.ravel()
        new_rows = RaggedArray.of(
            pa.concat_arrays([chunks, ids]).take(interleave_order)
        )
        free_bounds = self._rows.bounds[2 * self._used :]
        free_bytes = self._rows.values[free_bounds[0] :]
        if len(new_rows.bounds) > len(free_bounds) or len(new_rows.values) > len(
            free_bytes
        ):
            self._entry_by_hash[:], self._used = 0, 1
            return
        free_bytes[: len(new_rows.values)] = new_rows.values
        free_bounds[: len(new_rows.bounds)] = free_bounds[0] + new_rows.bounds
        self._entry_by_hash[slots] = self._used + np.arange(len(slots))
        self._used += len(slots)


def make_document_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[pa.Array], RaggedArray]:
    """Return an executor-side function that tokenizes each text and appends ``end_id``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. No special tokens are added,
    and special-token strings in the input are treated as ordinary text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        get_encoder = cache_per_worker(spark, _load_text_encoder, file.read())

    def encode(texts: pa.Array) -> RaggedArray:
        ids = get_encoder().encode(texts)
        return RaggedArray.sized(
            np.insert(ids.values, ids.bounds[1:], end_id), ids.sizes + 1
        )

    return encode


def narrowest_id_type(tokenizer_path: str, end_id: int) -> np.dtype:
    """Return the smallest unsigned dtype that fits every id from ``make_document_encoder``."""
    ids = Tokenizer.from_file(tokenizer_path).get_vocab().values()
    return np.min_scalar_type(max(end_id, *ids)).newbyteorder("<")


def _load_text_encoder(definition: str) -> TextEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Spark already runs a worker on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Vocabularies mark word boundaries with either an end-of-word suffix or a leading-space prefix.
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    has_marker = np.zeros(max(vocabulary.values()) + 1, bool)
    has_marker[list(vocabulary.values())] = [
        token.endswith(suffix) if suffix else token.startswith(("Ġ", "▁"))
        for token in vocabulary
    ]

    def tokenize(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_separately(chunks: list[str]) -> pa.Array:
        return as_token_bytes(tokenize(chunks))

    def encode_concatenated(words: list[str]) -> pa.Array:
        """Encode words as one string (twice as fast), or separately if boundaries are ambiguous."""
        ids = np.array(tokenize(["".join(words)])[0], TOKEN_DTYPE)
        marker_indices = np.flatnonzero(has_marker[ids])
        bounds = (
            np.append(0, marker_indices + 1)
            if suffix
            else np.append(marker_indices, len(ids))
        )
        is_aligned = (
            len(marker_indices) == len(words)
            and bounds[0] == 0
            and bounds[-1] == len(ids)
        )
        return (
            RaggedArray(ids, bounds).binary()
            if is_aligned
            else encode_separately(words)
        )

    def encode_in_batches(
        encode: Callable[[list[str]], pa.Array], chunks: pa.Array
    ) -> pa.Array:
        texts = as_list(chunks)
        starts = range(0, len(chunks), CHUNKS_PER_CALL)
        batches = [encode(texts[start : start + CHUNKS_PER_CALL]) for start in starts]
        return pa.concat_arrays(batches or [as_token_bytes([])])

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        texts = chunks.view(pa.string())
        is_word = pc.match_substring_regex(texts, r"^ \pL+$")
        for encode, mask in (
            (encode_concatenated, is_word),
            (encode_separately, pc.invert(is_word)),
        ):
            chunks = pc.replace_with_mask(
                chunks, mask, encode_in_batches(encode, texts.filter(mask))
            )
        return chunks

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return TextEncoder(
        encode_chunks, [token.content for token in added_tokens if not token.special]
    )


def _build_word_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the two lookup tables used to detect word boundaries.

    The first maps a byte pair to the class of the character it ends with. The second maps a byte to
    the minimum class the preceding character must have for a split, or 0 for no split.
    """
    visible, letter = 1, 2
    char_classes = np.zeros((256, 256), np.uint8)
    min_classes = np.zeros(256, np.uint8)
    for character in SHORT_CHARACTERS:
        *lead, last = character.encode()
        char_class = (
            letter if character.lower().isalpha() else visible * character.isprintable()
        )
        char_classes[lead or slice(None), last] = char_class
    min_classes[ord(" ")], min_classes[list(PUNCTUATION.encode())] = visible, letter
    return char_classes, min_classes
