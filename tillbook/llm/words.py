"""Split texts into words on ASCII whitespace."""

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import RaggedArray


def split_words(texts: pa.Array) -> RaggedArray:
    """Return a ragged array with one row of words per text, backed by an Arrow binary array."""
    data, bounds = RaggedArray.of(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    # Flag bytes that continue a word. The first byte of a text is never a continuation.
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[bounds] = False
    word_starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    word_ends = np.flatnonzero(is_word_byte & ~is_continuation[1:])
    words = RaggedArray.sized(data[is_word_byte], word_ends - word_starts + 1)
    return RaggedArray(words.binary(), np.searchsorted(word_starts, bounds))
