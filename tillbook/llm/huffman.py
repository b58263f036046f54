"""Canonical, length-limited Huffman coding of token ids, with vectorized encoding and decoding.

Bits are written most significant first. Each row is split into blocks of ``BLOCK_TOKENS`` tokens,
and the bit offset of each block is stored as a checkpoint. Blocks decode independently, which
allows random access and lets all blocks in a batch decode in lockstep, one table lookup per token.
"""

import numpy as np

from tillbook.llm.batches import RaggedArray, concat_ranges, prefix_sums
from tillbook.llm.tokenizing import TOKEN_DTYPE

BLOCK_TOKENS = 256

# A code and up to seven bits before it must fit in the 32 bits that the decoder reads at once.
MAX_SUPPORTED_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``. Ids with a count of 0 get length 0.

    Uses package-merge (Larmore and Hirschberg, JACM 1990). When counts tie, the lower id never gets
    the shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_SUPPORTED_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded in at most {max_bits} bits"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]

    # Each level merges the ids with the packages (pairs from the level below), by ascending weight.
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    # An id's code length is the number of levels at which it is selected.
    num_selected = 2 * len(used_ids) - 2
    for is_id in reversed(levels):
        num_ids = int(is_id[:num_selected].sum())
        lengths[used_ids[:num_ids]] += 1
        num_selected = 2 * (num_selected - num_ids)
    return lengths


class CanonicalCode:
    """A canonical Huffman code built from code lengths. Codes are ordered by length, then id."""

    def __init__(self, lengths: np.ndarray):
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        self._lengths = lengths
        self._longest = int(lengths.max(initial=1))
        # The lookup table is indexed by the stream's next bits. Each code covers a contiguous span.
        spans = 1 << (self._longest - lengths[ids].astype(np.int64))
        self._table_ids = np.repeat(ids.astype(TOKEN_DTYPE), spans)
        self._table_lengths = np.repeat(lengths[ids], spans)
        self._top_aligned = np.zeros(len(lengths), np.uint64)
        self._top_aligned[ids] = (
            prefix_sums(spans)[:-1].astype(np.uint64) << 64 - self._longest
        )

    def encode(self, ids: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Encode each row, returning its zero-padded bytes and the bit offset of each block."""
        lengths = self._lengths[ids.values]
        if not lengths.all():
            raise ValueError("an id has no code")
        unpadded_offsets = prefix_sums(lengths)
        row_starts = unpadded_offsets[ids.bounds]
        byte_bounds = prefix_sums((np.diff(row_starts) + 7) // 8)
        offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_bounds - row_starts)[:-1], ids.sizes
        )

        # Accumulate codes by the 32-bit word they start in. A code may overflow into the next word.
        wide_words = np.zeros(byte_bounds[-1] // 4 + 2, np.uint64)
        shifted_codes = self._top_aligned[ids.values] >> (offsets & 31).view(np.uint64)
        np.add.at(wide_words, offsets >> 5, shifted_codes)
        words = wide_words >> 32
        words[1:] |= wide_words[:-1] & 0xFFFFFFFF
        payload = RaggedArray(
            words.astype(">u4").view(np.uint8)[: byte_bounds[-1]], byte_bounds
        )

        counts = _count_blocks(ids.sizes)
        block_starts = (
            np.repeat(ids.bounds[:-1], counts) + concat_ranges(0, counts) * BLOCK_TOKENS
        )
        checkpoints = unpadded_offsets[block_starts] - np.repeat(
            row_starts[:-1], counts
        )
        return payload, RaggedArray.sized(checkpoints, counts)

    def decode(
        self,
        payload: RaggedArray,
        checkpoints: RaggedArray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> RaggedArray:
        """Decode each row's ids in ``[starts, stops)``, using only the blocks that contain them."""
        first_blocks = starts // BLOCK_TOKENS
        block_counts = _count_blocks(stops) - first_blocks
        block_ids = concat_ranges(first_blocks, block_counts)
        offsets = checkpoints.values[
            np.repeat(checkpoints.bounds[:-1], block_counts) + block_ids
        ]
        offsets = offsets + np.repeat(8 * payload.bounds[:-1], block_counts)
        sizes = np.minimum(
            np.repeat(stops, block_counts) - block_ids * BLOCK_TOKENS, BLOCK_TOKENS
        )
        ids = self._decode_blocks(payload.values, offsets, sizes)

        skip_counts = starts % BLOCK_TOKENS
        if skip_counts.any():
            row_starts = prefix_sums(stops - starts + skip_counts)[:-1]
            ids = ids[concat_ranges(row_starts + skip_counts, stops - starts)]
        return RaggedArray.sized(ids, stops - starts)

    def _decode_blocks(
        self, data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=1).astype(np.uint32)
        # Sort blocks by descending size so that the active blocks always form a prefix.
        order = np.argsort(-sizes)
        offsets = offsets[order]
        output_starts = prefix_sums(sizes)[order]
        active_counts = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
        ids = np.empty(sizes.sum(), TOKEN_DTYPE)
        for step, num_active in enumerate(active_counts):
            pos = offsets[:num_active]
            lookahead = (
                windows[pos >> 3] << (pos & 7).astype(np.uint32) >> 32 - self._longest
            )
            ids[output_starts[:num_active] + step] = self._table_ids.take(lookahead)
            pos += self._table_lengths.take(lookahead)
        return ids


def _count_blocks(token_counts: np.ndarray) -> np.ndarray:
    return (token_counts + BLOCK_TOKENS - 1) // BLOCK_TOKENS
