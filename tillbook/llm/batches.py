"""Utilities for running NumPy code on Arrow text batches in bounded-size slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays are tens of times larger than their slice and should fit in the CPU cache.
SLICE_BYTES = 2**19


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray | pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Array, dtype: np.dtype | str = "u1") -> RaggedArray:
        """View a string or binary array as rows of ``dtype`` values. Nulls become empty rows."""
        rows = rows.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = rows.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(rows) + 1, rows.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def sized(cls, values: np.ndarray | pa.Array, sizes: np.ndarray) -> RaggedArray:
        """Split ``values`` into rows of the given sizes."""
        return cls(values, prefix_sums(sizes))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``weights``, which has one entry per value."""
        totals = np.zeros(len(self.bounds) - 1, np.result_type(weights, np.int64))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def binary(self) -> pa.Array:
        """Convert to an Arrow binary array without copying the values."""
        offsets = pa.array(self.bounds * self.values.itemsize).cast(pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds).cast(pa.int32()), self.values
        )


def prefix_sums(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sums with a leading zero."""
    totals = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = prefix_sums(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def iter_slices(rows: pa.Array, scale: int = 1) -> Iterator[slice]:
    """Yield row slices of at most ``scale * SLICE_BYTES`` bytes or list elements, plus one row."""
    sizes = (
        rows.value_lengths()
        if pa.types.is_nested(rows.type)
        else pc.binary_length(rows)
    )
    starts = prefix_sums(sizes.fill_null(0).to_numpy())[:-1] // scale
    bounds = [
        0,
        *(np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1).tolist(),
        len(rows),
    ]
    _release_unused_memory()
    yield from map(slice, bounds, bounds[1:])
    _release_unused_memory()


def map_slices(
    function: Callable[[pa.Array], pa.Array],
    rows: Column,
    result_type: str,
    scale: int = 1,
) -> Column:
    """Apply a vectorized function to a string, binary or array column, one slice at a time."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(batch[row_slice]) for row_slice in iter_slices(batch, scale)]
        )

    # Mark as nondeterministic, or the optimizer may rerun the UDF in every expression that uses it.
    return F.arrow_udf(apply, result_type).asNondeterministic()(rows)


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def cache_per_worker(spark: SparkSession, build: Callable, *arguments) -> Callable:
    """Return a getter for tasks that computes ``build(*arguments)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build():
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(*state["arguments"])
        return state["built"]

    return get_or_build


def _release_unused_memory() -> None:
    """Release unused Arrow memory so reused workers do not retain earlier stages' peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
