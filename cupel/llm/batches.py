"""Array helpers for code that runs inside tasks, on Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some tens of bytes per byte of text, so this bounds a task's memory.
SLICE_SIZE = 2 * 2**20

# An odd constant with well-spread bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, to at most ``size`` bytes or items of ``column`` and one row."""
    for batch in batches:
        values = batch[column]
        measure = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        before = lengths_to_offsets(measure(values).fill_null(0).to_numpy())[:-1]
        for start, stop in pairwise(find_run_boundaries(before // size).tolist()):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task, and would else keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between them. Null is empty."""
    _, offsets, data = (
        filled := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The byte strings of ``data`` between ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The lists of ``values`` between ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``lengths[i]`` consecutive integers from each ``starts[i]``, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """The offsets between runs of neighbours that are equal in every column."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """For each value, whether it occurs elsewhere too."""
    order = np.argsort(values)
    sizes = np.diff(find_run_boundaries(values[order]))
    repeated = np.empty(len(values), bool)
    repeated[order] = np.repeat(sizes > 1, sizes)
    return repeated


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per position of equally long ``uint64`` arrays; their order matters."""
    state = GOLDEN_RATIO_64
    for column in columns:
        state = state ^ column
        state *= GOLDEN_RATIO_64
        state ^= state >> np.uint64(29)
    return state
