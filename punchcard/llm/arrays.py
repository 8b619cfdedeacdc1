"""Executor-side helpers for Arrow batches and ragged NumPy arrays.

A ragged array is a flat array of values together with the number of values in each row.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the input text.
BLOCK_BYTES = 1 << 20


def block_slices(texts: pa.Array, target_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` of text each, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(lengths)[:-1] // target_bytes, prepend=-1)
    )
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split the input into batches of about ``target_bytes`` of text each."""
    for batch in batches:
        for row_slice in block_slices(batch[column], target_bytes):
            yield batch[row_slice]
    # The worker is reused across tasks and would otherwise retain this task's peak memory.
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and NumPy cannot reuse each other's freed memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each one."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list in an Arrow list array; 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for every row."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array; 0 for empty rows."""
    nonempty_sums = np.add.reduceat(values, counts_to_offsets(counts)[:-1][counts > 0])
    sums = np.zeros(len(counts), nonempty_sums.dtype)
    sums[counts > 0] = nonempty_sums
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
