"""Vectorised 64-bit hashing of words and word n-grams over batches of texts.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and
carriage return. Hashes depend only on content, so they are consistent across tasks.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from punchcard.llm.arrays import (
    counts_to_offsets,
    ranges,
    get_bytes_and_offsets,
    row_sums,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """The hash and byte length of every word, and the number of words in each text."""

    hashes: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> HashedWords:
    """Split texts on whitespace and hash each word. The texts must not be null."""
    # Padding terminates each text's last word and makes it safe to read words in 8-byte chunks.
    data, text_offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), " " * 8, "")
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)
    hashes = combine(
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]), lengths
    )
    long_word_idx = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_chunk_counts)
    chunk_offsets = 8 * ranges(1, tail_chunk_counts)
    tail_chunks = (
        uint64_view[starts[word_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
    )
    hashes[long_word_idx] += row_sums(
        combine(mix64(tail_chunks), chunk_offsets), tail_chunk_counts
    )
    return HashedWords(hashes, lengths, np.diff(np.searchsorted(starts, text_offsets)))


def sliding_window_offsets(
    counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of windows that fit within a row, and the window count per row."""
    window_counts = np.maximum(counts - window_size + 1, 0)
    return ranges(counts_to_offsets(counts)[:-1], window_counts), window_counts


def reduce_sliding_windows(values: np.ndarray, window_size: int, merge) -> np.ndarray:
    """Reduce each sliding window by repeatedly merging two smaller, possibly overlapping ones."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = merge(values[:-step], values[step:])
        current_size += step
    return values


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position.

    Use :func:`sliding_window_offsets` to select the n-grams that do not cross a row boundary.
    """
    return reduce_sliding_windows(hashes, ngram_size, combine)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each pair of elements."""
    return mix64(first * _GOLDEN_GAMMA + second.astype(np.uint64, copy=False))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values
