"""Extend matches between sorted suffixes to the left and right within a single task.

Adjacent sorted suffixes have the longest common prefix (LCP), but not necessarily the longest match
to the left, so extending only the initially adjacent pairs would miss duplicates. Instead, all
matches are extended left together, one word at a time. Suffixes are regrouped by that word with a
stable sort, which keeps the extended suffixes sorted. Only newly adjacent pairs are compared.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from punchcard.llm.arrays import get_bytes_and_offsets, run_start_mask


class Side(NamedTuple):
    """The left or right context of a batch of suffixes.

    ``words`` has one row per suffix, ordered outwards from the suffix's start, and ``counts`` is
    the number of valid words in each row.
    """

    words: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(encoded_words: pa.Array, width: int) -> "Side":
        """Build a ``Side`` from binary values holding up to ``width`` four-byte word hashes."""
        data, offsets = get_bytes_and_offsets(encoded_words)
        words = np.pad(data.view(np.uint32), (0, width))
        return Side(
            sliding_window_view(words, width)[offsets[:-1] // 4], np.diff(offsets) // 4
        )

    def match(self, rows_a: np.ndarray, rows_b: np.ndarray) -> np.ndarray:
        """Return the match length in words for each pair of suffixes."""
        lcp = common_prefix_lengths(self.words[rows_a], self.words[rows_b])
        return np.minimum.reduce([lcp, self.counts[rows_a], self.counts[rows_b]])


def common_prefix_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each pair of rows."""
    return np.logical_and.accumulate(a == b, axis=1).sum(axis=1)


def extend_matches(left: Side, right: Side, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate passages, indexed by suffix and number of steps to the left.

    The passage length equals the width of the sides. Suffixes that can match must be adjacent and
    sorted by their ``right`` words. Among identical passages, the one with the lowest value in
    ``ranks`` is the first occurrence and is not flagged.
    """
    is_duplicate = np.zeros(right.words.shape, bool)
    width = is_duplicate.shape[1]
    order = np.arange(len(ranks))
    # LCP length of each suffix with its predecessor, or 0 once their left contexts differ.
    lcp = np.append(0, right.match(order[1:], order[:-1]))
    for step in range(width):
        is_matched = (lcp > 0) | np.append(lcp[1:] > 0, False)
        order, lcp = order[is_matched], lcp[is_matched]
        if not len(order):
            break
        is_group_start = step + lcp < width
        min_ranks = np.minimum.reduceat(ranks[order], np.flatnonzero(is_group_start))
        is_duplicate[order, step] = (
            ranks[order] > min_ranks[np.cumsum(is_group_start) - 1]
        )
        order, lcp = _extend_left_one_word(left, right, step, order, lcp)
    return is_duplicate


def _extend_left_one_word(
    left: Side, right: Side, step: int, order: np.ndarray, lcp: np.ndarray
):
    """Regroup suffixes by the next word to the left and return their new order and LCP lengths."""
    group_key = np.cumsum(lcp == 0) << 32 | left.words[order, step]
    # A suffix with no more left context gets a unique group key.
    group_key = np.where(left.counts[order] > step, group_key, -1 - order)
    perm = np.argsort(group_key, kind="stable")
    order = order[perm]
    lcp = lcp[perm]
    is_group_start = run_start_mask(group_key[perm])
    newly_adjacent = np.flatnonzero(~is_group_start & (np.diff(perm, prepend=0) != 1))
    lcp[newly_adjacent] = right.match(order[newly_adjacent], order[newly_adjacent - 1])
    lcp[is_group_start] = 0
    return order, lcp
