"""Executor-side helpers for the Jaccard join: shingling and pairwise block comparison."""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from punchcard.llm.arrays import (
    counts_to_offsets,
    list_lengths,
    ranges,
    row_sums,
    counts_to_row_indices,
    run_start_mask,
)
from punchcard.llm.words import (
    combine,
    hash_ngrams,
    split_words,
    sliding_window_offsets,
)

_COLUMN_BATCH_SIZE = 8192


class Sets(NamedTuple):
    """A ragged array of sets, stored as flattened members and per-set counts."""

    members: np.ndarray
    counts: np.ndarray

    def heads(self, counts: np.ndarray) -> "Sets":
        """Return the first ``counts[i]`` members of each set ``i``."""
        return Sets(
            self.members[ranges(counts_to_offsets(self.counts)[:-1], counts)], counts
        )

    def sorted(self) -> "Sets":
        """Return a copy with each set sorted in ascending order."""
        members = self.members.copy()
        for start, end in pairwise(counts_to_offsets(self.counts).tolist()):
            members[start:end].sort()
        return Sets(members, self.counts)

    def where(self, mask: np.ndarray) -> "Sets":
        """Filter the members of each set by a boolean mask."""
        return Sets(self.members[mask], row_sums(mask, self.counts))


class Block(NamedTuple):
    """A batch of sets. ``shared`` holds the shingles also found in other sets, rarest first."""

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    shared: Sets

    @staticmethod
    def of(sets: pa.StructArray) -> "Block":
        shared = sets.field("shared")
        numeric_fields = (
            sets.field(name).to_numpy() for name in ("node", "size", "copies")
        )
        return Block(
            *numeric_fields,
            Sets(shared.flatten().to_numpy().view(np.uint64), list_lengths(shared))
        )

    def prefixes(self, order: int, threshold: Fraction) -> Sets:
        """Return the shared shingles in each set's prefix under the given global ordering.

        Shingles unique to one set come first in every ordering. Ordering 0 sorts the rest by
        ascending frequency, and each further ordering sorts them by a different hash.
        """
        ordered = self.shared
        if order:
            ordered = Sets(
                combine(ordered.members, np.array(order)), ordered.counts
            ).sorted()
        min_overlap = -(-self.sizes * threshold.numerator // threshold.denominator)
        return ordered.heads(self.shared.counts - min_overlap + 1)


def build_shingle_sets(texts: pa.Array, width: int) -> Sets:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    starts, counts = sliding_window_offsets(words.counts, width)
    is_short = (words.counts > 0) & (counts == 0)
    short_texts = Sets(words.hashes, words.counts).heads(words.counts * is_short)
    short_hashes = row_sums(
        combine(short_texts.members, ranges(0, short_texts.counts)), short_texts.counts
    )[is_short]
    hashes = hash_ngrams(words.hashes, width)[starts]
    shingles = Sets(
        np.insert(hashes, counts_to_offsets(counts)[1:][is_short], short_hashes),
        counts + is_short,
    ).sorted()
    return shingles.where(
        run_start_mask(shingles.members)
        | run_start_mask(counts_to_row_indices(shingles.counts))
    )


def find_similar_pairs(
    left: Block, right: Block, threshold: Fraction, orders: int
) -> np.ndarray:
    """Return a boolean matrix marking the left/right set pairs that meet the Jaccard threshold."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_sizes = np.minimum.outer(left.sizes, right.sizes)
    max_sizes = np.maximum.outer(left.sizes, right.sizes)
    candidates = np.not_equal.outer(left.nodes, right.nodes) & (
        denominator * min_sizes >= numerator * max_sizes
    )
    for order in range(orders):
        if candidates.any():
            prefixes = (block.prefixes(order, threshold) for block in (left, right))
            candidates &= _intersection_sizes(*prefixes) > 0

    overlaps = _intersection_sizes(
        left.shared.heads(left.shared.counts * candidates.any(axis=1)),
        right.shared.heads(right.shared.counts * candidates.any(axis=0)),
    )
    return candidates & (
        denominator * overlaps >= numerator * (min_sizes + max_sizes - overlaps)
    )


def min_reachable_nodes(adjacency: np.ndarray, left: np.ndarray, right: np.ndarray):
    """Return the minimum reachable node ID for each left and right node of a bipartite graph."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        next_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if (next_left == left).all():
            return left, right
        left = next_left


def _intersection_sizes(left: Sets, right: Sets) -> np.ndarray:
    """Return the intersection size for every pair of a left set and a right set."""
    common = np.intersect1d(
        _distinct(left.members), _distinct(right.members), assume_unique=True
    )
    overlaps = np.zeros((len(left.counts), len(right.counts)), np.int64)
    for start in range(0, len(common), _COLUMN_BATCH_SIZE):
        columns = common[start : start + _COLUMN_BATCH_SIZE]
        overlaps += (
            _build_incidence_matrix(left, columns)
            @ _build_incidence_matrix(right, columns).T
        ).astype(np.int64)
    return overlaps


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def _build_incidence_matrix(sets: Sets, columns: np.ndarray) -> np.ndarray:
    column_indices = np.searchsorted(columns, sets.members).clip(max=len(columns) - 1)
    is_present = columns[column_indices] == sets.members
    matrix = np.zeros((len(sets.counts), len(columns)), np.float32)
    matrix[
        counts_to_row_indices(sets.counts)[is_present], column_indices[is_present]
    ] = 1
    return matrix
