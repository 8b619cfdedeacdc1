"""Common subexpression elimination for scoring a block of search queries (items).

A query's score is a sum over its terms, so queries that share terms also share a partial sum. Each
shared term set becomes a node with its own accumulator, which is computed once and reused by larger
sets and by the queries.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from punchcard.llm.arrays import counts_to_offsets, ranges


class SharingPlan(NamedTuple):
    """A DAG whose nodes are the shared term sets, followed by the queries.

    Term ``t`` contributes to the nodes ``readers[bounds[t]:bounds[t + 1]]``, weighted by
    ``repeats``. Each entry in ``steps`` adds fully computed child nodes to distinct parent nodes.
    """

    n_shared: int
    n_items: int
    bounds: np.ndarray
    readers: np.ndarray
    repeats: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray]]

    def scores(
        self,
        n_docs: int,
        doc_indices: np.ndarray,
        term_ids: np.ndarray,
        impacts: np.ndarray,
    ) -> np.ndarray:
        """Compute the query-by-document score matrix from each posting's impact score."""
        accumulators = np.zeros((self.n_shared + self.n_items, n_docs), np.int64)
        fan_out = self.bounds[term_ids + 1] - self.bounds[term_ids]
        edges = ranges(self.bounds[term_ids], fan_out)
        flat_indices = self.readers[edges] * n_docs + np.repeat(doc_indices, fan_out)
        np.add.at(
            accumulators.ravel(),
            flat_indices,
            self.repeats[edges] * np.repeat(impacts, fan_out),
        )
        for parents, children in self.steps:
            accumulators[parents] += accumulators[children]
        return accumulators[self.n_shared :]

    def cells_per_document(self) -> int:
        """Return the maximum number of values held in memory while scoring one document."""
        return self.n_shared + self.n_items + len(self.readers)


def plan_sharing(queries: Sequence[Sequence[int]], n_terms: int) -> SharingPlan:
    """Build a sharing plan for queries given as sequences of term ids, including duplicates."""
    # Encode each (term, count) pair as a symbol so that a query can be represented as a set.
    symbol_ids: dict[tuple[int, int], int] = {}
    query_sets = [
        {symbol_ids.setdefault(pair, len(symbol_ids)) for pair in Counter(q).items()}
        for q in queries
    ]
    symbols = list(symbol_ids)
    shared_sets = _factor_common_subsets(query_sets, len(symbols))

    term_edges = []
    depths = []
    steps = defaultdict(list)
    for node, members in enumerate([*shared_sets, *query_sets]):
        term_edges += [
            (*symbols[symbol], node) for symbol in members if symbol < len(symbols)
        ]
        children = sorted(
            symbol - len(symbols) for symbol in members if symbol >= len(symbols)
        )
        depths.append(1 + max((depths[child] for child in children), default=0))
        for position, child in enumerate(children):
            steps[depths[node], position].append((node, child))
    term_ids, repeats, readers = (
        np.array(sorted(term_edges), np.int64).reshape(-1, 3).T.copy()
    )
    offsets = counts_to_offsets(np.bincount(term_ids, minlength=n_terms))
    ordered_steps = [tuple(np.array(steps[key]).T) for key in sorted(steps)]
    return SharingPlan(
        len(shared_sets), len(query_sets), offsets, readers, repeats, ordered_steps
    )


def _factor_common_subsets(sets: list[set[int]], n_symbols: int) -> list[set[int]]:
    """Replace common subsets with new symbols in place and return the subset for each new symbol.

    Greedily select the sets containing the most frequent symbol and the symbol it co-occurs with
    most often, then replace their intersection with one symbol. New symbols can themselves be
    factored into later subsets.
    """
    sets_by_symbol = defaultdict(set)
    for set_id, members in enumerate(sets):
        for symbol in members:
            sets_by_symbol[symbol].add(set_id)
    heap = sorted((-len(set_ids), symbol) for symbol, set_ids in sets_by_symbol.items())
    shared_sets = []
    while heap:
        neg_support, symbol = heapq.heappop(heap)
        if len(sets_by_symbol[symbol]) < 2:
            continue
        if len(sets_by_symbol[symbol]) == -neg_support:
            matching_ids = _find_sets_with_top_pair(symbol, sets, sets_by_symbol)
            if len(matching_ids) < 2:
                continue
            common = set.intersection(*(sets[set_id] for set_id in matching_ids))
            new_symbol = n_symbols + len(shared_sets)
            shared_sets.append(common)
            for set_id in matching_ids:
                sets[set_id] -= common
                sets[set_id].add(new_symbol)
            for member in common:
                sets_by_symbol[member] -= matching_ids
            sets_by_symbol[new_symbol] = matching_ids
            heapq.heappush(heap, (-len(matching_ids), new_symbol))
        heapq.heappush(heap, (-len(sets_by_symbol[symbol]), symbol))
    return shared_sets


def _find_sets_with_top_pair(
    symbol: int, sets: list[set[int]], sets_by_symbol: dict[int, set]
) -> set[int]:
    # Skip scanning the largest set: any shared symbol must also appear in one of the others.
    *other_sets, largest_set = sorted(
        (sets[set_id] for set_id in sets_by_symbol[symbol]), key=len
    )
    counts = Counter(
        other for members in other_sets for other in members if other != symbol
    )
    best_symbol = max(
        counts, key=lambda other: counts[other] + (other in largest_set), default=None
    )
    return (
        set()
        if best_symbol is None
        else sets_by_symbol[symbol] & sets_by_symbol[best_symbol]
    )
