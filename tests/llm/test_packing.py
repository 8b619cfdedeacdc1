import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from punchcard.llm import packing, packing_plan, queries
from punchcard.llm.vocabulary import get_tokenizer_path
from punchcard.sources.literals import literal_table
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    collect_sorted_rows,
    stored,
)


def reference_chunks(rows):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.PACKING_TOKENIZER)))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(range(len(token_ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            yield doc_id, chunk_index, start, end - start, zlib.crc32(
                np.array(token_ids[start:end], "<u4")
            )


def validated_sequence_lengths(packed_df, capacity=1024):
    """Return sequence lengths after checking for consecutive IDs, no gaps and no overflow."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 50) | st.integers(1, 10**12)))
def test_plan_covers_histogram_exactly(histogram):
    packed_counts = Counter()
    for contents, repeats in packing_plan.plan_sequences(histogram, 24):
        assert repeats > 0 and sum(length * count for length, count in contents) <= 24
        for length, count in contents:
            packed_counts[length] += count * repeats
    assert packed_counts == histogram


def test_fit_satisfies_least_squares_optimality_conditions():
    target_counts = np.append(0, np.random.default_rng(1).integers(1, 900, 40)).astype(
        float
    )
    patterns = packing_plan.enumerate_full_patterns(np.arange(1, 41), 40)
    assert len(patterns) == round(43**2 / 12)
    matrix = np.array(
        [np.bincount(pattern, minlength=41)[1:] for pattern in patterns]
    ).T
    repeats = packing_plan.fit_repeats(patterns, target_counts)
    gradient = matrix.T @ (target_counts[1:] - matrix @ repeats)
    assert repeats.min() >= 0 and gradient.max() <= 0.05
    assert np.abs(gradient[repeats > 0]).max() < 1e-6


@pytest.mark.parametrize("capacity", [8192, 5001])
def test_fit_includes_all_lengths_at_large_capacity(capacity):
    rng, histogram = random.Random(1), Counter()
    for _ in range(60_000):
        length_pair = [
            rng.randrange(capacity // 4, capacity * 3 // 8) for _ in range(2)
        ]
        histogram.update([*length_pair, capacity - 24 - sum(length_pair)])
    histogram[capacity] = 5
    assert len(histogram) > packing_plan.FITTED_UNITS
    plan = packing_plan.plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for contents, repeats in plan:
        assert sum(length * count for length, count in contents) <= capacity
        for length, count in contents:
            packed_counts[length] += count * repeats
    assert packed_counts == histogram
    best_fit_plan = packing_plan.pack_best_fit(histogram, capacity)
    assert (
        sum(pattern.repeats for pattern in plan)
        < 61_000
        < sum(pattern.repeats for pattern in best_fit_plan)
    )


def test_patterns_find_exact_packing_missed_by_best_fit():
    histogram = {4: 600, 3: 1200}
    assert (
        sum(pattern.repeats for pattern in packing_plan.pack_best_fit(histogram, 10))
        == 700
    )
    assert (
        sum(pattern.repeats for pattern in packing_plan.plan_sequences(histogram, 10))
        == 600
    )


def test_packs_stored_corpus_with_minimal_padding(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    packed_df = queries.packed_pieces(spark, corpus_dir)
    expected = sort_rows(
        reference_chunks(stored(corpus_dir, "documents", "doc_id", "text"))
    )
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert np.mean(validated_sequence_lengths(packed_df)) > 0.99 * 1024


def test_edge_case_rows_round_trip_through_packing(spread_out):
    packed_df = packing.pack_pieces(
        queries.build_document_pieces(documents(spread_out, EDGE_CASE_DOCS))
    )
    validated_sequence_lengths(packed_df)
    unpacked = []
    for sequence in packing.assemble_sequences(packed_df).collect():
        chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        unpacked += zip(sequence.doc_ids, map(zlib.crc32, chunks))
    assert sort_rows(unpacked) == sort_rows(
        (row[0], row[4]) for row in reference_chunks(EDGE_CASE_DOCS)
    )


def test_handles_skewed_lengths_duplicate_rows_and_column_name_collisions(spread_out):
    rng = random.Random(2)
    lengths = [rng.choice([5, rng.randint(1, 16)]) for _ in range(900)]
    rows = [
        (n % 300, 0, length, "a", "b", "c", "d") for n, length in enumerate(lengths)
    ]
    extra_columns = "share string, rank string, row string, offset string"
    schema = f"doc_id int, piece int, length int, {extra_columns}"
    packed_df = packing.pack_pieces(
        literal_table(spread_out, rows, schema), capacity=16
    )
    assert sum(validated_sequence_lengths(packed_df, 16)) == sum(lengths)
    assert set(collect_sorted_rows(packed_df, "share", "rank", "row")) == {
        ("a", "b", "c")
    }


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    schema = "doc_id bigint, piece int, length bigint"
    assert packing.pack_pieces(literal_table(spark, [], schema)).count() == 0
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            literal_table(spark, [(1, 0, None), (2, 0, 1025), (3, 0, 9)], schema)
        )
