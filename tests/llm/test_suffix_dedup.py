import random
import re

import numpy as np
import pyarrow as pa
import pytest

from punchcard.llm import queries, suffix_dedup
from punchcard.llm.suffix_extension import Side, extend_matches
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
    stored,
    split_words,
)


def reference_deduplicate_spans(rows, min_words):
    """Return the rows with every word covered by a previously seen n-gram removed."""
    seen, cleaned = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        words, repeated_positions = split_words(row[1]), set()
        for start in range(len(words) - min_words + 1):
            ngram = " ".join(words[start : start + min_words])
            if ngram in seen:
                repeated_positions.update(range(start, start + min_words))
            seen.add(ngram)
        positions = iter(range(len(words)))
        cleaned[row] = row[1] and re.sub(
            r"\S+\s*",
            lambda match: "" if next(positions) in repeated_positions else match[0],
            row[1],
            flags=re.A,
        )
    return sort_rows((row[0], cleaned[row]) for row in rows)


@pytest.mark.parametrize("min_words, seed_words", [(1, 1), (7, 2), (9, 9), (12, 4)])
def test_matches_brute_force_with_many_partial_matches(
    spread_out, min_words, seed_words
):
    rng = random.Random(min_words)
    rows = [
        (n, "".join(rng.choices(["a ", "b\n", "a  ", "b "], k=rng.randint(0, 50))))
        for n in rng.sample(range(1000), 80)
    ]
    options = {"min_words": min_words, "seed_words": seed_words}
    cleaned_df = suffix_dedup.remove_repeated_spans(
        documents(spread_out, rows), **options
    )
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text"
    ) == reference_deduplicate_spans(rows, min_words)


@pytest.mark.parametrize("seed", range(20))
def test_extension_matches_pairwise_suffix_comparison(seed):
    rng, width = random.Random(seed), 6

    def generate_words(min_length, max_length):
        return rng.choices([0, 1], [3, 1], k=rng.randint(min_length, max_length))

    suffixes = sorted(
        (generate_words(1, width), generate_words(0, width - 1))
        for _ in range(1 + 4 * seed)
    )
    occurrence_ranks = rng.sample(range(1000), len(suffixes))
    passages = {
        (row, left_length): left[:left_length] + right[: width - left_length]
        for row, (right, left) in enumerate(suffixes)
        for left_length in range(width - len(right), len(left) + 1)
    }
    expected = {
        (row, left_length)
        for (row, left_length), passage in passages.items()
        for other_row, rank in enumerate(occurrence_ranks)
        if rank < occurrence_ranks[row]
        and passages.get((other_row, left_length)) == passage
    }
    right, left = (
        Side.of(
            pa.array([np.array(word_ids, np.uint32).tobytes() for word_ids in side]),
            width,
        )
        for side in zip(*suffixes)
    )
    assert (
        set(zip(*np.nonzero(extend_matches(left, right, np.array(occurrence_ranks)))))
        == expected
    )


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_detects_duplicates_across_arrow_batch_boundaries(spread_out, batch_rows):
    spread_out.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(batch_rows)
    rows = [(n, " ".join(rng.choices("aab", k=30))) for n in [*range(40), None]]
    rows += rows[-5:]
    cleaned_df = suffix_dedup.remove_repeated_spans(
        documents(spread_out, rows), min_words=11, seed_words=3
    )
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text"
    ) == reference_deduplicate_spans(rows, 11)


def test_default_minimum_span_is_fifty_words(spark):
    long_span, short_span = prose(1, 50), prose(2, 49)
    rows = [
        (1, f"{long_span} x {short_span}"),
        (2, f" one\n{long_span}\n two {short_span} three"),
    ]
    cleaned_df = suffix_dedup.remove_repeated_spans(documents(spark, rows), "cut")
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "cut") == [
        (*rows[0], []),
        (2, f" one\ntwo {short_span} three", [{"start": 1, "end": 51}]),
    ]


def test_keeps_only_first_occurrence_of_frequent_passage(spread_out):
    passage = prose(3, 70)
    rows = [(n, f"before{n} {passage} after{n}") for n in range(600)]
    cleaned_df = suffix_dedup.remove_repeated_spans(documents(spread_out, rows))
    expected = [rows[0], *((n, f"before{n} after{n}") for n in range(1, 600))]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == sort_rows(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    cleaned_df = suffix_dedup.remove_repeated_spans(docs_df)
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text"
    ) == reference_deduplicate_spans(EDGE_CASE_DOCS, 50)
    assert_extra_columns_preserved(cleaned_df, docs_df)
    assert suffix_dedup.remove_repeated_spans(documents(spark, [])).count() == 0


def test_stored_corpus_matches_brute_force(spark, data_dir):
    rows = stored(data_dir / "sf0.01", "documents", "doc_id", "text")
    original_word_counts = {doc_id: len(split_words(text)) for doc_id, text in rows}
    expected = [
        (n, text, original_word_counts[n] - len(split_words(text)))
        for n, text in reference_deduplicate_spans(rows, 50)
    ]
    result_df = queries.repeated_passages(spark, data_dir / "sf0.01")
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_removed_words"
    ) == sort_rows(expected)
