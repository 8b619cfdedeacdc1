from collections import Counter

import numpy as np
import pytest

from punchcard.llm import quality, queries
from punchcard.sources.literals import literal_table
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

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def lenient(spark):
    return quality.train_quality_model(documents(spark, []), make_labels_df(spark, []))


def test_counts_for_edge_case_rows_and_threshold_boundaries(spark, lenient):
    filler = [f"w{n}" for n in range(40)]
    rows = EDGE_CASE_DOCS + [
        (20, " ".join(filler[:9])),
        (21, " ".join(filler[:10])),
        (22, " ".join([*"abcde", *filler, *"abcde"])),
        (23, " ".join([*"abcde", *filler[1:], *"abcde"])),
        (24, "<a>\n \n \n<a>\n<a>\r\n\n\n#*$%&|\n<a>"),
    ]
    assessed_df = documents(spark, rows).select(
        "doc_id", quality.assess_quality(lenient).alias("found")
    )
    actual = collect_sorted_rows(
        assessed_df.select("doc_id", "found.*"), "doc_id", *COUNT_COLUMNS
    )
    assert actual == sort_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert [row[-1] for row in actual if row[0] in (20, 21, 22, 23)] == [
        True,
        False,
        False,
        True,
    ]


def test_filters_by_rules_only_without_both_label_classes(spark, lenient):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    single_class_labels_df = make_labels_df(
        spark, [(6, 0), (6, 0), (7, None), (None, 1), (404, 1)]
    )
    expected = sort_rows(
        row for row in EDGE_CASE_DOCS if not reference_counts(row[1])[-1]
    )
    for model in (
        lenient,
        quality.train_quality_model(docs_df, single_class_labels_df),
    ):
        filtered_df = quality.filter_by_quality(docs_df, model)
        assert collect_sorted_rows(filtered_df, "doc_id", "text") == expected
    assert_extra_columns_preserved(filtered_df, docs_df)
    assert quality.filter_by_quality(documents(spark, []), lenient).count() == 0


def test_model_is_independent_of_partitioning(spark):
    rows = [
        (n, prose(n, 40) if n % 3 else prose(n, 40).upper()) for n in range(10, 70)
    ] + EDGE_CASE_DOCS
    labels_df = make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(70)])
    model_a, model_b = (
        quality.train_quality_model(
            documents(spark, rows, partitions), labels_df, max_rows=50
        )
        for partitions in (1, 5)
    )
    assert np.array_equal(model_a.weights, model_b.weights) and model_a.weights.any()


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    corpus_dir = data_dir / "sf0.1"
    docs_df, labels_df = (
        queries.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = quality.train_quality_model(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    scored_rows = collect_sorted_rows(
        held_out_df, "quality", quality.assess_quality(model)["probability"]
    )
    true_labels, probabilities = np.array(scored_rows).T
    assert np.mean(probabilities[true_labels == 1] >= 0.5) > 0.99
    assert np.mean(probabilities[true_labels == 0] < 0.5) > 0.93
    assert abs(probabilities.mean() - true_labels.mean()) < 0.01
    assert np.mean((probabilities - true_labels) ** 2) < 0.01


def test_quality_verdicts_on_stored_corpus(spark, data_dir):
    rows = stored(data_dir / "sf0.01", "documents", "doc_id", "text")
    verdicts_df = queries.quality_verdicts(spark, data_dir / "sf0.01")
    expected = sort_rows((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert collect_sorted_rows(verdicts_df, "doc_id", *COUNT_COLUMNS) == expected
    outcomes = set(collect_sorted_rows(verdicts_df, "base_failed", "kept"))
    assert outcomes == {(False, True), (False, False), (True, False)}
