import random
from fractions import Fraction
from itertools import combinations

import pytest

from punchcard.definitions import get_sql_definition
from punchcard.llm import jaccard_join, queries
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    documents,
    replace_words,
    sort_rows,
    prose,
    collect_sorted_rows,
    split_words,
)
from tests.llm.definitions import run_reference_sql


def reference_components(rows, width, threshold):
    """Yield (doc ID, shingle count, minimum ID in the component, link count) for each row."""
    shingle_sets = []
    for _, text in rows:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    components = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            str(threshold)
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    for index, (doc_id, _) in enumerate(rows):
        ids = {rows[member][0] for member in components[index]} - {None}
        yield doc_id, len(shingle_sets[index]), min(ids, default=None), link_counts[
            index
        ]


def assert_matches_brute_force(spark, rows, width, threshold, **options):
    result_df = jaccard_join.cluster_near_duplicates(
        documents(spark, rows), width, threshold, **options
    )
    expected = sort_rows(reference_components(rows, width, threshold))
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "n_shingles", "component_id", "n_links"
        )
        == expected
    )


def test_large_cluster_split_across_blocks_preserves_links(spread_out):
    base_text, footer = prose(10, 150), prose(11, 30)
    texts = [replace_words(base_text, seed, seed % 6) for seed in range(120)]
    texts += [f"{prose(seed, seed % 9)} {footer}" for seed in range(60)]
    chain_words = prose(12, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    rows = list(zip(random.Random(1).sample(range(10, 10**6), len(texts)), texts))
    assert_matches_brute_force(
        spread_out, rows + EDGE_CASE_DOCS, 5, 0.8, block_shingles=5000
    )


@pytest.mark.parametrize("own_words, links", [(1, 1999), (12, 0)])
def test_prunes_comparisons_for_groups_well_above_or_just_below_threshold(
    spark, monkeypatch, own_words, links
):
    pair_counts = []
    original_verified = jaccard_join._verified

    def spy_verified(blocks, pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(blocks, pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", spy_verified)
    base_text = prose(1, 70)
    rows = [
        (n, " ".join([base_text, *(f"{n}.{k}" for k in range(own_words))]))
        for n in range(2000)
    ]
    clusters_df = jaccard_join.cluster_near_duplicates(
        documents(spark, rows), block_shingles=50_000
    )
    assert set(collect_sorted_rows(clusters_df, "n_links")) == {(links,)}
    # The below-threshold texts fill 23 blocks, each compared only with itself.
    assert pair_counts == [0 if links else 23]


@pytest.mark.parametrize(
    "width, threshold, orders", [(1, 0.5, 1), (2, 0.85, 5), (3, 1.0, 2)]
)
def test_dense_sets_with_many_pairs_at_threshold(spark, width, threshold, orders):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("aAbcdÉé", k=rng.randint(0, 9))) for _ in range(250)]
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        spark, rows, width, threshold, orders=orders, block_shingles=1200
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(40)]
    rows = [(1, words[:20]), (2, words[:17]), (3, words[20:]), (4, words[20:36])]
    docs_df = documents(
        spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows]
    )
    clusters_df = jaccard_join.cluster_near_duplicates(
        docs_df, shingle_words=1, threshold=0.85
    )
    assert collect_sorted_rows(clusters_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_keeps_one_document_per_cluster(spread_out):
    docs_df = documents(
        spread_out, [*EDGE_CASE_DOCS, (10, replace_words(prose(3, 120), 1, 1))]
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        set(EDGE_CASE_DOCS) - {(5, "wORD"), (None, prose(2, 120))}
    )
    assert_extra_columns_preserved(deduplicated_df, docs_df)


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert jaccard_join.drop_near_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        jaccard_join.cluster_near_duplicates(documents(spark, []), threshold=0)


def test_stored_corpus_matches_reference_sql(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    query = queries.similar_documents
    assert collect_sorted_rows(query(spark, corpus_dir), "*") == run_reference_sql(
        get_sql_definition(query), corpus_dir
    )
