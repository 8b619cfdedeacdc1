import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from punchcard.definitions import get_sql_definition
from punchcard.llm import queries
from punchcard.llm.search import rank_documents
from punchcard.llm.search_plan import plan_sharing
from punchcard.sources.literals import literal_table
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
)
from tests.llm.definitions import run_reference_sql


def count_terms(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(term.encode().lower() for term in terms)


def brute_force_search(rows, items, top_k):
    docs = [(doc_id, terms) for doc_id, text in rows if (terms := count_terms(text))]
    total_terms = sum(terms.total() for _, terms in docs)
    doc_frequencies = Counter(term for _, terms in docs for term in terms)
    for item_id, text in set(items):
        query_terms, hits = count_terms(text), []
        for doc_id, terms in docs:
            length_norm = 25 + 75 * terms.total() * len(docs) // total_terms
            score = sum(
                query_terms[term]
                * math.floor(
                    1000
                    * math.log((2 * len(docs) + 2) / (2 * doc_frequencies[term] + 1))
                )
                * (10**9 * terms[term] // (1000 * terms[term] + 12 * length_norm))
                for term in query_terms.keys() & terms.keys()
            )
            hits += [(doc_id, score)] * (score > 0)
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], 1))


def make_items_df(spark, items):
    rows = [(*item, "clash", "clash") for item in items]
    return literal_table(
        spark, rows, "item_id bigint, text string, item string, score string"
    )


def dense_scores(plan, impacts):
    term_indices, doc_indices = np.nonzero(impacts)
    return plan.scores(
        impacts.shape[1], doc_indices, term_indices, impacts[term_indices, doc_indices]
    )


def test_shared_term_set_is_summed_once_and_reused_by_superset():
    items = [[0, 1, 1, 2], [1, 0, 1, 3, 4, 5], [0, 1, 1, 3, 4, 6], [7]]
    plan = plan_sharing(items, 8)
    assert plan.n_shared == 2 and np.diff(plan.bounds).tolist() == [1] * 8
    edges = {
        edge for supersets, subsets in plan.steps for edge in zip(supersets, subsets)
    }
    assert edges == {(1, 0), (2, 0), (3, 1), (4, 1)}
    scores = dense_scores(plan, 10 ** np.arange(8)[:, None])
    assert scores.ravel().tolist() == [121, 111_021, 1_011_021, 10_000_000]


@pytest.mark.parametrize("seed", range(5))
def test_plan_matches_naive_sums_with_fewer_additions(seed):
    rng = random.Random(seed)
    term_weights = [1 / (n + 1) for n in range(60)]
    items = [
        rng.choices(range(60), term_weights, k=rng.randrange(40)) for _ in range(150)
    ]
    items += items[:10]
    plan = plan_sharing(items, 60)
    impacts = np.random.default_rng(seed).integers(0, 9, (60, 7))
    expected = [impacts[item].sum(axis=0).tolist() for item in items]
    assert dense_scores(plan, impacts).tolist() == expected
    naive_additions = sum(len(set(item)) for item in items)
    assert len(plan.readers) < naive_additions / 2
    assert (
        len(plan.readers) + sum(len(subsets) for _, subsets in plan.steps)
        < naive_additions
    )


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_ranking_matches_brute_force(spread_out, block_bytes):
    rows = EDGE_CASE_DOCS + [(100 + n, prose(n, 5 + n % 90)) for n in range(200)]
    rows += [
        (doc_id, "Tied; copies_of ONE text") for doc_id in [None, *range(900, 800, -1)]
    ]
    items = [(n, prose(1000 + n, 15)) for n in range(8)] + [
        (20, None),
        (21, ""),
        (22, "unheard"),
    ]
    items += [(23, "tied COPIES")] * 2 + [
        (23, "WORD word"),
        (None, "CAFÉ café 日本語 it's"),
    ]
    items += [(24, prose(5, 60_000)), (25, "x" * 300_000)]
    docs_df = documents(spread_out, rows)
    ranked_df = rank_documents(
        docs_df, make_items_df(spread_out, items), 7, block_bytes=block_bytes
    )
    assert collect_sorted_rows(ranked_df, "*") == sort_rows(
        brute_force_search(rows, items, 7)
    )


def test_null_ids_rank_last_in_ties_and_term_in_every_document_can_score_zero(spark):
    rows = [(n, "the") for n in range(3, 1000)] + [(None, "the end"), (2, "the end")]
    ranked_df = rank_documents(
        documents(spark, rows), make_items_df(spark, [(1, "the"), (2, "end")]), 5
    )
    assert collect_sorted_rows(ranked_df, "item_id", "rank", "doc_id") == [
        (2, 1, 2),
        (2, 2, None),
    ]


@pytest.mark.parametrize(
    "texts, asked", [("", "a"), ("a", ""), ([None], "a"), ("a", "?")]
)
def test_returns_no_results_without_document_or_query_terms(spark, texts, asked):
    rows = list(enumerate(texts))
    items = list(enumerate(asked))
    assert (
        rank_documents(documents(spark, rows), make_items_df(spark, items), 3).count()
        == 0
    )


def test_query_matches_reference_sql(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    query = queries.benchmark_matches
    result_df = query(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_sorted_rows(result_df, "*") == run_reference_sql(
        get_sql_definition(query), corpus_dir
    )
