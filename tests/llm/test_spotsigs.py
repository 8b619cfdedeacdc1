import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    lit,
    sequence,
    sort_array,
    transform,
)

from punchcard.llm import spotsigs
from punchcard.llm.stars import contract_to_stars
from punchcard.sources.literals import literal_table
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    replace_words,
    sort_rows,
    prose,
    collect_sorted_rows,
)
from tests.support import get_physical_plan


def compute_similarity(spark, left_text, right_text, threshold=0, **options):
    left, right = (
        spotsigs.spot_signatures(lit(text), **options)
        for text in (left_text, right_text)
    )
    signatures_df = spark.range(1).select(left.alias("left"), right.alias("right"))
    return signatures_df.select(
        spotsigs.jaccard_similarity(col("left"), col("right"), threshold)
    ).first()[0]


@pytest.mark.parametrize(
    "text, options, chains",
    [
        (
            "Set THE record straight, in a rally!",
            {},
            "-set-record the-record-straight a-rally",
        ),
        (
            "the b c of d e f",
            {"spot_distance": 2, "chain_length": 3},
            "the-b-d-f of-d-f",
        ),
        ("日本 語 the", {}, "-日本-語 日本-語-the 語-the"),
        ("of the", {}, "-of-the of-the"),
        (" ... ", {}, ""),
    ],
)
def test_signatures_hash_word_chains_following_anchors(spark, text, options, chains):
    hashes = [
        F.hash(*(lit(w) for w in chain.split("-") if w)) for chain in chains.split()
    ]
    signatures = spotsigs.spot_signatures(lit(text), **options)
    actual, expected = spark.range(1).select(signatures, array(*hashes)).first()
    assert actual == sorted(set(expected))


def reference_signatures(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchor_positions = {
        n for n, word in enumerate(words[:-1]) if word in spotsigs.ANCHORS
    }
    content_positions = [n for n in range(len(words)) if n not in anchor_positions]
    for index, n in enumerate(content_positions):
        anchor_window = range(n - spotsigs.ANCHOR_REACH, max(n, spotsigs.ANCHOR_REACH))
        if (
            n == 0
            or n - 1 in anchor_positions
            or anchor_positions.isdisjoint(anchor_window)
        ):
            yield [
                words[pos]
                for pos in [n - 1, *content_positions[index : index + 2]]
                if pos >= 0
            ]


def random_cyrillic_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("абвгдежзиклм", k=5)) for _ in range(n_words))


def test_signatures_match_reference_implementation(spark):
    texts = [
        f"{prose(n, n % 30)} {random_cyrillic_text(n, n % 41)} {prose(-n, n % 7)}"
        for n in range(150)
    ]
    texts += [text for _, text in EDGE_CASE_DOCS]
    rows = [(text, list(reference_signatures(text))) for text in texts]
    df = literal_table(spark, rows, "text string, chains array<array<string>>")
    hashes = sort_array(
        array_distinct(transform("chains", lambda chain: F.hash(chain)))
    )
    assert df.where(spotsigs.spot_signatures(col("text")) == hashes).count() == len(
        texts
    )


def test_single_anchor_has_little_effect_on_non_latin_similarity(spark):
    prefix = random_cyrillic_text(1, 300)
    suffix_a = random_cyrillic_text(2, 100)
    suffix_b = random_cyrillic_text(3, 100)
    for template in ("{} {} the end", "the {} {}", "{} of {}"):
        assert (
            compute_similarity(
                spark, f"{prefix} {suffix_a}", template.format(prefix, suffix_a)
            )
            > 0.9
        )
    assert (
        0.5
        < compute_similarity(spark, f"a {prefix} {suffix_a}", f"a {prefix} {suffix_b}")
        < 0.7
    )


def test_similarity_ignores_boilerplate_and_reflects_content(spark):
    article = f"The {prose(1, 400)}"
    assert (
        compute_similarity(
            spark, f"Home | News {article}", f"Shop Cart Login {article}"
        )
        > 0.95
    )
    assert (
        0.5 < compute_similarity(spark, article, replace_words(article, 1, 20)) < 0.95
    )
    assert compute_similarity(spark, article, prose(2, 400)) < 0.02
    assert (
        compute_similarity(
            spark, article, replace_words(article, 1, 20), threshold=0.95
        )
        == 0
    )
    assert [compute_similarity(spark, None, text, 0.5) for text in ("", "word")] == [
        1,
        0,
    ]


def test_fingerprints_edge_case_rows_without_python_udf_or_shuffle(spark):
    actual = collect_sorted_rows(
        spotsigs.fingerprint_documents(documents(spark, EDGE_CASE_DOCS)), "*"
    )
    assert [doc_id for doc_id, _ in actual] == [
        row[0] for row in sort_rows(EDGE_CASE_DOCS)
    ]
    by_id = dict(actual)
    assert by_id[1] == by_id[2] == by_id[3] == "" and by_id[4] == by_id[5] != ""
    range_df = spark.range(3).selectExpr("id AS doc_id", "id AS text")
    plan = get_physical_plan(spotsigs.fingerprint_documents(range_df))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


@pytest.mark.parametrize("threshold", [0.5, 0.9])
def test_pruned_matching_equals_brute_force(spark, threshold):
    texts = [
        replace_words(prose(n % 4, 100 + 7 * (n % 13)), n, n % 7) for n in range(90)
    ]
    rows = [*enumerate(texts + texts[:5] + [None, ""]), (0, texts[0]), (None, texts[1])]
    fingerprints_df = spotsigs.fingerprint_documents(documents(spark, rows))
    by_id = dict(collect_sorted_rows(fingerprints_df.where("doc_id IS NOT NULL"), "*"))
    signatures = {
        n: {encoded[i : i + 8] for i in range(0, len(encoded), 8)}
        for n, encoded in by_id.items()
    }
    clusters = {n: n for n in signatures}
    for a, b in combinations(signatures, 2):
        if (
            signatures[a] == signatures[b]
            or len(signatures[a] & signatures[b]) / len(signatures[a] | signatures[b])
            >= threshold
        ):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                n: low if cluster_id == high else cluster_id
                for n, cluster_id in clusters.items()
            }
    assert 4 < len(set(clusters.values())) < len(set(by_id.values()))
    result_df = spotsigs.match_fingerprints(fingerprints_df, threshold)
    assert collect_sorted_rows(result_df, "*") == sort_rows(clusters.items())


def test_large_near_duplicate_cluster_avoids_pairwise_expansion(spark):
    id_col = col("id").cast("int")
    signatures = array_append(sequence(lit(-10), lit(-1)), id_col)
    fingerprint = spotsigs.encode_fingerprint(signatures).alias("fingerprint")
    near_duplicates_df = spark.range(50_000).select(id_col.alias("doc_id"), fingerprint)
    result_df = spotsigs.match_fingerprints(near_duplicates_df)
    assert collect_sorted_rows(result_df.groupBy("class_id").count(), "*") == [
        (0, 50_000)
    ]


def test_cluster_spanning_two_length_partitions_avoids_pairwise_expansion(
    spark, monkeypatch
):
    id_col, edge_counts = col("id").cast("int"), []
    signatures = array_append(sequence(-15 - id_col % 2, lit(-1)), id_col)
    near_duplicates_df = spark.range(2000).select(
        id_col.alias("doc_id"), signatures.alias("set")
    )
    assert (
        near_duplicates_df.select(spotsigs.length_partition(col("set")))
        .distinct()
        .count()
        == 2
    )

    def spy_contract_to_stars(edges_df):
        edge_counts.append(edges_df.count())
        return contract_to_stars(edges_df)

    monkeypatch.setattr(spotsigs, "contract_to_stars", spy_contract_to_stars)
    fingerprints_df = near_duplicates_df.withColumn(
        "fingerprint", spotsigs.encode_fingerprint(col("set"))
    )
    result_df = spotsigs.match_fingerprints(fingerprints_df)
    assert collect_sorted_rows(result_df.groupBy("class_id").count(), "*") == [
        (0, 2000)
    ]
    assert max(edge_counts) < 20 * 2000


def test_unordered_paths_contract_to_minimum_node(spark):
    endpoints_sql = "id * 7 % 41, (id + 1) * 7 % 41"
    edge_ids_df = spark.range(40).where("id <> 5")
    edges_df = edge_ids_df.selectExpr(
        f"least({endpoints_sql}) AS a", f"greatest({endpoints_sql}) AS b"
    )
    expected = [(0 if node % 7 == 0 else 1, node) for node in range(2, 41)]
    assert collect_sorted_rows(contract_to_stars(edges_df), "*") == sort_rows(expected)


def test_handles_empty_input(spark):
    fingerprints_df = spotsigs.fingerprint_documents(documents(spark, []))
    assert spotsigs.match_fingerprints(fingerprints_df).count() == 0
