"""SpotSigs fingerprints (Theobald et al., 2008), using only DataFrame functions.

A spot signature is a stopword (the anchor) plus the chain of content words that follows it.
Stopwords are frequent in prose and rare in menus and listings, so signatures capture a document's
main content rather than its boilerplate. A fingerprint is the set of all signatures in a text, and
fingerprints are compared by Jaccard similarity. Sets more than one length partition apart cannot
meet the threshold and are never intersected.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    sha1,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from punchcard.llm.documents import evaluate_once, select_texts
from punchcard.llm.stars import contract_to_stars
from punchcard.session import enable_skew_join_optimization
from punchcard.sources.storage import stage

# Articles, auxiliaries, conjunctions and prepositions of English, German, French and Spanish.
ANCHORS = tuple("""
    a an the this that it is are was were be been has have had will can
    and or as at by for from in of on to with
    der die das den dem des ein eine einen ist sind war sich nicht und als auf für im mit von zu
    le la les un une du est sont qui que pas et à dans de en par pour sur
    el los las lo una del es se su no y al con para por
    """.split())
CHAIN_LENGTH = 2
SPOT_DISTANCE = 1
THRESHOLD = 0.5

# Prose in the languages above rarely has this many consecutive words without an anchor.
ANCHOR_REACH = 16

# For buckets with up to this many sets, a representative would save very few comparisons.
_LARGE_BUCKET_SIZE = 16

_BUCKET_KEY = ["signature", "partition"]
_OTHER_COLUMN_NAMES = {"node": "other", "size": "other_size", "reach": "other_reach"}
_SIZE_FILTER = "other_size <= reach AND size <= other_reach"


def spot_signatures(
    text: Column,
    anchors: Sequence[str] = ANCHORS,
    chain_length: int = CHAIN_LENGTH,
    spot_distance: int = SPOT_DISTANCE,
) -> Column:
    """Return the sorted, distinct 32-bit hashes of all spot signatures in a text.

    Words are lowercased runs of letters and digits. A chain takes every ``spot_distance``-th
    content word, starting right after its anchor, and is truncated at the end of the text. The last
    word always counts as content. As a fallback for other languages, a word also starts a chain if
    there is no anchor in the preceding ``ANCHOR_REACH`` words (or, near the start of the text, in
    the first ``ANCHOR_REACH`` words). An edit therefore changes only nearby signatures. Null texts
    and texts without words have no signatures.
    """

    def signatures_from_words(words: Column) -> Column:
        def signatures_from_positions(positions: Column) -> Column:
            def build_signature(pos: Column, index: Column) -> Column:
                tail = (
                    get(positions, index + n * spot_distance)
                    for n in range(1, chain_length)
                )
                chain_hash = F.hash(*(get(words, i) for i in (pos - 1, pos, *tail)))
                follows_anchor = ~get(positions, index - 1).eqNullSafe(pos - 1)
                no_recent_anchor = (
                    get(positions, index - ANCHOR_REACH) == pos - ANCHOR_REACH
                )
                in_unanchored_prefix = (pos == index) & (
                    get(positions, prefix_end) == prefix_end
                )
                return when(
                    follows_anchor | no_recent_anchor | in_unanchored_prefix, chain_hash
                )

            prefix_end = least(lit(ANCHOR_REACH), size(words)) - 1
            return transform(positions, build_signature)

        def get_content_position(word: Column, pos: Column) -> Column:
            return when(~word.isin(*anchors) | (pos == size(words) - 1), pos)

        return evaluate_once(
            array_compact(transform(words, get_content_position)),
            signatures_from_positions,
        )

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)
    return sort_array(
        array_compact(array_distinct(evaluate_once(words, signatures_from_words)))
    )


def encode_fingerprint(signatures: Column) -> Column:
    """Encode signatures as a string with eight hexadecimal digits per signature."""
    digits = transform(
        signatures, lambda x: lpad(F.hex(x.cast("long") + 2**31), 8, "0")
    )
    return array_join(digits, "")


def decode_fingerprint(fingerprint: Column) -> Column:
    """Decode a hexadecimal fingerprint into its array of signatures."""
    digits = regexp_extract_all(fingerprint, lit(".{8}"), 0)
    return transform(
        digits, lambda x: (conv(x, 16, 10).cast("long") - 2**31).cast("int")
    )


def length_partition(signatures: Column, threshold: float = THRESHOLD) -> Column:
    """Return a set's length partition. Sets that meet the threshold are at most one apart."""
    width = -math.log(threshold) + 1e-6
    return floor(log(greatest(size(signatures), lit(1))) / width)


def jaccard_similarity(left: Column, right: Column, threshold: float = 0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below the threshold.

    Two empty sets have similarity 1. Sets more than one length partition apart are not intersected.
    """

    def compute_jaccard(overlap: Column) -> Column:
        ratio = coalesce(
            try_divide(overlap, size(left) + size(right) - overlap), lit(1.0)
        )
        return when(ratio >= threshold, ratio).otherwise(0.0)

    similarity = evaluate_once(size(array_intersect(left, right)), compute_jaccard)
    if threshold <= 0:
        return similarity
    can_prune = (
        F.abs(length_partition(left, threshold) - length_partition(right, threshold))
        > 1
    )
    return when(can_prune, 0.0).otherwise(similarity)


def fingerprint_documents(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including null and duplicate ids.

    Null or empty text produces an empty fingerprint, and empty input returns no rows. Other columns
    are ignored.
    """
    signatures = spot_signatures(col("text"), **options)
    return select_texts(docs).select(
        "doc_id", encode_fingerprint(signatures).alias("fingerprint")
    )


def match_fingerprints(
    fingerprints: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Cluster near-duplicates, giving each ``doc_id`` its cluster's lowest id as ``class_id``.

    Clusters are the connected components of document pairs whose :func:`jaccard_similarity` meets
    the threshold. Identical fingerprints are deduplicated. Each set is first compared with just two
    of its bucket leaders, which links most near-duplicates in linear time. One representative per
    large bucket then merges the partial clusters. Only then are all remaining cross-cluster
    candidates compared, so that no edge between clusters is missed.

    Rows with a null id are dropped, and duplicate ids keep their lowest fingerprint. Null and empty
    fingerprints form one cluster. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    enable_skew_join_optimization(fingerprints.sparkSession)
    by_doc_id = fingerprints.where("doc_id IS NOT NULL").groupBy("doc_id")
    min_fingerprint = coalesce(F.min("fingerprint"), lit(""))
    docs = stage(
        by_doc_id.agg(
            sha1(min_fingerprint).alias("digest"),
            decode_fingerprint(min_fingerprint).alias("set"),
        )
    )
    unique_nodes = stage(docs.groupBy("digest").agg(F.min("doc_id").alias("node")))
    sets = docs.selectExpr("doc_id AS node", "set")
    index = stage(
        _build_prefix_index(sets.join(unique_nodes, "node", "left_semi"), threshold)
    )

    clusters = contract_to_stars(
        stage(_filter_similar_pairs(_pair_with_bucket_leaders(index), sets, threshold))
    )
    for find_candidates in (
        _pair_with_large_bucket_representatives,
        _find_cross_cluster_candidates,
    ):
        new_edges = _filter_similar_pairs(
            find_candidates(_assign_clusters(index, clusters)), sets, threshold
        )
        clusters = contract_to_stars(stage(clusters.union(new_edges)))
    return docs.join(_assign_clusters(unique_nodes, clusters), "digest").select(
        "doc_id", "class_id"
    )


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index on each ``node``'s rarest signatures, for prefix filtering.

    The prefix is long enough that any similar set must contain one of its signatures. Signatures
    unique to a set sort first and count towards the prefix length, but are not indexed. Two sets
    have no overlap before their rarest shared signature, so the number of signatures remaining from
    that position bounds the ``size`` of a matching set. ``reach`` holds this bound for each bucket.
    """
    postings = sets.select("node", explode("set").alias("signature"))
    shared_signatures = stage(postings.groupBy("signature").count().where("count > 1"))
    rarest_first = sort_array(collect_list(struct("count", "signature")))["signature"]
    partition = length_partition(col("set"), threshold).alias("partition")
    max_missing = floor(col("size") * (1 - threshold) + 1e-6).cast("int")
    prefix_length = greatest(max_missing + 1 - (col("size") - size("shared")), lit(0))
    n_remaining = col("shared") - col("place")
    max_match_size = floor(n_remaining * (1 + 1 / threshold) + 1e-6) - col("size")
    return (
        postings.join(shared_signatures, "signature")
        .groupBy("node")
        .agg(rarest_first.alias("shared"))
        .join(sets.select("node", size("set").alias("size"), partition), "node")
        .withColumns(
            {"prefix": F.slice("shared", 1, prefix_length), "shared": size("shared")}
        )
        .select("*", posexplode("prefix").alias("place", "signature"))
        .select("node", *_BUCKET_KEY, "size", max_match_size.alias("reach"))
    )


def _pair_with_bucket_leaders(index: DataFrame) -> DataFrame:
    """Pair each ``node`` with its first- and last-ranked bucket leaders, as ``other``.

    The first leader acts as the cluster's hub, and the last connects the other leaders to it.
    """
    rank_key = struct(col("other_size") - col("other_reach"), "other")
    leader_aggs = (
        min_by(name, rank_key).alias(name) for name in _OTHER_COLUMN_NAMES.values()
    )
    leaders = (
        index.withColumnsRenamed(_OTHER_COLUMN_NAMES)
        .groupBy(*_BUCKET_KEY)
        .agg(*leader_aggs)
    )
    return (
        index.join(leaders, _BUCKET_KEY)
        .where(f"node <> other AND {_SIZE_FILTER}")
        .groupBy("node")
        .agg(
            array(min_by("other", rank_key), max_by("other", rank_key)).alias("others")
        )
        .select("node", explode("others").alias("other"))
    )


def _pair_with_large_bucket_representatives(index: DataFrame) -> DataFrame:
    """Pair each ``node`` with large-bucket representatives (``other``) from different clusters.

    Representatives are replicated to both adjacent length partitions, because the leader pass
    splits clusters that cross a partition boundary. Each bucket picks its representative with a
    hash salted by signature, so a set similar to only part of a cluster is compared with several
    of its members.
    """
    representative = min_by(
        struct("class_id", *_OTHER_COLUMN_NAMES), xxhash64("node", "signature")
    )
    representatives = (
        index.groupBy(*_BUCKET_KEY)
        .agg(representative.alias("envoy"), count("*").alias("n_sets"))
        .where(col("n_sets") > _LARGE_BUCKET_SIZE)
        .select(*_BUCKET_KEY, "envoy.*")
        .withColumnsRenamed(_OTHER_COLUMN_NAMES | {"class_id": "other_class"})
        .withColumn(
            "partition", expr("explode(sequence(partition - 1, partition + 1))")
        )
    )
    return index.join(stage(representatives), _BUCKET_KEY).where(
        f"class_id <> other_class AND {_SIZE_FILTER}"
    )


def _assign_clusters(nodes: DataFrame, stars: DataFrame) -> DataFrame:
    """Add each ``node``'s ``class_id``, defaulting to its own id if it has no smaller neighbour."""
    joined = nodes.join(stars.toDF("class_id", "node"), "node", "left")
    return joined.withColumn("class_id", coalesce("class_id", "node"))


def _find_cross_cluster_candidates(index: DataFrame) -> DataFrame:
    """Pair each ``node`` with other clusters' sets in its buckets or one length partition below.

    ``other`` is the smaller set of the pair, so its ``reach`` must be at least its own size.
    """
    probes = (
        index.where("size <= reach")
        .withColumnsRenamed(_OTHER_COLUMN_NAMES | {"class_id": "other_class"})
        .withColumn("partition", expr("explode(array(partition, partition + 1))"))
    )
    bounds = F.min("other_size").alias("other_size"), F.max("other_reach").alias(
        "other_reach"
    )
    candidate_filter = f"{_SIZE_FILTER} AND other_size <= size"
    return (
        index.join(
            probes.groupBy(*_BUCKET_KEY, "other_class").agg(*bounds), _BUCKET_KEY
        )
        .where(f"class_id <> other_class AND {candidate_filter}")
        .drop("other_size", "other_reach")
        .join(probes, [*_BUCKET_KEY, "other_class"])
        .where(candidate_filter)
    )


def _filter_similar_pairs(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``(node, other)`` pairs that meet the threshold, as edges with ``a < b``."""
    return (
        candidates.where("node <> other")
        .selectExpr("least(node, other) AS a", "greatest(node, other) AS b")
        .distinct()
        .join(sets.toDF("a", "set"), "a")
        .join(sets.toDF("b", "other_set"), "b")
        .where(jaccard_similarity(col("set"), col("other_set"), threshold) > 0)
        .select("a", "b")
    )
