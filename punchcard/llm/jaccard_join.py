"""Exact Jaccard similarity self-join on word shingles, using multiple prefix filters.

Two sets that meet the threshold share a prefix shingle under any global ordering of the shingles
(Rong et al., 2013). Candidates come from an inverted index on the ascending-frequency ordering.
They must also pass the prefix filter under every other ordering before they are verified.

1. Deduplicate identical shingle sets.
2. Prune sets with too many unique shingles to match any other set. This covers most of a corpus,
   and checking part of the hash range is enough to prove it.
3. Sort the remaining sets' shingles by frequency, and group similar sets into size-bounded blocks.
4. In large buckets, treat the sets close enough to the consensus set as a clique. They all match by
   the triangle inequality, so their links are counted without pairwise comparison.
5. Join the other blocks that share a prefix shingle. Each task filters and verifies their sets and
   returns one row per matched set. Document pairs are counted but never materialised.
6. Compute connected components, using those rows as edges.

Shingles and whole sets are compared by their 64-bit hashes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from punchcard.functions.arithmetic import integer_divide
from punchcard.llm.arrays import to_list_array, row_sums, rebatch_by_text_size
from punchcard.llm.documents import (
    DOC_KEY,
    join_document_metadata,
    corpus_sort_key,
    select_keyed_texts,
    temp_column_name,
    configure_arrow_batch_size,
)
from punchcard.llm.jaccard_blocks import (
    Block,
    find_similar_pairs,
    min_reachable_nodes,
    build_shingle_sets,
)
from punchcard.operators.components import component_roots
from punchcard.operators.ordered import running_sum, prefix_scan
from punchcard.session import enable_skew_join_optimization
from punchcard.sources.storage import stage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
ORDERS = 3
BLOCK_SHINGLES = 250_000

# Fixed cost added to each set's shingle count, so the number of sets per block is also bounded.
_SET_OVERHEAD = 500
_VOTERS = 32
_SET_KEY = ["set_hash", "size"]


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    orders: int = ORDERS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, returning one row per input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``orders`` and ``block_shingles`` affect performance but never the result.

    Output columns: ``doc_id``; ``text_hash``; ``n_shingles``; ``component_id``, the lowest ID in
    the connected component; ``n_links``, the number of other directly linked rows, including exact
    duplicates; and ``is_first``, true for the document that gives the cluster its ID.

    Null, empty and blank texts have no shingles or links. Repeated rows count as duplicates of each
    other. Rows with a null ID are included and sort last, so a cluster of only such rows has a null
    ID. Other columns are ignored.
    """
    ratio = Fraction(threshold).limit_denominator(10**6)
    if not 0 < ratio <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and shingles not empty"
        )
    enable_skew_join_optimization(docs.sparkSession)
    configure_arrow_batch_size(docs.sparkSession)

    texts = select_keyed_texts(docs)
    doc_signatures = stage(
        _shingle_texts(texts, shingle_words, part=0).drop("shingles")
    )
    sets = (
        doc_signatures.where("size > 0")
        .groupBy(*_SET_KEY)
        .agg(F.min(corpus_sort_key()).alias("first"), count("*").alias("copies"))
        .join(_find_isolated_sets(texts, shingle_words, ratio), _SET_KEY, "left")
    )
    sets = stage(sets.withColumn("node", monotonically_increasing_id()))

    sorted_sets = _sort_shingles_by_frequency(
        texts, sets.where("alone IS NULL"), shingle_words, ratio
    )
    blocks = stage(
        _build_blocks(
            _assign_home_buckets(sorted_sets, ratio, block_shingles), block_shingles
        )
    )
    verified_links = _verified(
        blocks, stage(_find_candidate_block_pairs(blocks, ratio)), ratio, orders
    )
    links = stage(verified_links).union(_build_clique_links(blocks))

    first_doc = coalesce("class_first", "first", corpus_sort_key())
    link_count = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
    return doc_signatures.join(
        sets.join(_assign_clusters(links, sets), "node", "left"), _SET_KEY, "left"
    ).select(
        *DOC_KEY,
        col("size").alias("n_shingles"),
        first_doc["doc_id"].alias("component_id"),
        link_count.alias("n_links"),
        (first_doc == corpus_sort_key()).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the first document of each :func:`cluster_near_duplicates` cluster, with all columns.

    Texts with no words are always kept. Rows with the same ID and text are deduplicated, keeping
    the first when ordered by the other columns. Empty input returns no rows.
    """
    duplicates = stage(
        cluster_near_duplicates(docs, **options)
        .where("n_links > 0")
        .groupBy(*DOC_KEY, "is_first")
        .count()
        .where("NOT is_first OR count > 1")
    )
    metadata_col = temp_column_name()
    rank_col = temp_column_name()
    unique_docs = join_document_metadata(docs, duplicates, metadata_col, "left_anti")
    repeated_first_docs = duplicates.where("is_first")
    if repeated_first_docs.isEmpty():
        return unique_docs
    doc_window = Window.partitionBy(metadata_col).orderBy(rank_col)
    return unique_docs.union(
        join_document_metadata(docs, repeated_first_docs, metadata_col, "inner")
        .withColumn(rank_col, struct("*").cast("string"))
        .withColumn(rank_col, row_number().over(doc_window))
        .where(col(rank_col) == 1)
        .drop(metadata_col, rank_col)
    )


def _shingle_texts(texts: DataFrame, width: int, part: float) -> DataFrame:
    """Replace ``text`` with the ``size``, ``set_hash`` and ``shingles`` of its shingle set.

    ``shingles`` only includes hashes in the lowest fraction ``part`` of the hash range.
    """
    max_hash = np.uint64(min(int(part * 2**64), 2**64 - 1))

    def shingle_batches(batches):
        for batch in rebatch_by_text_size(batches):
            sets = build_shingle_sets(batch["text"], width)
            sampled = sets.where(sets.members <= max_hash)
            yield (
                batch.drop_columns("text")
                .append_column("size", pa.array(sets.counts))
                .append_column("set_hash", pa.array(row_sums(*sets).view(np.int64)))
                .append_column(
                    "shingles",
                    to_list_array(sampled.members.view(np.int64), sampled.counts),
                )
            )

    added_fields = "size bigint, set_hash bigint, shingles array<bigint>"
    return texts.mapInArrow(
        shingle_batches, f"{texts.drop('text').schema.toDDL()}, {added_fields}"
    )


def _ceil_fraction(size: Column, ratio: Fraction) -> Column:
    """Return ``ceil(size * ratio)`` using integer arithmetic."""
    return integer_divide(
        size * ratio.numerator + ratio.denominator - 1, lit(ratio.denominator)
    )


def _find_isolated_sets(texts: DataFrame, width: int, ratio: Fraction) -> DataFrame:
    """Find sets with too many unique shingles to meet the threshold with any other set.

    Only part of the hash range is counted, across all documents. Sets that this sample cannot prove
    isolated are omitted and go on to the full frequency count.
    """
    min_set_hash = F.min("set_hash")
    max_set_hash = F.max("set_hash")
    return (
        _shingle_texts(texts, width, part=1.75 * (1 - ratio))
        .select(*_SET_KEY, explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            when(min_set_hash == max_set_hash, min_set_hash).alias("set_hash"),
            F.max("size").alias("size"),
        )
        .where("set_hash IS NOT NULL")
        .groupBy(*_SET_KEY)
        .count()
        .where(col("size") - col("count") < _ceil_fraction(col("size"), ratio))
        .select(*_SET_KEY, lit(True).alias("alone"))
    )


def _sort_shingles_by_frequency(
    texts: DataFrame, sets: DataFrame, width: int, ratio: Fraction
) -> DataFrame:
    """Collect each set's ``shared`` shingles, rarest first, dropping sets with too few to match."""
    representatives = sets.select("first.doc_id", "first.text_hash", "node", "copies")
    set_texts = join_document_metadata(
        texts, representatives, "set", "inner", 16
    ).select("set.node", "set.copies", "text")
    full_sets = stage(
        _shingle_texts(set_texts, width, part=1)
        .drop("set_hash")
        .dropDuplicates(["node"])
    )
    postings = full_sets.select("node", explode("shingles").alias("shingle"))
    frequencies = stage(postings.groupBy("shingle").count().where("count > 1"))
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))
    return stage(
        postings.join(frequencies, "shingle")
        .groupBy("node")
        .agg(sorted_shingles["shingle"].alias("shared"))
        .join(full_sets.drop("shingles"), "node")
        .where(F.size("shared") >= _ceil_fraction(col("size"), ratio))
    )


def _assign_home_buckets(
    sorted_sets: DataFrame, ratio: Fraction, block_shingles: int
) -> DataFrame:
    """Add a ``home`` bucket key, which similar sets usually share, and an ``in_clique`` flag.

    The key is the set's minimum shingle hash in its second frequency quartile. This skips the
    rarest quarter, where near duplicates differ, and the most common half, where unrelated texts
    overlap. Each oversized bucket gets a consensus set, and sets within half the maximum distance
    of it are within the maximum distance of each other. This holds for any consensus, so it can be
    built by majority vote over a small sample without affecting the result.
    """
    quartile_size = ceil(F.size("shared") / 4).cast("int")
    bucketed_sets = sorted_sets.withColumns(
        {
            "home": array_min(F.slice("shared", quartile_size, quartile_size)),
            "load": F.size("shared") + _SET_OVERHEAD,
        }
    )
    bucket_stats = bucketed_sets.groupBy("home").agg(
        count("*").alias("crowd"), F.sum("load").alias("load")
    )
    oversized_buckets = stage(
        bucket_stats.where(col("load") > block_shingles).drop("load")
    )
    consensus = stage(
        bucketed_sets.join(oversized_buckets, "home")
        .where(pmod(xxhash64("node"), col("crowd")) < _VOTERS)
        .groupBy("home")
        .agg(collect_list("shared").alias("votes"))
        .selectExpr(
            "home", "size(votes) AS voters", "explode(flatten(votes)) AS shingle"
        )
        .groupBy("home", "voters", "shingle")
        .count()
        .where("2 * count > voters")
        .groupBy("home")
        .agg(collect_list("shingle").alias("consensus"))
    )
    overlap = array_size(array_intersect("shared", "consensus"))
    union_size = col("size") + array_size("consensus") - overlap
    in_clique = (overlap >= _ceil_fraction(union_size, (1 + ratio) / 2)).eqNullSafe(
        True
    )
    with_consensus = bucketed_sets.join(consensus, "home", "left")
    return with_consensus.withColumn("in_clique", in_clique).drop("consensus")


def _build_blocks(bucketed_sets: DataFrame, block_shingles: int) -> DataFrame:
    """Split each bucket's ``sets``, sorted by rarest shingle, into blocks of about ``block_shingles``.

    Candidate pairs are generated per ``unit``: either a whole clique or a single non-clique block.
    """
    cumulative_loads = prefix_scan(
        bucketed_sets,
        ["home", "in_clique"],
        [col("shared")[0], "node"],
        filled=running_sum("load"),
    )
    block_index = integer_divide(col("filled") - col("load"), lit(block_shingles))
    block_id = xxhash64("home", "in_clique", block_index)
    unit_id = when(col("in_clique"), col("home")).otherwise(block_id)
    return cumulative_loads.groupBy(
        block_id.alias("block"), unit_id.alias("unit"), "in_clique"
    ).agg(collect_list(struct("node", "size", "copies", "shared")).alias("sets"))


def _find_candidate_block_pairs(blocks: DataFrame, ratio: Fraction) -> DataFrame:
    """Find ``(block, other)`` pairs, including self-pairs, that may contain a non-clique link."""

    def build_postings(side: str, min_overlap_ratio: Fraction) -> DataFrame:
        def get_prefix(shingle_set: Column) -> Column:
            slack = F.size(shingle_set["shared"]) - _ceil_fraction(
                shingle_set["size"], min_overlap_ratio
            )
            return F.slice(
                shingle_set["shared"], 1, greatest(slack + 1, lit(0)).cast("int")
            )

        size_bounds = (
            array_min("sets.size").alias("low"),
            array_max("sets.size").alias("high"),
        )
        shingles = explode(array_distinct(flatten(transform("sets", get_prefix))))
        return (
            blocks.select("unit", *size_bounds, shingles.alias("shingle"))
            .groupBy("shingle", "unit")
            .agg(F.min("low"), F.max("high"))
            .toDF("shingle", side, f"{side}_low", f"{side}_high")
        )

    # The smaller set of a pair needs a higher overlap ratio, so its prefix is shorter.
    unit_pairs = (
        build_postings("larger", ratio)
        .join(build_postings("smaller", 2 * ratio / (1 + ratio)), "shingle")
        .where("larger <> smaller AND larger_high >= smaller_low")
        .where(col("smaller_high") >= _ceil_fraction(col("larger_low"), ratio))
        .select(
            least("larger", "smaller").alias("a"),
            greatest("larger", "smaller").alias("b"),
        )
        .distinct()
    )
    return (
        unit_pairs.join(blocks.select("unit", "block").toDF("a", "block"), "a")
        .join(blocks.select("unit", "block").toDF("b", "other"), "b")
        .select("block", "other")
        .union(
            blocks.where("NOT in_clique AND size(sets.node) > 1").select(
                "block", "block"
            )
        )
    )


def _build_clique_links(blocks: DataFrame) -> DataFrame:
    """Return each clique ``node`` with its ``root`` and count of ``links`` to other sets' rows."""
    clique_blocks = blocks.where("in_clique").select("unit", "sets.node", "sets.copies")
    row_count = aggregate("copies", lit(0).cast("bigint"), lambda acc, x: acc + x)
    aggregates = (
        F.min(array_min("node")).alias("root"),
        F.sum(row_count).alias("rows"),
    )
    return (
        clique_blocks.join(clique_blocks.groupBy("unit").agg(*aggregates), "unit")
        .selectExpr("root", "rows", "inline(arrays_zip(node, copies))")
        .selectExpr("node", "root", "rows - copies AS links")
    )


def _verified(
    blocks: DataFrame, pairs: DataFrame, ratio: Fraction, orders: int
) -> DataFrame:
    """Verify each block pair, returning a local ``root`` and ``links`` count per matched ``node``."""

    def stack_matches(
        block: Block, roots: np.ndarray, link_counts: np.ndarray
    ) -> np.ndarray:
        return np.stack([block.nodes, roots, link_counts])[:, link_counts > 0]

    def verify_batches(batches):
        for batch in batches:
            matches = [np.zeros((3, 0), np.int64)]
            for sets, other_sets in zip(*batch.columns):
                left = Block.of(sets.values)
                right = Block.of(other_sets.values)
                adjacency = find_similar_pairs(left, right, ratio, orders)
                left_roots, right_roots = min_reachable_nodes(
                    adjacency, left.nodes, right.nodes
                )
                matches.append(
                    stack_matches(left, left_roots, adjacency @ right.copies)
                )
                if left.nodes[0] != right.nodes[0]:
                    matches.append(
                        stack_matches(right, right_roots, left.copies @ adjacency)
                    )
            yield pa.record_batch(
                list(np.hstack(matches)), names=["node", "root", "links"]
            )

    block_sets = blocks.select("block", "sets")
    return (
        pairs.join(block_sets, "block")
        .join(block_sets.toDF("other", "other_sets"), "other")
        .select("sets", "other_sets")
        .mapInArrow(verify_batches, "node bigint, root bigint, links bigint")
    )


def _assign_clusters(links: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its cluster's first document.

    ``links`` is the number of rows in other sets that the node is linked to.
    """
    edges = links.where("root <> node").select("root", "node").toDF("a", "b").distinct()
    nodes = stage(
        component_roots(edges)
        .join(sets.select("node", "first"), "node")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node")
    )
    first_docs = stage(nodes.groupBy("root").agg(F.min("first").alias("class_first")))
    return nodes.join(first_docs, "root").select("node", "links", "class_first")
