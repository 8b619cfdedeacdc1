"""Batch BM25 ranking of a corpus against many queries (items), using integer arithmetic.

Queries are processed in size-bounded blocks. For each block, one pass over the corpus materialises
per-document term frequencies, which are aggregated into corpus statistics. Each task then scores
its partition using the block's :class:`SharingPlan` and emits only the top-k hits per query.
Postings are never shuffled, so very common terms do not cause skew.
"""

import math
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, octet_length, sha2, size

from punchcard.functions.arithmetic import integer_divide
from punchcard.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    list_lengths,
    to_list_array,
    get_bytes_and_offsets,
    counts_to_row_indices,
    rebatch_by_text_size,
)
from punchcard.llm.documents import (
    text_or_empty,
    select_texts,
    configure_arrow_batch_size,
)
from punchcard.llm.search_plan import SharingPlan, plan_sharing
from punchcard.operators.ordered import running_sum, prefix_scan, top_per_group
from punchcard.operators.relational import union_all
from punchcard.sources.literals import literal_table
from punchcard.sources.storage import stage

ITEM_BLOCK_BYTES = 1 << 20

_HITS_SCHEMA = "item bigint, doc_id bigint, score bigint"
_CELLS_PER_BATCH = 1 << 21
# Lookup table mapping each byte to its lowercase form, or to 0 if it is a term separator.
_TERM_BYTES = np.frombuffer(
    re.sub(rb"[^0-9a-z\x80-\xff]", b"\0", bytes(range(256)).lower()), "u1"
)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    top: int,
    *,
    k1_tenths: int = 12,
    b_percent: int = 75,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's ``top`` documents.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Let ``N``
    be the number of documents with at least one term, ``L`` their total length in terms, ``df`` a
    term's document frequency, and ``tf`` its frequency in a document of ``n`` terms. Each
    occurrence of the term in a query increases that document's score by::

        floor(1000 * ln((2N + 2) / (2df + 1))) * (10^9 * tf // (1000 * tf + k1_tenths * m))
        where m = 100 - b_percent + b_percent * n * N // L

    Only positive scores are ranked, with ties broken by ascending ``doc_id``, nulls last. Null and
    empty texts match nothing, and the result is empty if either input is. ``docs`` is not
    deduplicated. Queries are deduplicated, but different texts with the same ``item_id``,
    including null, are ranked separately. Other columns are ignored.

    The driver collects ``block_bytes`` of queries at a time; a longer query is collected in full.
    """
    configure_arrow_batch_size(docs.sparkSession)
    distinct_queries = stage(
        queries.select("item_id", text_or_empty().alias("text")).distinct()
    )
    # Use each query's cumulative end offset in bytes as its surrogate key.
    end_offset = running_sum(octet_length("text").cast("bigint") + 1)
    keyed_queries = stage(
        prefix_scan(
            distinct_queries, [], [sha2("text", 256), "item_id"], item=end_offset
        )
    )
    block_col = integer_divide(col("item"), lit(block_bytes))

    block_hits = [literal_table(docs.sparkSession, [], _HITS_SCHEMA)]
    for (block_id,) in sorted(keyed_queries.select(block_col).distinct().collect()):
        query_block = (
            keyed_queries.where(block_col == block_id)
            .select("item", "text")
            .toArrow()
            .sort_by("item")
        )
        vocabulary, plan = _build_search_plan(query_block["text"].combine_chunks())
        index = stage(_count_terms(select_texts(docs), vocabulary))
        idf, length_norm = _compute_bm25_statistics(
            index, len(vocabulary), k1_tenths, b_percent
        )
        candidates = index.where(size("terms") > 0).withColumn("norm", length_norm)
        block_hits.append(
            stage(
                _top_k_per_partition(
                    candidates, query_block["item"].to_numpy(), plan, idf, top
                )
            )
        )
    ranked = top_per_group(
        union_all(block_hits), ["item"], [-col("score"), "doc_id"], top
    )
    return ranked.join(keyed_queries, "item").select(
        "item_id", col("place").alias("rank"), "doc_id", "score"
    )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise non-null texts, returning a flat array of terms and the term count per text."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), " ", "")
    )
    normalised = _TERM_BYTES[data]
    in_term = normalised != 0
    boundaries = np.flatnonzero(np.diff(in_term, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    terms = to_binary_array(normalised[in_term], counts_to_offsets(ends - starts))
    return terms, np.diff(np.searchsorted(starts, offsets))


def _build_search_plan(texts: pa.Array) -> tuple[pa.Array, SharingPlan]:
    terms, counts = split_terms(texts)
    encoded = terms.dictionary_encode()
    term_ids = encoded.indices.to_pylist()
    queries = [
        term_ids[start:end] for start, end in pairwise(counts_to_offsets(counts))
    ]
    return encoded.dictionary, plan_sharing(queries, len(encoded.dictionary))


def _count_terms(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Compute each document's length in terms and its frequencies for terms in ``vocabulary``."""
    stride = max(len(vocabulary), 1)

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            terms, lengths = split_terms(batch["text"])
            term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
            doc_term_keys = (counts_to_row_indices(lengths) * stride + term_ids)[
                term_ids >= 0
            ]
            doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
            terms_per_doc = np.bincount(doc_term_keys // stride, minlength=len(batch))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_terms": lengths,
                    "terms": to_list_array(
                        (doc_term_keys % stride).astype(np.int32), terms_per_doc
                    ),
                    "counts": to_list_array(counts.astype(np.int32), terms_per_doc),
                }
            )

    return texts.mapInArrow(
        index_partition,
        "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>",
    )


def _compute_bm25_statistics(
    index: DataFrame, n_terms: int, k1_tenths: int, b_percent: int
):
    """Return each term's IDF weight and a column expression for document length normalisation."""
    n_docs, total_length = index.agg(
        count_if(col("n_terms") > 0), F.sum("n_terms")
    ).first()
    idf = np.zeros(n_terms, np.int64)
    for term_id, doc_freq in (
        index.select(explode("terms")).groupBy("col").count().collect()
    ):
        idf[term_id] = math.floor(
            1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1))
        )
    scaled_length = col("n_terms").cast("decimal(19,0)") * (b_percent * n_docs)
    return idf, k1_tenths * (
        100 - b_percent + integer_divide(scaled_length, lit(total_length or 1))
    )


def _top_k_per_partition(
    index: DataFrame,
    query_keys: np.ndarray,
    plan: SharingPlan,
    idf: np.ndarray,
    top: int,
) -> DataFrame:
    """Return the ``top`` documents for each query within each partition."""
    chunk_size = max(_CELLS_PER_BATCH // plan.cells_per_document(), 1)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _TopKHits(plan.n_items, top)
        for chunk in (
            b.slice(start, chunk_size)
            for b in batches
            for start in range(0, len(b), chunk_size)
        ):
            doc_indices = counts_to_row_indices(list_lengths(chunk["terms"]))
            term_ids = chunk["terms"].flatten().to_numpy()
            tf = chunk["counts"].flatten().to_numpy().astype(np.int64)
            saturated_tf = (
                10**9 * tf // (1000 * tf + chunk["norm"].to_numpy()[doc_indices])
            )
            scores = plan.scores(
                len(chunk), doc_indices, term_ids, idf[term_ids] * saturated_tf
            )
            top_k.offer(scores, chunk["doc_id"])
        hit_query_keys = pa.array(query_keys[top_k.hits["item"].to_numpy()])
        yield from top_k.hits.set_column(0, "item", hit_query_keys).to_batches()

    return index.select("doc_id", "terms", "counts", "norm").mapInArrow(
        search_partition, _HITS_SCHEMA
    )


class _TopKHits:
    """Track each query's running top-k ``hits`` and the minimum score needed to qualify."""

    def __init__(self, n_queries: int, top: int):
        self.top = top
        self.needed = np.ones(n_queries, np.int64)
        self.hits = pa.schema(
            dict.fromkeys(("item", "doc_id", "score"), pa.int64())
        ).empty_table()

    def offer(self, scores: np.ndarray, doc_ids: pa.Array) -> None:
        query_indices, doc_indices = np.nonzero(scores >= self.needed[:, None])
        candidates = pa.table(
            [
                query_indices,
                doc_ids.take(doc_indices),
                scores[query_indices, doc_indices],
            ],
            self.hits.schema,
        )
        sort_keys = [
            ("item", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        hits = (
            pa.concat_tables([self.hits, candidates])
            .combine_chunks()
            .sort_by(sort_keys)
        )
        query_indices = hits["item"].to_numpy()
        ranks = (
            1
            + np.arange(len(query_indices))
            - np.searchsorted(query_indices, query_indices)
        )
        self.needed[query_indices[ranks == self.top]] = hits["score"].to_numpy()[
            ranks == self.top
        ]
        self.hits = hits.filter(ranks <= self.top)
