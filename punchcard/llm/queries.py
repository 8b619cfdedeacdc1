"""Queries that run each corpus operator on a folder of Parquet tables with production settings."""

import os
import time
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
)

from punchcard.llm import (
    bpe,
    html_template,
    jaccard_join,
    mixing,
    packing,
    pii,
    quality,
    search,
    suffix_dedup,
    warc,
    whitening,
)
from punchcard.llm.quality_model import QualityModel
from punchcard.llm.vocabulary import (
    read_rank_file,
    read_tokenizer_json,
    get_tokenizer_path,
)
from punchcard.sources.storage import Target, child, resolve_output_folder, save, stage

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

# Spark redacts a config value from its logs if the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.punchcard.pseudonym.secret"
_INSECURE_TRIAL_KEY = "a key that anyone can read"

Folder = str | os.PathLike


def read_table(spark: SparkSession, source: Folder, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the ``source`` folder."""
    return spark.read.parquet(child(os.fspath(source), f"{name}.parquet"))


def token_digests(
    spark: SparkSession, source: Folder, rank_path: Folder | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = read_rank_file(rank_path or get_tokenizer_path(RANK_FILE))
    docs = read_table(spark, source, "documents")
    return bpe.encode_documents(docs, vocabulary, decoded=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, source: Folder, target: Target = None
) -> DataFrame:
    """Write all pages to WARC files in a new folder under ``target`` and read the records back.

    Unreadable byte ranges are recorded in a ``quarantine`` table next to the archives.
    """
    folder = child(
        resolve_output_folder(spark, target, "archived_pages"),
        f"crawl-{time.time_ns()}",
    )
    warc.write_archives(read_table(spark, source, "pages"), child(folder, "archives"))
    records = stage(
        warc.read_archives(spark, child(folder, "archives"))
        .withColumn("payload_bytes", length("payload").cast("bigint"))
        .drop("payload", "headers")
    )
    save(warc.get_quarantined_gaps(records), child(folder, "quarantine"))
    resolved = warc.resolve_revisits(
        records.where("damage IS NULL"), "page_id", "payload_bytes"
    )
    return resolved.selectExpr(
        "page_id",
        "if(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def repeated_passages(spark: SparkSession, source: Folder) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    n_removed_words = expr(
        "aggregate(removed_spans, 0L, (words, span) -> words + span.end - span.start)"
    )
    return suffix_dedup.remove_repeated_spans(docs, "removed_spans").withColumn(
        "n_removed_words", n_removed_words
    )


def pseudonymised_documents(spark: SparkSession, source: Folder) -> DataFrame:
    """Pseudonymise the PII in each document and report the positions of the replacements."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    pseudonymised = pii.pseudonymise(
        docs, get_pseudonym_key(spark, trial=True), "findings"
    )
    return pseudonymised.withColumn("n_findings", size("findings").cast("bigint"))


def packed_pieces(
    spark: SparkSession, source: Folder, tokenizer_path: Folder | None = None
) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return their positions and checksums."""
    pieces = build_document_pieces(
        read_table(spark, source, "documents"), tokenizer_path
    )
    return packing.pack_pieces(pieces.drop("ids"))


def quality_verdicts(spark: SparkSession, source: Folder) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and trained model."""
    assessment = quality.assess_quality(
        train_quality_model_from_folder(spark, source)
    ).alias("verdict")
    docs = read_table(spark, source, "documents")
    return docs.select("doc_id", assessment).select("doc_id", "verdict.*")


def similar_documents(spark: SparkSession, source: Folder) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Uses a Jaccard similarity threshold of 0.85 on four-word shingles.
    """
    docs = read_table(spark, source, "documents")
    clusters = jaccard_join.cluster_near_duplicates(
        docs, shingle_words=4, threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def page_articles(spark: SparkSession, source: Folder) -> DataFrame:
    """Extract the main text of each page."""
    articles = html_template.extract_articles(read_table(spark, source, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "has_template")


def whitened_embeddings(spark: SparkSession, source: Folder) -> DataFrame:
    """Whiten valid embeddings on the top eight principal components and report fit diagnostics."""
    vector = col("vector")
    quantised = whitening.quantise_embedding(
        col("embedding"), scale=1024, offset=100_000
    ).alias("vector")
    vectors = read_table(spark, source, "embeddings").select("vec_id", quantised)
    model = whitening.fit_whitening(vectors, "vector", n_components=8)
    derived_columns = {
        "deviation": model.deviation(vector),
        "all": model.whitened(vector),
    }
    projected = stage(vectors.withColumns(derived_columns).drop("vector"))
    error = whitening.identity_error(projected, "all", len(model.variances))
    return projected.select("*", posexplode("all").alias("place", "whitened")).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained).cast("array<double>"), "place").alias("explained"),
        lit(error).alias("identity_error"),
    )


def benchmark_matches(spark: SparkSession, source: Folder) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    docs, items = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return search.rank_documents(docs, items, top=20, k1_tenths=12, b_percent=25)


def mixed_documents(spark: SparkSession, source: Folder) -> DataFrame:
    """Count the words sampled per document in a mix of 150% of the corpus, capped at two epochs."""
    docs = read_table(spark, source, "documents")
    return mixing.count_sampled_words(
        mixing.schedule_mix(docs, (5, 2, 1), budget_share=1.5, max_epochs=2)
    )


def train_quality_model_from_folder(
    spark: SparkSession, source: Folder
) -> QualityModel:
    """Train a quality model on the ``documents`` and ``labels`` tables in ``source``."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    return quality.train_quality_model(docs, labels)


def build_document_pieces(
    docs: DataFrame, tokenizer_path: Folder | None = None
) -> DataFrame:
    """Tokenise and split documents for packing, adding a CRC-32 of each piece's token ids."""
    vocabulary = read_tokenizer_json(
        tokenizer_path or get_tokenizer_path(PACKING_TOKENIZER)
    )
    pieces = packing.split_documents(docs, vocabulary, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def get_pseudonym_key(spark: SparkSession, trial: bool = False) -> bytes:
    """The session's key for pseudonyms. Only a ``trial`` may do without, and gets a public one."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key and not trial:
        raise LookupError(f"set {PSEUDONYM_KEY_CONF} to the key for pseudonyms")
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set: anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return (key or _INSECURE_TRIAL_KEY).encode()
