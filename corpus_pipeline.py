"""Pipeline that converts raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the previous stage's output;
``sf_dir`` is the table directory. Each output is written to shared storage as Parquet and read
back, so losing an executor only recomputes the current stage. See each stage's operator for how it
handles nulls, duplicate rows and extra columns. Empty input always produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from punchcard.llm import jaccard_join, packing, pii, quality, queries, suffix_dedup
from punchcard.sources.storage import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules and a model trained on the labelled documents in ``sf_dir``."""
    return quality.filter_by_quality(
        docs, queries.train_quality_model_from_folder(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence."""
    return suffix_dedup.remove_repeated_spans(docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymise PII with the session's key, falling back to a public key for trial runs."""
    return pii.pseudonymise(docs, queries.get_pseudonym_key(spark, trial=True))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids and position in a packed sequence of up to 1,024 tokens."""
    return packing.pack_pieces(queries.build_document_pieces(docs)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", pseudonymise),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table. Trial runs need no pseudonym key."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def run_for_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like :func:`run`, but fail fast if the session has no pseudonym key."""
    queries.get_pseudonym_key(spark)
    return run(spark, sf_dir)
