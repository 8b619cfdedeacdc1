"""Helpers for the document schema that all operators expect: ``doc_id`` and ``text``.

Both columns may contain nulls and duplicates. Operators that compare documents work on narrow rows
keyed by document id and text hash, and join only their results back to the full texts.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from punchcard.operators.joins import broadcast_if_small

DOC_KEY = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id bigint, text_hash bigint"

_KEY_BYTES = 48
_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MiB, unless the session already sets a limit.

    A task holds several off-heap copies of a batch, and Spark's default is far larger.
    """
    if spark.conf.get(_ARROW_BATCH_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF, "8m")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key columns and a non-null ``text``."""
    return select_texts(docs).withColumn("text_hash", xxhash64("text"))


def corpus_sort_key() -> Column:
    """Return a sort key that orders by ``doc_id``, nulls last, and breaks ties by text hash."""
    return struct(col("doc_id").isNull().alias("unnamed"), *DOC_KEY)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_document_metadata(
    docs: DataFrame,
    metadata: DataFrame,
    output_col: str,
    how: str = "left",
    fact_bytes: Column | int = 0,
) -> DataFrame:
    """Join each document to its ``metadata`` row, added as the struct column ``output_col``.

    ``metadata`` must be a materialized table with one row per document key. If it is small enough,
    at ``fact_bytes`` per row plus the key, it is broadcast to avoid shuffling the texts.
    """
    metadata_structs = broadcast_if_small(metadata, fact_bytes + _KEY_BYTES).select(
        struct("*").alias(output_col)
    )
    id_matches = col("doc_id").cast("bigint").eqNullSafe(col(output_col)["doc_id"])
    hash_matches = xxhash64(text_or_empty()) == col(output_col)["text_hash"]
    return docs.join(metadata_structs, id_matches & hash_matches, how)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if it is present."""
    updated_docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_docs
    return updated_docs.withColumn("n_chars", length("text").cast("bigint"))


def evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` reuses it."""
    return transform(array(value), lambda x: func(x))[0]
