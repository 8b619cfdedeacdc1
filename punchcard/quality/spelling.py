"""Suggest corrections for misspelled SKUs, member names and code values using edit distance."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from punchcard.functions.arithmetic import or_zero
from punchcard.functions.text import normalize_text
from punchcard.operators.edit_distance import edit_distance_join
from punchcard.operators.relational import union_all
from punchcard.quality.normalize import SYNONYMS, CodeSynonyms
from punchcard.reports.members import lookup_name
from punchcard.sources.literals import literal_table
from punchcard.sources.storage import run_concurrently, stage
from punchcard.sources.tables import Source, open_tables

_ROW_COUNT_COLUMN = "row_count"


def suggest_spellings(
    spark: SparkSession, source: Source, *, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest catalogue SKU per unknown SKU and closest other name per member name.

    Values are lowercased and trimmed before comparison, so an unknown SKU can match at distance 0.
    ``candidate_count`` is the number of candidates within ``max_distance`` edits. Ties are broken
    by highest line item or member count, then by lexicographic order.
    """
    tables = open_tables(spark, source)
    value = col("value")

    def suggest_names() -> DataFrame:
        member_names = (
            tables["loyalty_members"].select(lookup_name().alias("value")).dropna()
        )
        name_counts = stage(
            _count_values(member_names, "name").withColumn("text", value)
        )
        return nearest_spellings(name_counts, name_counts, max_distance)

    def suggest_skus() -> DataFrame:
        sku_counts = stage(
            _count_values(tables["transaction_items"].selectExpr("sku AS value"), "sku")
        )
        catalogue = tables["sku_reference"].selectExpr("'sku' AS kind", "sku AS value")
        unmatched_skus = sku_counts.dropna().join(
            catalogue, catalogue.columns, "left_anti"
        )
        reference_skus = catalogue.join(sku_counts, catalogue.columns, "left")
        normalized_inputs = (
            df.withColumn("text", normalize_text(value))
            for df in (unmatched_skus, reference_skus)
        )
        return nearest_spellings(*normalized_inputs, max_distance)

    return union_all(
        run_concurrently(
            spark, lambda suggest: suggest(), (suggest_names, suggest_skus)
        )
    )


def suggest_code_spellings(
    spark: SparkSession,
    source: Source,
    *,
    max_distance: int = 2,
    synonyms: Mapping[str, CodeSynonyms] = SYNONYMS,
) -> DataFrame:
    """Suggest a code for each non-canonical value by fuzzy matching against codes and synonyms.

    ``normalize_values`` already maps matches at distance 0; other matches are misspellings to add
    to its ``synonyms``. ``kind`` is the ``table.column`` name. Ties go to the most frequent code.
    """
    tables = open_tables(spark, source)
    name_parts = {
        qualified_name: qualified_name.partition(".") for qualified_name in synonyms
    }
    counts_per_column = (
        _count_values(
            tables[table].select(col(column).alias("value")).dropna(), qualified_name
        )
        for qualified_name, (table, _, column) in name_parts.items()
    )
    value_counts = stage(union_all(counts_per_column))
    reference_rows = [
        (qualified_name, code, spelling)
        for qualified_name, code_synonyms in synonyms.items()
        for code, variants in code_synonyms.items()
        for spelling in (code, *variants)
    ]
    reference_values = literal_table(
        spark, reference_rows, "kind string, value string, text string"
    )
    reference_values = reference_values.withColumn("text", normalize_text("text")).join(
        value_counts, ["kind", "value"], "left"
    )
    unmatched_values = value_counts.join(
        reference_values, ["kind", "value"], "left_anti"
    ).withColumn("text", normalize_text("value"))
    return nearest_spellings(unmatched_values, reference_values, max_distance)


def nearest_spellings(
    query_values: DataFrame, reference_values: DataFrame, max_distance: int
) -> DataFrame:
    """Match each query value to the closest reference value of the same kind, excluding itself.

    The suggestion is null if no candidate is within ``max_distance`` edits. Both inputs need the
    columns ``kind``, ``value``, ``row_count`` and ``text``; edit distance is computed on ``text``.
    A reference value may have multiple ``text`` variants.
    """
    candidates = reference_values.select(
        "kind",
        col("value").alias("suggestion"),
        col("text").alias("other"),
        or_zero(_ROW_COUNT_COLUMN).alias("weight"),
    )
    best_candidate = F.min(struct("distance", -col("weight"), "suggestion"))
    nearest_matches = (
        query_values.join(
            edit_distance_join(query_values, reference_values, max_distance), "text"
        )
        .join(candidates, ["kind", "other"])
        .where("suggestion <> value")
        .groupBy("kind", "value")
        .agg(
            count_distinct("suggestion").alias("candidate_count"),
            best_candidate.alias("best"),
        )
    )
    return (
        query_values.join(nearest_matches, ["kind", "value"], "left")
        .fillna(0, ["candidate_count"])
        .select(
            "kind",
            "value",
            _ROW_COUNT_COLUMN,
            "candidate_count",
            "best.suggestion",
            "best.distance",
        )
    )


def _count_values(values: DataFrame, kind: str) -> DataFrame:
    return values.groupBy(lit(kind).alias("kind"), "value").agg(
        count("*").alias(_ROW_COUNT_COLUMN)
    )
