"""Domain routing and term tagging for user questions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    collect_set,
    contains,
    count,
    explode_outer,
    greatest,
    ifnull,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from punchcard.chat.vocabulary import COMMON_TERMS, DOMAIN_KEYWORDS, VALUE_COLUMNS
from punchcard.functions.text import words
from punchcard.operators.relational import union_all
from punchcard.sources.literals import literal_table
from punchcard.sources.tables import Source, Tables, open_tables

# Maps kind -> target -> terms.
Vocabulary = Mapping[str, Mapping[str, Sequence[str]]]


def get_user_messages(tables: Tables) -> DataFrame:
    """Return user messages. The log contains duplicates, so callers must deduplicate."""
    return tables["agent_messages"].where(col("speaker") == "user")


def route_questions(
    spark: SparkSession,
    source: Source,
    *,
    keywords: Mapping[str, Sequence[str]] = DOMAIN_KEYWORDS,
    max_domains: int = 3,
) -> DataFrame:
    """Route each question to analyst domains, with a ``score`` and rank (``place``) for each.

    A domain scores one point per keyword that is a substring of the text. Up to ``max_domains``
    matching domains within one point of the top score are selected, highest first. A question that
    matches no keyword is routed to every domain.
    """

    def count_matches(domain_keywords: Sequence[str]) -> Column:
        unique_keywords = sorted({keyword.lower() for keyword in domain_keywords})
        return size(
            F.filter(lit(unique_keywords), lambda keyword: contains("text", keyword))
        )

    scores_df = (
        get_user_messages(open_tables(spark, source))
        .select("message_id", lower(ifnull("message_text", lit(""))).alias("text"))
        .select(
            "message_id", array(*map(count_matches, keywords.values())).alias("scores")
        )
        .distinct()
    )
    top_score = array_max("scores")
    ranked = sort_array(
        transform(
            "scores",
            lambda score, i: struct((-score).alias("minus"), i.alias("number")),
        )
    )
    candidates = F.filter(
        ranked, lambda domain: -domain["minus"] >= greatest(top_score - 1, lit(1))
    )
    selected = when(top_score == 0, ranked).otherwise(
        F.slice(candidates, 1, max_domains)
    )
    return scores_df.select(
        "message_id", posexplode(selected).alias("position", "chosen")
    ).select(
        "message_id",
        lit(list(keywords))[col("chosen.number")].alias("domain"),
        (-col("chosen.minus")).alias("score"),
        (col("position") + 1).alias("place"),
    )


def tag_question_terms(
    spark: SparkSession,
    source: Source,
    *,
    vocabulary: Vocabulary = COMMON_TERMS,
    value_columns: Mapping[str, str] = VALUE_COLUMNS,
) -> DataFrame:
    """Count mentions of tables, columns and stored values in each question.

    A term matches wherever its words appear consecutively, and an ambiguous term yields all its
    targets. Questions are split into word n-grams for each term length, then joined to the terms.
    """
    tables = open_tables(spark, source)
    terms_df = _build_term_lookup(tables, vocabulary, value_columns)
    term_lengths = terms_df.agg(collect_set(size("words"))).scalar()
    start = col("position") + 1
    length = col("length")
    return (
        get_user_messages(tables)
        .select("message_id", "message_text")
        .distinct()
        .select(
            "message_id",
            words("message_text").alias("words"),
            term_lengths.alias("lengths"),
        )
        .select("*", posexplode_outer("words").alias("position", "word"))
        .withColumn("length", explode_outer("lengths"))
        .where(start + length - 1 <= size("words"))
        .select(
            "message_id", array_join(F.slice("words", start, length), " ").alias("term")
        )
        .join(
            terms_df.select("kind", "target", array_join("words", " ").alias("term")),
            "term",
        )
        .groupBy("message_id", "kind", "target", "term")
        .agg(count("*").cast("int").alias("mentions"))
    )


def _build_term_lookup(
    tables: Tables, vocabulary: Vocabulary, value_columns: Mapping[str, str]
) -> DataFrame:
    """Return distinct ``kind``, ``target`` and ``words`` for vocabulary terms and stored values."""
    vocabulary_rows = [
        (kind, target, term)
        for kind, targets in vocabulary.items()
        for target, terms in targets.items()
        for term in terms
    ]
    value_dfs = (
        tables[table]
        .select(lit("value"), lit(column), column)
        .toDF("kind", "target", "text")
        for column, table in value_columns.items()
    )
    schema = "kind string, target string, text string"
    return (
        union_all([literal_table(tables.spark, vocabulary_rows, schema), *value_dfs])
        .select("kind", "target", words("text").alias("words"))
        .distinct()
        .where(size("words") > 0)
    )
