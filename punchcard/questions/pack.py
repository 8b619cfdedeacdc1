"""Run a single stored question, or all of them as a deployment acceptance test."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from punchcard.functions.codes import look_up
from punchcard.operators.relational import row_counts
from punchcard.programme import AS_OF
from punchcard.questions.catalog import QUESTIONS, Question
from punchcard.sources.storage import Target, resolve_output_folder, save_tables
from punchcard.sources.tables import Source
from punchcard.views.publish import publish_views

# Views that aggregate whole fact tables and that several questions read.
_SHARED_VIEWS = (
    "v_product_popularity",
    "v_member_engagement",
    "v_store_performance",
    "v_campaign_effectiveness",
)


def answer_question(
    spark: SparkSession,
    question: str | Question,
    *,
    as_of: date = AS_OF,
    **parameters: object,
) -> DataFrame:
    """Run a question, given by name or as a ``Question``, against the session's published views."""
    query = QUESTIONS[question] if isinstance(question, str) else question
    if unknown := parameters.keys() - query.defaults.keys():
        raise ValueError(
            f"unknown parameters {sorted(unknown)}; it has {sorted(query.defaults)}"
        )
    return spark.sql(query.sql, args={"as_of": as_of, **query.defaults, **parameters})


def business_question_pack(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = AS_OF,
    questions: Mapping[str, Question] = QUESTIONS,
) -> DataFrame:
    """Publish the views, save each question's result under its name, and return the row counts.

    Expensive views are materialised once for all questions. Any failing query aborts the run.
    """
    publish_views(spark, source, as_of=as_of, materialised=_SHARED_VIEWS)
    results = {
        name: answer_question(spark, question, as_of=as_of)
        for name, question in questions.items()
    }
    saved_tables = save_tables(
        resolve_output_folder(spark, target, "business_questions"), **results
    )
    titles = {name: question.title for name, question in questions.items()}
    headers = {name: ",".join(df.columns) for name, df in saved_tables.items()}
    return row_counts(saved_tables, "question").withColumns(
        {"title": look_up("question", titles), "columns": look_up("question", headers)}
    )
