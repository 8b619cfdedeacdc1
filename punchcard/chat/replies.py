"""Parsing and token usage reporting for assistant replies."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, nullif, split, when

from punchcard.functions.arithmetic import sum_columns
from punchcard.functions.text import WHITE_SPACE, strip, strip_trailing_whitespace
from punchcard.operators.relational import expand_grouping_levels
from punchcard.sources.tables import Source, open_tables

# Heading of a reply's methodology section.
METHOD_HEADING = "How I got these numbers"


def split_methodology(
    spark: SparkSession, source: Source, *, heading: str = METHOD_HEADING
) -> DataFrame:
    """Split each reply into ``body`` and ``methodology`` at the first methodology heading.

    The heading is matched case-insensitively as bold text or a level 2 or 3 Markdown heading. If
    it is absent, the entire reply is returned as ``body``.
    """
    escaped_heading = re.escape(heading)
    pattern = rf"(?i)\*\*{escaped_heading}\*\*|#{{2,3}}{WHITE_SPACE}*{escaped_heading}"
    before = get("parts", 0)
    after = get("parts", 1)
    return (
        open_tables(spark, source)["agent_messages"]
        .where(col("speaker") == "assistant")
        .select("message_id", "message_text")
        .distinct()
        .select("message_id", split("message_text", pattern, 2).alias("parts"))
        .select(
            "message_id",
            when(after.isNull(), before)
            .otherwise(strip_trailing_whitespace(before))
            .alias("body"),
            nullif(strip(after), lit("")).alias("methodology"),
        )
    )


def token_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate reply counts and reported LLM token usage per question and per session."""
    metric_columns = ["replies", "prompt_tokens", "completion_tokens", "total_tokens"]
    is_reply = (col("speaker") == "assistant").cast("int").alias("replies")
    messages_df = (
        open_tables(spark, source)["agent_messages"]
        .select("message_id", "session_id", "question_no", is_reply, "token_counts.*")
        .distinct()
    )
    return (
        expand_grouping_levels(
            messages_df, {"session": [], "question": ["question_no"]}
        )
        .groupBy("level", "session_id", "question_no")
        .agg(*sum_columns(*metric_columns))
    )
