"""Transactions that contradict themselves, their lines or the points ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from punchcard.functions.codes import is_activity
from punchcard.functions.money import sum_cents, to_cents
from punchcard.sources.schemas import DOUBLE, SCHEMAS
from punchcard.sources.storage import Target, save_result
from punchcard.sources.tables import Source, open_tables


def transaction_consistency_audit(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write and return ``transaction_findings``, with one row per transaction and ``issue``.

    Flags missing line items, a line count or line sum that differs from the header, a total that
    is not subtotal plus tax, duplicates of a transaction with a lower id, multiple earn entries,
    and earn entries credited to another member. Null header values do not count as mismatches.
    """
    tables = open_tables(spark, source)
    headers = tables["member_transactions"]
    line_totals = (
        tables["transaction_items"]
        .groupBy("transaction_id")
        .agg(count("*").alias("lines"), sum_cents("line_total").alias("line_cents"))
    )
    member_id = col("member_id")
    issue_conditions = {
        "no_lines": isnull("lines"),
        "line_count": col("lines") != col("item_count"),
        "line_sum": col("line_cents") != to_cents("subtotal"),
        "header_sum": to_cents("subtotal") + to_cents("tax") != to_cents("total"),
        "possible_duplicate": isnull("is_original"),
        "double_earn": col("earn_entries") > 1,
        "foreign_earn": (col("lowest_earner") != member_id)
        | (col("highest_earner") != member_id),
    }
    detected_issues = array(
        *(when(condition, issue) for issue, condition in issue_conditions.items())
    )
    findings = (
        headers.join(line_totals, "transaction_id", "left")
        .join(_first_ids_by_content(headers), "transaction_id", "left")
        .join(
            _aggregate_earn_entries(tables["member_points"]), "transaction_id", "left"
        )
        .select("transaction_id", explode(detected_issues).alias("issue"))
        .where(isnotnull("issue"))
    )
    return save_result(findings, target, "transaction_findings")


def _first_ids_by_content(headers: DataFrame) -> DataFrame:
    """Deduplicate headers by content and return the lowest transaction id in each group.

    Using that id as the join key avoids skew, regardless of the number of duplicates.
    """
    dedup_keys = [
        to_cents(field.name) if field.dataType == DOUBLE else field.name
        for field in SCHEMAS["member_transactions"]
        if field.name not in ("transaction_id", "created_at")
    ]
    first_ids = headers.groupBy(*dedup_keys).agg(
        F.min("transaction_id").alias("transaction_id")
    )
    return first_ids.select("transaction_id", lit(True).alias("is_original"))


def _aggregate_earn_entries(points: DataFrame) -> DataFrame:
    parsed_id = col("reference_id").try_cast("bigint")
    # The cast also accepts padding, a plus sign and leading zeros, which are not valid in an id.
    is_exact_match = parsed_id.cast("string") == col("reference_id")
    return (
        points.where(is_activity("earn") & is_exact_match)
        .groupBy(parsed_id.alias("transaction_id"))
        .agg(
            count("*").alias("earn_entries"),
            F.min("member_id").alias("lowest_earner"),
            F.max("member_id").alias("highest_earner"),
        )
    )
