"""Customer service activity reports by representative and member account."""

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    isnotnull,
    rank,
    struct,
    try_divide,
)

from punchcard.functions.arithmetic import only, percent, window_sum, share, total
from punchcard.functions.codes import is_activity
from punchcard.functions.dates import month_start, shift_months
from punchcard.functions.json_fields import parse_json_fields, strict_cast_variant
from punchcard.operators.ordered import previous, row_number, prefix_scan, top_per_group
from punchcard.operators.relational import expand_grouping_levels, null_safe_left_join
from punchcard.programme import AS_OF
from punchcard.sources.schemas import STRING
from punchcard.sources.tables import Source, open_tables
from punchcard.views.activity import audit_trail

# Maps each activity type to its leaderboard column.
ACTIVITY_COLUMNS = {
    "enrollment": "enrollments",
    "status_change": "status_changes",
    "coupon_adjust": "coupon_adjusts",
    "tier_override": "tier_overrides",
}


def csr_leaderboard(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Rank representatives by volume, with counts by type, daily rate and last month's count."""
    day = col("activity_date")
    type_sort_key = only(
        struct(-col("of_type"), "activity_type"), isnotnull("activity_type")
    )
    daily_rate = try_divide(total("count", day.isNotNull()), count_distinct(day))
    return (
        audit_trail(spark, source)
        .groupBy("csr_id", "csr_name", "csr_department", "activity_type", day)
        .count()
        .withColumn("of_type", window_sum("count", "csr_id", "activity_type"))
        .groupBy("csr_id", "csr_name", col("csr_department").alias("department"))
        .agg(
            F.sum("count").alias("activity_count"),
            total("count", day >= shift_months(as_of, -1)).alias("recent_count"),
            *(
                total("count", is_activity(t)).alias(name)
                for t, name in ACTIVITY_COLUMNS.items()
            ),
            F.min(type_sort_key)["activity_type"].alias("top_type"),
            daily_rate.alias("per_active_day"),
            F.max(day).alias("last_activity_date"),
        )
        .withColumn("volume_rank", rank().over(Window.orderBy(desc("activity_count"))))
        .withColumn("team_mean", avg("activity_count").over(Window.partitionBy()))
    )


def service_activity_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count activities and distinct representatives by type, department and month, with subtotals.

    At the ``department_type`` and ``month_type`` levels, ``share_pct`` is relative to the parent
    department or month. At all other levels it is relative to the grand total.
    """
    levels = {
        "all": [],
        "type": ["activity_type"],
        "department": ["department"],
        "department_type": ["department", "activity_type"],
        "month": ["month"],
        "month_type": ["month", "activity_type"],
    }
    counts = (
        audit_trail(spark, source)
        .withColumns(
            {"department": col("csr_department"), "month": month_start("activity_date")}
        )
        .groupBy("csr_id", "department", "month", "activity_type")
        .count()
    )
    is_nested = col("level").isin("department_type", "month_type")
    parent_keys = [only(name, is_nested) for name in ("department", "month")]
    return (
        expand_grouping_levels(counts, levels)
        .groupBy("level", "department", "month", "activity_type")
        .agg(
            F.sum("count").alias("activity_count"),
            count_distinct("csr_id").alias("representatives"),
        )
        .withColumn("share_pct", share("activity_count", "level", *parent_keys))
    )


def most_serviced_members(
    spark: SparkSession, source: Source, *, n: int = 10
) -> DataFrame:
    """Return the top ``n`` members by activity count for each activity type."""
    counts = (
        audit_trail(spark, source)
        .groupBy("activity_type", "member_id", "member_name")
        .agg(count("*").alias("activity_count"))
    )
    return top_per_group(
        counts, ["activity_type"], [-col("activity_count"), "member_id"], n
    )


def activity_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Count activities by type, action, reason and from/to values.

    Rows whose ``details`` are not a JSON object are counted with ``readable`` set to false.
    """
    # Candidate JSON fields for each output column; the first string value is used.
    fields_by_column = {
        "action": ["action"],
        "reason": ["reason"],
        "from_value": ["from_status", "from_tier"],
        "to_value": ["to_status", "to_tier"],
    }
    detail_columns = (
        coalesce(
            *(strict_cast_variant(col("fields")[name], STRING) for name in names)
        ).alias(column)
        for column, names in fields_by_column.items()
    )
    counts = (
        open_tables(spark, source)["csr_activities"]
        .withColumn(
            "fields", parse_json_fields("details", chain(*fields_by_column.values()))
        )
        .groupBy(
            "activity_type", isnotnull("fields").alias("readable"), *detail_columns
        )
        .agg(count("*").alias("activity_count"))
    )
    # Reasons are free text, so one activity type may have too many rows for a window partition.
    type_totals = counts.groupBy("activity_type").agg(
        F.sum("activity_count").alias("of_type")
    )
    return (
        null_safe_left_join(counts, type_totals, ["activity_type"])
        .withColumn("share_pct", percent("activity_count", "of_type"))
        .drop("of_type")
    )


def member_audit_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's full service history, numbered in date order with null dates last."""
    tables = open_tables(spark, source)
    # Join the large details column after sorting so that it is shuffled only once.
    steps = prefix_scan(
        audit_trail(spark, tables).select(
            "activity_id", "member_id", "activity_date", "csr_name"
        ),
        ["member_id"],
        ["activity_date", "activity_id"],
        step_no=row_number(),
        previous_date=previous("activity_date"),
    )
    activity_details = tables["csr_activities"].select(
        "activity_id", "activity_type", "details"
    )
    return steps.join(activity_details, "activity_id").select(
        "activity_id",
        "member_id",
        "step_no",
        "activity_date",
        "activity_type",
        "csr_name",
        "details",
        datediff("activity_date", "previous_date").alias("days_since_previous"),
    )
