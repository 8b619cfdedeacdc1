"""Points activity, liability and adjustment reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, try_divide

from punchcard.functions.arithmetic import share, sum_columns, total
from punchcard.functions.codes import is_active_member, is_activity
from punchcard.functions.dates import period_start, shift_months
from punchcard.operators.relational import (
    expand_grouping_levels,
    rollup_levels,
    with_placeholder_row,
)
from punchcard.programme import AS_OF, POINT_VALUE
from punchcard.sources.tables import Source, open_tables
from punchcard.summaries import with_points_metrics, with_purchase_metrics


def points_flow(
    spark: SparkSession, source: Source, *, grain: str = "month"
) -> DataFrame:
    """Aggregate ledger entries, members and points by period, tier and activity type.

    The period column is named after ``grain``. ``tier_share_pct`` is the tier's share of entries
    within each period and activity type.
    """
    tables = open_tables(spark, source)
    entry_count = F.sum("entries")
    return (
        tables["member_points"]
        .where(isnotnull("activity_date"))
        .groupBy(
            "member_id",
            period_start("activity_date", grain).alias(grain),
            "activity_type",
        )
        .agg(*_entry_aggregates())
        .join(tables["loyalty_members"], "member_id")
        .groupBy(grain, "tier", "activity_type")
        .agg(
            entry_count.alias("entry_count"),
            count("*").alias("members"),
            *sum_columns("points", "absolute_points"),
            _mean_points(),
            share(entry_count, grain, "activity_type").alias("tier_share_pct"),
        )
    )


def points_liability_by_tier(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    dormant_months: int = 6,
    point_value: float = POINT_VALUE,
) -> DataFrame:
    """Return the liability for active members' positive points balances, by tier and overall.

    Dormant metrics cover members with no transactions in the last ``dormant_months`` months.
    """
    tables = open_tables(spark, source)
    is_recent = col("transaction_date") > shift_months(as_of, -dormant_months)
    active_members = tables["loyalty_members"].where(is_active_member())
    holders = with_points_metrics(active_members, tables["member_points"]).where(
        col("points_balance") > 0
    )
    holders = with_purchase_metrics(
        holders, tables["member_transactions"].where(is_recent)
    )

    is_dormant = col("transaction_count") == 0
    total_points = total("points_balance")
    dormant_points = total("points_balance", is_dormant)
    return (
        with_placeholder_row(
            expand_grouping_levels(holders, rollup_levels(tier="tier")), level="all"
        )
        .groupBy("level", "tier")
        .agg(
            count("member_id").alias("holders"),
            total_points.alias("points"),
            try_divide(total_points, count("member_id")).alias("avg_points"),
            (total_points * point_value).alias("liability"),
            count_if(is_dormant).alias("dormant_holders"),
            dormant_points.alias("dormant_points"),
            (dormant_points * point_value).alias("dormant_liability"),
        )
    )


def points_adjustments_by_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, share, net sum and mean of manual adjustments, by tier and overall."""
    tables = open_tables(spark, source)
    adjustments = (
        tables["member_points"]
        .where(is_activity("adjust"))
        .groupBy("member_id")
        .agg(*_entry_aggregates())
        .join(tables["loyalty_members"].select("member_id", "tier"), "member_id")
    )
    entry_count = total("entries")
    return (
        with_placeholder_row(
            expand_grouping_levels(adjustments, rollup_levels(tier="tier")), level="all"
        )
        .groupBy("level", "tier")
        .agg(
            entry_count.alias("adjustments"),
            share(entry_count, "level").alias("share_pct"),
            total("points").alias("net_points"),
            _mean_points(),
        )
    )


def _entry_aggregates() -> list[Column]:
    """Return expressions that pre-aggregate ledger entries before the join to members."""
    return [
        count("*").alias("entries"),
        count("points_amount").alias("amounts"),
        total("points_amount").alias("points"),
        total(F.abs(col("points_amount").cast("bigint"))).alias("absolute_points"),
    ]


def _mean_points() -> Column:
    return try_divide(F.sum("points"), F.sum("amounts")).alias("avg_points")
