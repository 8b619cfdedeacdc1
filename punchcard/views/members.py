"""Views with one row per member."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, equal_null, lit, max_by, struct, when

from punchcard.functions import ColumnOrName
from punchcard.functions.arithmetic import or_zero, percent, total
from punchcard.functions.dates import days_since
from punchcard.functions.money import from_cents
from punchcard.functions.text import full_name
from punchcard.programme import AS_OF, NEVER_PURCHASED_DAYS
from punchcard.sources.tables import Source, open_tables
from punchcard.summaries import (
    with_coupon_counts,
    with_points_metrics,
    with_purchase_metrics,
)


def member_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's profile with their points and purchase totals.

    Points are classified as earned or redeemed by sign, so expired points count as redeemed. The
    transaction count and dates include returns; spend does not.
    """
    tables = open_tables(spark, source)
    members = with_purchase_metrics(
        tables["loyalty_members"], tables["member_transactions"]
    )
    return with_points_metrics(members, tables["member_points"]).select(
        *summary_columns()
    )


def summary_columns() -> list[ColumnOrName]:
    """Return the summary view's columns, selected from members with purchase and points metrics."""
    return [
        "member_id",
        "first_name",
        "last_name",
        full_name().alias("full_name"),
        "email",
        "phone",
        "enrollment_date",
        "enrollment_source",
        "member_status",
        "tier",
        "opt_in_email",
        "opt_in_sms",
        "diy_account_id",
        col("points_balance").alias("current_points_balance"),
        col("points_gained").alias("lifetime_points_earned"),
        col("points_spent").alias("lifetime_points_redeemed"),
        col("transaction_count").alias("total_transactions"),
        from_cents("spend_cents").alias("total_spend"),
        col("first_visit").alias("first_purchase_date"),
        col("last_visit").alias("last_purchase_date"),
        "created_at",
        "updated_at",
    ]


def member_engagement(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each member's recency, spend, points, coupon usage and preferred channel.

    ``points_earn_rate`` is points earned per unit of spend. It is 0 for members with no spend, and
    null for members with spend but no ledger entries.
    """
    tables = open_tables(spark, source)
    members = tables["loyalty_members"]
    members = with_purchase_metrics(
        members, tables["member_transactions"], preferred_channel=True
    )
    members = with_points_metrics(members, tables["member_points"])
    members = with_coupon_counts(members, tables["coupons"])

    spend = from_cents("spend_cents")
    earn_rate = when(or_zero(spend) == 0, 0.0).when(
        col("entry_count") > 0, col("points_gained") / spend
    )
    recency_days = coalesce(days_since("last_visit", as_of), lit(NEVER_PURCHASED_DAYS))
    return members.select(
        "member_id",
        full_name().alias("full_name"),
        "tier",
        "member_status",
        "enrollment_date",
        "transaction_count",
        spend.alias("total_spend"),
        col("avg_purchase").alias("avg_spend_per_transaction"),
        col("last_visit").alias("last_purchase_date"),
        recency_days.alias("days_since_last_purchase"),
        col("points_gained").alias("total_points_earned"),
        col("points_spent").alias("total_points_redeemed"),
        "points_balance",
        earn_rate.alias("points_earn_rate"),
        "coupons_issued",
        "coupons_redeemed",
        percent("coupons_redeemed", "coupons_issued").alias(
            "coupon_redemption_rate_pct"
        ),
        "preferred_channel",
    )


def member_balance_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each member's points balance across the three definitions in use.

    These are the latest reported balance by date, the latest reported balance by entry ID, and the
    sum of all amounts. ``order_matters`` flags members for whom the first two differ, which happens
    with late-arriving entries.
    """
    tables = open_tables(spark, source)
    balance = col("balance_after").cast("bigint")
    member_balances = (
        tables["member_points"]
        .groupBy("member_id")
        .agg(
            max_by(balance, struct("activity_date", "point_id")).alias(
                "balance_by_date"
            ),
            max_by(balance, "point_id").alias("balance_by_id"),
            total("points_amount").alias("balance_by_sum"),
        )
    )
    return (
        tables["loyalty_members"]
        .select("member_id", "tier")
        .join(member_balances, "member_id", "left")
        .fillna(0, ["balance_by_sum"])
        .withColumn("order_matters", ~equal_null("balance_by_date", "balance_by_id"))
    )
