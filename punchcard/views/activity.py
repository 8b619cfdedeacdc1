"""Views with one row per event, enriched with member and other dimension attributes.

These views join without pre-aggregating. When the member table is too large to broadcast, events
with a hot or null member key are distributed across all tasks. Each task then holds a bounded
number of members in memory and streams the events.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from punchcard.functions.text import full_name
from punchcard.operators.joins import skew_join, estimate_join_tasks
from punchcard.sources.schemas import primary_key
from punchcard.sources.tables import Source, Tables, open_tables


def transaction_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return transactions inner joined to their member and store attributes."""
    tables = open_tables(spark, source)
    stores = select_store_attributes(tables["stores"])
    return (
        _join_members(tables, "member_transactions")
        .join(stores, "store_id")
        .select(
            "transaction_id",
            "member_id",
            "member_name",
            "member_tier",
            *stores.columns,
            "transaction_date",
            "transaction_type",
            "subtotal",
            "tax",
            "total",
            "item_count",
            "channel",
            "order_id",
            "created_at",
        )
    )


def points_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return points ledger entries inner joined to their member's name and tier."""
    tables = open_tables(spark, source)
    return _join_members(tables, "member_points").select(
        "point_id",
        "member_id",
        "member_name",
        "member_tier",
        "activity_date",
        "activity_type",
        "points_amount",
        "balance_after",
        "source",
        "reference_id",
        "description",
        "created_at",
    )


def coupon_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return coupons inner joined to their rule and campaign, and left joined to their member."""
    tables = open_tables(spark, source)
    rules = tables["coupon_rules"].select(
        col("rule_id").alias("coupon_rule_id"),
        "rule_name",
        "campaign_name",
        col("description").alias("rule_description"),
        "min_purchase",
        "target_tier",
    )
    return (
        _join_members(tables, "coupons", "left")
        .join(rules, "coupon_rule_id")
        .select(
            "coupon_id",
            "coupon_code",
            "member_id",
            "member_name",
            "member_tier",
            "rule_name",
            "campaign_name",
            "rule_description",
            "issued_date",
            "expiry_date",
            "status",
            "redeemed_date",
            "redeemed_transaction_id",
            "discount_type",
            "discount_value",
            "source_system",
            "min_purchase",
            "target_tier",
            "created_at",
        )
    )


def audit_trail(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer service activities inner joined to their representative and member."""
    tables = open_tables(spark, source)
    csrs = tables["csr"].select(
        "csr_id", "csr_name", col("department").alias("csr_department")
    )
    return (
        _join_members(tables, "csr_activities")
        .join(csrs, "csr_id")
        .select(
            "activity_id",
            *csrs.columns,
            "member_id",
            "member_name",
            "member_tier",
            "activity_type",
            "activity_date",
            "details",
            "created_at",
        )
    )


def select_member_attributes(members: DataFrame, *extra: Column) -> DataFrame:
    """Select the member attributes exposed by the views, plus any ``extra`` columns."""
    return members.select(
        "member_id",
        full_name().alias("member_name"),
        col("tier").alias("member_tier"),
        *extra,
    )


def select_store_attributes(stores: DataFrame) -> DataFrame:
    """Select the store attributes exposed by the views."""
    location_cols = (
        col(name).alias(f"store_{name}") for name in ("city", "state", "region")
    )
    return stores.select("store_id", "store_name", *location_cols)


def _join_members(tables: Tables, table: str, how: str = "inner") -> DataFrame:
    members = select_member_attributes(tables["loyalty_members"])
    num_tasks = estimate_join_tasks(tables[table], members)
    return skew_join(
        tables[table], members, "member_id", primary_key(table), how, tasks=num_tasks
    )
