"""Publish the nine business views for ad hoc SQL."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from punchcard.operators.conform import SchemaError, verify_schema
from punchcard.operators.relational import row_counts
from punchcard.programme import AS_OF
from punchcard.sources.storage import run_concurrently, stage
from punchcard.sources.tables import Source, open_tables
from punchcard.views import activity, members, performance

# Schema contract for consumers: the name, type and order of every view's columns.
VIEW_COLUMNS = {
    "v_member_summary": """
        member_id bigint, first_name string, last_name string, full_name string, email string,
        phone string, enrollment_date date, enrollment_source string, member_status string,
        tier string, opt_in_email boolean, opt_in_sms boolean, diy_account_id string,
        current_points_balance bigint, lifetime_points_earned bigint,
        lifetime_points_redeemed bigint, total_transactions bigint, total_spend double,
        first_purchase_date date, last_purchase_date date, created_at timestamp,
        updated_at timestamp""",
    "v_transaction_history": """
        transaction_id bigint, member_id bigint, member_name string, member_tier string,
        store_id bigint, store_name string, store_city string, store_state string,
        store_region string, transaction_date date, transaction_type string, subtotal double,
        tax double, total double, item_count int, channel string, order_id string,
        created_at timestamp""",
    "v_points_activity": """
        point_id bigint, member_id bigint, member_name string, member_tier string,
        activity_date date, activity_type string, points_amount int, balance_after int,
        source string, reference_id string, description string, created_at timestamp""",
    "v_coupon_activity": """
        coupon_id bigint, coupon_code string, member_id bigint, member_name string,
        member_tier string, rule_name string, campaign_name string, rule_description string,
        issued_date date, expiry_date date, status string, redeemed_date date,
        redeemed_transaction_id bigint, discount_type string, discount_value double,
        source_system string, min_purchase double, target_tier string, created_at timestamp""",
    "v_store_performance": """
        store_id bigint, store_name string, city string, state string, zip_code string,
        region string, store_type string, opened_date date, total_transactions bigint,
        purchase_count bigint, return_count bigint, total_revenue double,
        avg_transaction_value double, unique_members bigint, first_transaction_date date,
        last_transaction_date date""",
    "v_product_popularity": """
        sku string, product_name string, category string, subcategory string, brand string,
        list_price double, is_bonus_eligible boolean, is_skip_sku boolean, units_sold bigint,
        total_revenue double, units_returned bigint, return_rate_pct double,
        transaction_count bigint, unique_buyers bigint""",
    "v_member_engagement": """
        member_id bigint, full_name string, tier string, member_status string,
        enrollment_date date, transaction_count bigint, total_spend double,
        avg_spend_per_transaction double, last_purchase_date date, days_since_last_purchase int,
        total_points_earned bigint, total_points_redeemed bigint, points_balance bigint,
        points_earn_rate double, coupons_issued bigint, coupons_redeemed bigint,
        coupon_redemption_rate_pct double, preferred_channel string""",
    "v_campaign_effectiveness": """
        rule_id bigint, rule_name string, campaign_name string, description string,
        discount_type string, discount_value double, min_purchase double, valid_days int,
        is_active boolean, target_tier string, total_issued bigint, total_redeemed bigint,
        total_expired bigint, total_voided bigint, redemption_rate_pct double,
        revenue_from_redeemed_transactions double, avg_transaction_value_at_redemption double,
        created_at timestamp""",
    "v_audit_trail": """
        activity_id bigint, csr_id bigint, csr_name string, csr_department string,
        member_id bigint, member_name string, member_tier string, activity_type string,
        activity_date date, details string, created_at timestamp""",
}


def build_business_views(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> dict[str, DataFrame]:
    """Return the nine views as lazily evaluated DataFrames, keyed by name."""
    tables = open_tables(spark, source)
    return {
        "v_member_summary": members.member_summary(spark, tables),
        "v_transaction_history": activity.transaction_history(spark, tables),
        "v_points_activity": activity.points_activity(spark, tables),
        "v_coupon_activity": activity.coupon_activity(spark, tables),
        "v_store_performance": performance.store_performance(spark, tables),
        "v_product_popularity": performance.product_popularity(spark, tables),
        "v_member_engagement": members.member_engagement(spark, tables, as_of=as_of),
        "v_campaign_effectiveness": performance.campaign_effectiveness(spark, tables),
        "v_audit_trail": activity.audit_trail(spark, tables),
    }


def publish_views(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    materialised: Sequence[str] = (),
) -> None:
    """Create or replace the nine temporary views, then validate them with :func:`verify_views`.

    Views listed in ``materialised`` are computed eagerly and serve that result until republished.
    """
    views = build_business_views(spark, source, as_of=as_of)
    views |= zip(
        materialised,
        run_concurrently(spark, stage, (views[name] for name in materialised)),
    )
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    verify_views(spark)


def verify_views(spark: SparkSession, schema: str | None = None) -> None:
    """Raise unless all nine views exist in the session or ``schema`` with the expected columns."""
    views = {
        f"{schema}.{name}" if schema else name: ddl
        for name, ddl in VIEW_COLUMNS.items()
    }
    if missing := [name for name in views if not spark.catalog.tableExists(name)]:
        raise SchemaError(f"views are missing: {', '.join(missing)}")
    for name, view in zip(views, run_concurrently(spark, spark.table, views)):
        verify_schema(view, StructType.fromDDL(views[name]), name)


def publish_and_count_views(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Publish the views and return their row counts, querying each by its registered name."""
    publish_views(spark, source, as_of=as_of)
    return row_counts({name: spark.table(name) for name in VIEW_COLUMNS}, "view_name")
