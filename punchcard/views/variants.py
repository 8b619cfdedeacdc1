"""Variants of the published views with fewer columns or different handling of returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from punchcard.functions.money import from_cents, to_cents
from punchcard.sources.tables import Source, open_tables
from punchcard.summaries import aggregate_store_sales
from punchcard.views.activity import coupon_activity


def coupon_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return coupons of any status with their terms and holder, omitting targeting details."""
    return coupon_activity(spark, source).drop(
        "member_tier", "campaign_name", "target_tier", "created_at"
    )


def store_sales_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales and refund totals for each store."""
    return aggregate_store_sales(open_tables(spark, source)).select(
        "store_id",
        "store_name",
        "city",
        "state",
        "region",
        "store_type",
        col("transaction_count").alias("total_transactions"),
        "unique_members",
        from_cents("revenue_cents").alias("total_sales"),
        from_cents("refund_cents").alias("total_returns"),
        col("avg_purchase").alias("avg_transaction_value"),
    )


def product_net_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line item count, total quantity and revenue net of returns for each product.

    Quantity and revenue are null for products that never sold.
    """
    tables = open_tables(spark, source)
    sku_sales_df = (
        tables["transaction_items"]
        .groupBy("sku")
        .agg(
            count("*").alias("times_sold"),
            F.sum("quantity").alias("total_quantity_sold"),
            from_cents(F.sum(to_cents("line_total"))).alias("total_revenue"),
        )
    )
    return (
        tables["sku_reference"]
        .select("sku", "product_name", "category", "subcategory", "brand", "unit_price")
        .join(sku_sales_df, "sku", "left")
        .fillna(0, ["times_sold"])
    )
