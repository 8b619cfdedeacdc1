"""Views with one row per store, product or coupon rule, including those with no activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnull

from punchcard.functions import ColumnOrName
from punchcard.functions.arithmetic import only, or_zero, percent, sum_columns
from punchcard.functions.money import from_cents, avg_money, sum_money
from punchcard.operators.joins import (
    has_hot_key,
    requires_shuffle,
    is_broadcastable,
    skew_join,
)
from punchcard.sources.tables import Source, open_tables
from punchcard.summaries import (
    LINE_TOTAL_COLUMNS,
    join_coupons_to_transactions,
    coupon_funnel_aggregates,
    line_total_aggregates,
    aggregate_store_sales,
)

_LINES_PER_TASK = 250_000
_JOINED_ROWS_PER_TASK = 1_000_000


def store_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's transaction counts, purchase revenue and distinct member count."""
    tables = open_tables(spark, source)
    return aggregate_store_sales(tables).select(*performance_columns())


def performance_columns() -> list[ColumnOrName]:
    """Return the store view's columns, selected from stores with transaction metrics."""
    return [
        "store_id",
        "store_name",
        "city",
        "state",
        "zip_code",
        "region",
        "store_type",
        "opened_date",
        col("transaction_count").alias("total_transactions"),
        "purchase_count",
        "return_count",
        from_cents("revenue_cents").alias("total_revenue"),
        col("avg_purchase").alias("avg_transaction_value"),
        "unique_members",
        "first_transaction_date",
        "last_transaction_date",
    ]


def product_popularity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's units, revenue, returns and distinct transaction and buyer counts.

    The distinct counts hold about one row per line item in memory, many times its shuffle size, so
    line items are repartitioned by product and member with a partition count that scales with the
    row count. Each transaction has one member, so a single shuffle serves both counts. To limit
    skew, line items with a hot or null member key are also partitioned by transaction.

    The join from line items to buyers sorts both tables, so its partition count scales with their
    row counts too. It is left to Spark if it fits in one task or needs no shuffle, as with bucketed
    tables.
    """
    tables = open_tables(spark, source)
    line_items = tables["transaction_items"]
    buyers = tables["member_transactions"].select("transaction_id", "member_id")
    is_skewed, agg_tasks = isnull("member_id"), spark.sparkContext.defaultParallelism
    joined = line_items.join(buyers, "transaction_id")
    if not is_broadcastable(line_items):
        line_count = line_items.count()
        join_tasks = (line_count + buyers.count()) // _JOINED_ROWS_PER_TASK + 1
        if join_tasks > 1 and requires_shuffle(joined):
            joined = skew_join(
                line_items, buyers, "transaction_id", "item_id", tasks=join_tasks
            )
        is_skewed |= has_hot_key(buyers, "member_id")
        agg_tasks = max(agg_tasks, line_count // _LINES_PER_TASK + 1)
    regular_member, skewed_member = (
        only("member_id", cond) for cond in (~is_skewed, is_skewed)
    )
    sales = (
        joined.withColumn("visit", only("transaction_id", is_skewed))
        .repartition(agg_tasks, "sku", "member_id", "visit")
        .groupBy("sku", "member_id", "visit")
        .agg(
            *line_total_aggregates(),
            count_distinct("transaction_id").alias("transaction_count"),
        )
        .groupBy("sku")
        .agg(
            *sum_columns(*LINE_TOTAL_COLUMNS, "transaction_count"),
            (count(regular_member) + count_distinct(skewed_member)).alias("buyers"),
        )
    )
    return (
        tables["sku_reference"]
        .join(sales, "sku", "left")
        .fillna(0, [*LINE_TOTAL_COLUMNS, "transaction_count", "buyers"])
        .select(
            "sku",
            "product_name",
            "category",
            "subcategory",
            "brand",
            col("unit_price").alias("list_price"),
            "is_bonus_eligible",
            "is_skip_sku",
            "units_sold",
            from_cents("revenue_cents").alias("total_revenue"),
            "units_returned",
            percent("units_returned", "units_sold").alias("return_rate_pct"),
            "transaction_count",
            col("buyers").alias("unique_buyers"),
        )
    )


def campaign_effectiveness(spark: SparkSession, source: Source) -> DataFrame:
    """Return each coupon rule's funnel counts and the revenue from its redemption transactions.

    A transaction that redeemed multiple coupons is counted once per coupon.
    """
    tables = open_tables(spark, source)
    funnel = (
        join_coupons_to_transactions(tables)
        .groupBy(col("coupon_rule_id").alias("rule_id"))
        .agg(
            *coupon_funnel_aggregates(),
            sum_money("total").alias("revenue"),
            avg_money("total").alias("avg_transaction_value_at_redemption"),
        )
    )
    return (
        tables["coupon_rules"]
        .join(funnel, "rule_id", "left")
        .select(
            "rule_id",
            "rule_name",
            "campaign_name",
            "description",
            "discount_type",
            "discount_value",
            "min_purchase",
            "valid_days",
            "is_active",
            "target_tier",
            *(
                or_zero(c).alias(f"total_{c}")
                for c in ("issued", "redeemed", "expired", "voided")
            ),
            percent("redeemed", "issued").alias("redemption_rate_pct"),
            or_zero("revenue").alias("revenue_from_redeemed_transactions"),
            "avg_transaction_value_at_redemption",
            "created_at",
        )
    )
