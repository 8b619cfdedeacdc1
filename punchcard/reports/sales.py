"""Sales trend and channel reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_union_agg,
    isnotnull,
    lag,
    try_divide,
    weekday,
)

from punchcard.functions.arithmetic import (
    only,
    percent,
    percent_change,
    window_sum,
    share,
    sum_columns,
)
from punchcard.functions.codes import is_purchase, is_refund
from punchcard.functions.dates import month_start, period_start
from punchcard.functions.money import sum_cents, from_cents, avg_money, sum_money
from punchcard.operators.relational import expand_grouping_levels
from punchcard.operators.timeline import fill_gaps, rolling_distinct_count
from punchcard.sources.tables import Source, open_tables
from punchcard.views.activity import transaction_history


def revenue_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return gap-filled daily transaction counts and revenue, with MTD, QTD and YTD revenue."""
    daily = (
        open_tables(spark, source)["member_transactions"]
        .where(isnotnull("transaction_date"))
        .groupBy(col("transaction_date").alias("calendar_date"))
        .agg(
            count("*").alias("transaction_count"),
            avg_money("total").alias("avg_value"),
            sum_cents("total", is_purchase()).alias("cents"),
        )
    )

    def sum_revenue_to_date(grain: str) -> Column:
        period_window = Window.partitionBy(
            period_start("calendar_date", grain)
        ).orderBy("calendar_date")
        return from_cents(F.sum("cents").over(period_window))

    return (
        fill_gaps(daily, "calendar_date", "day")
        .fillna(0, ["transaction_count", "cents"])
        .select(
            "calendar_date",
            "transaction_count",
            "avg_value",
            from_cents("cents").alias("revenue"),
            sum_revenue_to_date("month").alias("revenue_mtd"),
            sum_revenue_to_date("quarter").alias("revenue_qtd"),
            sum_revenue_to_date("year").alias("revenue_ytd"),
        )
    )


def monthly_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return gap-filled monthly revenue by region, with MoM and YoY percentage changes."""
    monthly = (
        _load_sales_with_region(spark, source)
        .where(is_purchase())
        .groupBy("region", month_start("transaction_date").alias("month"))
        .agg(count("*").alias("purchase_count"), sum_cents("total").alias("cents"))
    )
    region_window = Window.partitionBy("region").orderBy("month")
    return (
        fill_gaps(monthly, "month", "month", ["region"])
        .fillna(0)
        .select(
            "region",
            "month",
            "purchase_count",
            from_cents("cents").alias("revenue"),
            percent_change("cents", lag("cents", 1).over(region_window)).alias(
                "mom_pct"
            ),
            percent_change("cents", lag("cents", 12).over(region_window)).alias(
                "yoy_pct"
            ),
        )
    )


def transaction_trend(
    spark: SparkSession, source: Source, *, grain: str = "week"
) -> DataFrame:
    """Return transaction count, mean value and revenue by region and day, week, month or quarter."""
    return (
        _load_sales_with_region(spark, source)
        .groupBy(
            "region", period_start("transaction_date", grain).alias("period_start")
        )
        .agg(
            count("*").alias("transaction_count"),
            avg_money("total").alias("avg_value"),
            sum_money("total", is_purchase()).alias("revenue"),
        )
    )


def weekday_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales by region and weekday (Monday is 1), with each region's weekend revenue share."""
    weekend_cents = window_sum(only("cents", col("is_weekend")), "region")
    return (
        _load_sales_with_region(spark, source)
        .groupBy("region", (weekday("transaction_date") + 1).alias("weekday"))
        .agg(
            count("*").alias("transactions"),
            sum_cents("total", is_purchase()).alias("cents"),
        )
        .withColumn("is_weekend", col("weekday") >= 6)
        .select(
            "region",
            "weekday",
            "is_weekend",
            col("transactions").alias("transaction_count"),
            from_cents("cents").alias("revenue"),
            percent(weekend_cents, window_sum("cents", "region")).alias(
                "weekend_share_pct"
            ),
        )
    )


def channel_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales, returns and shares by channel at the store, region and network levels."""
    aggregates = {
        "transaction_count": count("*"),
        "purchase_count": count_if(is_purchase()),
        "returns": count_if(is_refund()),
        "priced_purchases": count(only("total", is_purchase())),
        "cents": sum_cents("total", is_purchase()),
    }
    store_metrics = (
        transaction_history(spark, source)
        .groupBy(col("store_region").alias("region"), "store_id", "channel")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    group_keys = ["level", "region", "store_id"]
    return (
        expand_grouping_levels(
            store_metrics,
            {"network": [], "region": ["region"], "store": ["region", "store_id"]},
        )
        .groupBy(*group_keys, "channel")
        .agg(*sum_columns(*aggregates))
        .select(
            *group_keys,
            "channel",
            "transaction_count",
            "purchase_count",
            from_cents("cents").alias("revenue"),
            try_divide(from_cents("cents"), "priced_purchases").alias(
                "avg_order_value"
            ),
            percent("returns", "purchase_count").alias("return_rate_pct"),
            share("cents", *group_keys).alias("revenue_share_pct"),
            share("transaction_count", *group_keys).alias("transaction_share_pct"),
        )
    )


def rolling_active_buyers(
    spark: SparkSession, source: Source, *, days: int = 90, sketch_bits: int = 14
) -> DataFrame:
    """Return daily purchase and buyer counts over the trailing ``days``, by region and network-wide.

    Distinct buyers are estimated from one HyperLogLog sketch per region and day to avoid shuffling
    member ids. With 14 bits the standard error is 0.8%, and counts below 1,500 are nearly exact.
    """
    tables = open_tables(spark, source)
    daily_by_region = (
        tables["member_transactions"]
        .where(is_purchase() & isnotnull("member_id") & isnotnull("transaction_date"))
        .join(tables["stores"].select("store_id", "region"), "store_id")
        .groupBy("region", col("transaction_date").alias("calendar_date"))
        .agg(
            count("*").alias("purchase_count"),
            hll_sketch_agg("member_id", sketch_bits).alias("active_buyers"),
        )
    )
    group_keys = ["level", "region"]
    daily = (
        expand_grouping_levels(daily_by_region, {"network": [], "region": ["region"]})
        .groupBy(*group_keys, "calendar_date")
        .agg(
            *sum_columns("purchase_count"),
            hll_union_agg("active_buyers").alias("active_buyers"),
        )
    )
    window = (
        Window.partitionBy(*group_keys)
        .orderBy("calendar_date")
        .rowsBetween(1 - days, 0)
    )
    rolling_metrics = (
        fill_gaps(daily, "calendar_date", "day", group_keys)
        .repartition(*group_keys)
        .withColumn("purchase_count", F.sum("purchase_count").over(window))
    )
    return rolling_distinct_count(
        rolling_metrics, "calendar_date", "active_buyers", days, group_keys
    ).fillna(0)


def _load_sales_with_region(spark: SparkSession, source: Source) -> DataFrame:
    """Load transactions with a non-null date and a known member and store, with store ``region``."""
    transactions = transaction_history(spark, source).where(
        isnotnull("transaction_date")
    )
    return transactions.withColumnRenamed("store_region", "region")
