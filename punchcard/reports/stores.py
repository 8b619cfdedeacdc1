"""Store and regional performance reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
)

from punchcard.functions.arithmetic import (
    only,
    percent,
    window_sum,
    precise_ratio,
    ratio,
    sum_columns,
    total,
)
from punchcard.functions.codes import is_purchase
from punchcard.functions.dates import in_year
from punchcard.functions.money import sum_cents, from_cents
from punchcard.operators.relational import (
    expand_grouping_levels,
    rollup_levels,
    merge_on_groups,
    union_all,
    with_placeholder_row,
)
from punchcard.programme import AS_OF
from punchcard.sources.tables import Source, open_tables
from punchcard.summaries import aggregate_store_sales

# Ignore floating-point error when checking whether a store's mean exceeds the regional mean.
_FLOAT_TOLERANCE = 1e-9


def store_revenue_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all stores by revenue, with their cumulative share of network revenue."""
    revenue_window = Window.orderBy(desc("revenue_cents"), "store_id")
    cumulative_cents = F.sum("revenue_cents").over(revenue_window)
    return aggregate_store_sales(open_tables(spark, source)).select(
        "store_id",
        "store_name",
        "region",
        "purchase_count",
        from_cents("revenue_cents").alias("revenue"),
        "unique_members",
        "avg_basket_size",
        row_number().over(revenue_window).alias("revenue_rank"),
        percent(cumulative_cents, window_sum("revenue_cents")).alias(
            "cumulative_share_pct"
        ),
    )


def store_peer_benchmark(
    spark: SparkSession, source: Source, *, min_transactions: int = 20
) -> DataFrame:
    """Compare each store's return rate and revenue with stores of the same type and the network.

    Stores with fewer than ``min_transactions`` are too noisy to compare and are excluded from all
    metrics.
    """

    def return_rate(*keys: str) -> Column:
        return percent(
            window_sum("return_count", *keys), window_sum("purchase_count", *keys)
        )

    def mean_revenue(*keys: str) -> Column:
        return from_cents(window_sum("revenue_cents", *keys)) / window_sum(
            lit(1), *keys
        )

    rank_window = Window.orderBy(
        precise_ratio("return_count", "purchase_count").desc(), "store_id"
    )
    return (
        aggregate_store_sales(open_tables(spark, source))
        .where(col("transaction_count") >= min_transactions)
        .select(
            "store_id",
            "store_type",
            from_cents("revenue_cents").alias("revenue"),
            from_cents("refund_cents").alias("refunds"),
            percent("return_count", "purchase_count").alias("return_rate_pct"),
            return_rate("store_type").alias("peer_return_rate_pct"),
            return_rate().alias("network_return_rate_pct"),
            mean_revenue("store_type").alias("peer_avg_revenue"),
            mean_revenue().alias("network_avg_revenue"),
            row_number().over(rank_window).alias("return_rank"),
        )
    )


def regional_scorecard(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarise revenue, year-over-year growth, member counts and basket size by region.

    Growth compares calendar years. ``unique_members`` counts a member once per region and
    ``store_members`` once per store. The ticket and basket averages weight all stores equally.
    """
    tables = open_tables(spark, source)

    def sum_annual_revenue(year: int) -> Column:
        return sum_cents("total", is_purchase() & in_year("transaction_date", year))

    this_year = sum_annual_revenue(as_of.year)
    last_year = sum_annual_revenue(as_of.year - 1)
    regional_avg = avg("avg_basket_size").over(Window.partitionBy("region"))
    region_metrics = (
        aggregate_store_sales(
            tables, this_year.alias("this_year"), last_year.alias("last_year")
        )
        .withColumn(
            "above_basket", col("avg_basket_size") - regional_avg > _FLOAT_TOLERANCE
        )
        .groupBy("region")
        .agg(
            count("*").alias("store_count"),
            *sum_columns(
                "transaction_count", "revenue_cents", "this_year", "last_year"
            ),
            total("unique_members").alias("store_members"),
            avg("avg_purchase").alias("avg_store_ticket"),
            avg("avg_basket_size").alias("avg_basket_size"),
            count_if("above_basket").alias("stores_above_basket"),
        )
    )
    member_counts = (
        tables["member_transactions"]
        .join(tables["stores"], "store_id")
        .groupBy("region")
        .agg(count_distinct("member_id").alias("unique_members"))
    )
    return (
        merge_on_groups([region_metrics, member_counts], ["region"])
        .fillna(0, ["unique_members"])
        .select(
            "region",
            "store_count",
            "transaction_count",
            from_cents("revenue_cents").alias("revenue"),
            ratio(col("this_year") - col("last_year"), "last_year").alias(
                "revenue_growth"
            ),
            "unique_members",
            "store_members",
            "avg_store_ticket",
            "avg_basket_size",
            "stores_above_basket",
        )
    )


def network_scorecard(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the regional scorecard metrics aggregated across all stores as a single row."""
    tables = open_tables(spark, source)
    network_tables = tables.replacing(
        stores=tables["stores"].withColumn("region", lit("all"))
    )
    return regional_scorecard(spark, network_tables, as_of=as_of).drop("region")


def regional_store_productivity(spark: SparkSession, source: Source) -> DataFrame:
    """Return transactions and members per store and revenue per transaction, by region and overall.

    Stores with no transactions are included. ``activity_index`` is the ratio of a region's
    transactions per store to the network average.
    """
    tables = open_tables(spark, source)
    stores = tables["stores"].select("store_id", "region")
    member_sales = (
        tables["member_transactions"]
        .join(stores, "store_id")
        .groupBy("region", "member_id")
        .agg(
            count("*").alias("transactions"),
            sum_cents("total", is_purchase()).alias("cents"),
        )
    )
    transactions_per_store = ratio("transactions", "store_count")
    network_avg = window_sum(only(transactions_per_store, col("level") == "all"))
    expanded = expand_grouping_levels(
        union_all([member_sales, stores]), rollup_levels(region="region")
    )
    return (
        with_placeholder_row(expanded, level="all")
        .groupBy("level", "region")
        .agg(
            count("store_id").alias("store_count"),
            count_distinct("member_id").alias("members"),
            *sum_columns("transactions", "cents"),
        )
        .select(
            "level",
            "region",
            "store_count",
            transactions_per_store.alias("transactions_per_store"),
            ratio("members", "store_count").alias("members_per_store"),
            ratio(from_cents("cents"), "transactions").alias("revenue_per_transaction"),
            ratio(transactions_per_store, network_avg).alias("activity_index"),
        )
    )
