"""Product, brand and category sales reports. Categories and brands come from the catalogue."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    percentile,
    row_number,
    try_divide,
)

from punchcard.functions.arithmetic import (
    only,
    percent,
    percent_change,
    window_sum,
    precise_ratio,
    ratio,
    share,
    sum_columns,
    total,
)
from punchcard.functions.codes import (
    count_by_band,
    is_active_member,
    is_purchase,
    is_sold_line,
    look_up,
)
from punchcard.functions.dates import in_months, quarter_start, shift_months
from punchcard.functions.money import sum_cents, from_cents
from punchcard.operators.joins import filter_to_key_range
from punchcard.operators.relational import (
    expand_grouping_levels,
    semi_join,
    rollup_levels,
    union_all,
    with_placeholder_row,
)
from punchcard.programme import AS_OF
from punchcard.sources.tables import Source, Tables, open_tables
from punchcard.summaries import (
    LINE_TOTAL_COLUMNS,
    line_total_aggregates,
    aggregate_product_sales,
)


def category_brand_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales, returns and distinct buyers by category, brand and brand within category.

    ``penetration_pct`` is the share of active members who made a purchase. Revenue share is
    relative to the category at the ``category_brand`` level and to total revenue at other levels.
    """
    tables = open_tables(spark, source)
    products = tables["sku_reference"].select("sku", "category", "brand")
    active_members = tables["loyalty_members"].where(is_active_member())
    levels = {
        "category": ["category"],
        "brand": ["brand"],
        "category_brand": ["category", "brand"],
    }
    group_keys = ["level", "category", "brand"]
    sales = _sales_with_buyer_counts(tables, products, active_members)

    counts_for_level = look_up(
        "level", {level: col(f"counts_for_{level}") for level in levels}
    )
    revenue = from_cents("revenue_cents")
    parent_category = only("category", col("level") == "category_brand")
    return (
        expand_grouping_levels(union_all([sales, products]), levels)
        .groupBy(*group_keys)
        .agg(
            count("sku").alias("sku_count"),
            *sum_columns(*LINE_TOTAL_COLUMNS),
            total("members", counts_for_level).alias("buyers"),
            total("members", counts_for_level & col("is_active")).alias(
                "active_buyers"
            ),
        )
        .select(
            *group_keys,
            "sku_count",
            "units_sold",
            revenue.alias("revenue"),
            "buyers",
            percent("units_returned", "units_sold").alias("return_rate_pct"),
            percent("active_buyers", active_members.groupBy().count().scalar()).alias(
                "penetration_pct"
            ),
            ratio(revenue, "buyers").alias("revenue_per_buyer"),
            share("revenue_cents", "level", parent_category).alias("revenue_share_pct"),
        )
    )


def bonus_product_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the bonus vs. standard product mix and units per buyer, by category and overall."""
    tables = open_tables(spark, source)
    is_bonus = col("is_bonus_eligible").eqNullSafe(True)
    products = tables["sku_reference"].select("sku", "category", "is_bonus_eligible")
    purchases = (
        tables["transaction_items"]
        .where(is_sold_line())
        .drop("category")
        .join(
            tables["member_transactions"].select("transaction_id", "member_id"),
            "transaction_id",
        )
        .join(products, "sku")
        .groupBy("category", "member_id")
        .agg(
            sum_cents("line_total", is_bonus).alias("bonus"),
            sum_cents("line_total", ~is_bonus).alias("standard"),
            total("quantity").alias("units_sold"),
        )
    )
    rollup_rows = expand_grouping_levels(
        union_all([purchases, products]), rollup_levels(category="category")
    )
    return (
        with_placeholder_row(rollup_rows, level="all")
        .groupBy("level", "category")
        .agg(
            percent(count_if(is_bonus), count("sku")).alias("bonus_sku_pct"),
            *sum_columns("bonus", "standard", "units_sold"),
            count_distinct("member_id").alias("buyers"),
        )
        .select(
            "level",
            "category",
            "bonus_sku_pct",
            from_cents("bonus").alias("bonus_revenue"),
            from_cents("standard").alias("standard_revenue"),
            percent("bonus", col("bonus") + col("standard")).alias("bonus_share_pct"),
            "units_sold",
            "buyers",
            ratio("units_sold", "buyers").alias("units_per_buyer"),
        )
    )


def high_return_products(
    spark: SparkSession, source: Source, *, min_units: int = 50, above_pct: float = 10.0
) -> DataFrame:
    """Rank products with at least ``min_units`` sold and a return rate above ``above_pct``.

    ``network_multiple`` is the product's return rate divided by the rate across all products.
    """
    network_rate = percent(window_sum("units_returned"), window_sum("units_sold"))
    return_rate_window = Window.orderBy(
        precise_ratio("units_returned", "units_sold").desc(), "sku"
    )
    return (
        aggregate_product_sales(open_tables(spark, source))
        .withColumn("return_rate_pct", percent("units_returned", "units_sold"))
        .withColumn("network_multiple", try_divide("return_rate_pct", network_rate))
        .where((col("units_sold") >= min_units) & (col("return_rate_pct") > above_pct))
        .select(
            "sku",
            "product_name",
            "brand",
            "category",
            "units_sold",
            "units_returned",
            "return_rate_pct",
            "network_multiple",
            row_number().over(return_rate_window).alias("return_rank"),
        )
    )


def sku_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products overall and within category, with cumulative share of category revenue."""
    revenue_order = [desc("revenue_cents"), "sku"]
    category_window = Window.partitionBy("category").orderBy(*revenue_order)
    running_total = F.sum("revenue_cents").over(category_window)
    return aggregate_product_sales(open_tables(spark, source)).select(
        "sku",
        "category",
        from_cents("revenue_cents").alias("revenue"),
        "units_sold",
        row_number().over(Window.orderBy(*revenue_order)).alias("revenue_rank"),
        row_number()
        .over(Window.orderBy(desc("units_sold"), "sku"))
        .alias("units_rank"),
        row_number().over(category_window).alias("category_rank"),
        percent(running_total, window_sum("revenue_cents", "category")).alias(
            "cumulative_share_pct"
        ),
        _in_top_quartile().alias("top_quartile"),
    )


def top_products(
    spark: SparkSession, source: Source, *, metric: str = "revenue", n: int = 15
) -> DataFrame:
    """Return the top ``n`` products by descending 'revenue', 'units_sold' or 'units_returned'."""
    return (
        aggregate_product_sales(open_tables(spark, source))
        .withColumn("revenue", from_cents("revenue_cents"))
        .select(
            "sku", "product_name", "category", "units_sold", "units_returned", "revenue"
        )
        .orderBy(desc(metric), "sku")
        .limit(n)
    )


def product_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return product count, units sold, total and mean revenue, and top-quartile product count."""
    revenue = from_cents(total("revenue_cents"))
    return (
        aggregate_product_sales(open_tables(spark, source))
        .withColumn("top_quartile", _in_top_quartile())
        .agg(
            count("*").alias("products"),
            *sum_columns("units_sold"),
            revenue.alias("revenue"),
            ratio(revenue, count("*")).alias("revenue_per_product"),
            count_if("top_quartile").alias("top_quartile_products"),
        )
    )


def quarter_comparison(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare revenue between the last two complete quarters, by category, product and store."""
    tables = open_tables(spark, source)
    current_start, previous_start = (
        shift_months(quarter_start(as_of), offset) for offset in (-3, -6)
    )
    is_current = col("transaction_date") >= current_start

    def sum_by_quarter(amount_col: str) -> list[Column]:
        return [
            sum_cents(amount_col, is_current).alias("current"),
            sum_cents(amount_col, ~is_current).alias("previous"),
        ]

    sku_revenue = (
        _sold_lines(tables, previous_start, 6)
        .groupBy("sku")
        .agg(*sum_by_quarter("line_total"))
    )
    sku_revenue = sku_revenue.join(
        tables["sku_reference"].select("sku", "category"), "sku"
    )
    product_revenue = (
        expand_grouping_levels(sku_revenue, {"category": ["category"], "sku": ["sku"]})
        .groupBy(
            col("level").alias("dimension"), coalesce("category", "sku").alias("label")
        )
        .agg(*sum_columns("current", "previous"))
    )
    store_revenue = (
        tables["member_transactions"]
        .where(is_purchase() & in_months("transaction_date", previous_start, 6))
        .groupBy("store_id")
        .agg(*sum_by_quarter("total"))
        .withColumns(
            {"dimension": lit("store"), "label": col("store_id").cast("string")}
        )
    )
    return union_all(
        [product_revenue, semi_join(store_revenue, tables["stores"], "store_id")]
    ).select(
        "dimension",
        "label",
        from_cents("current").alias("current_revenue"),
        from_cents("previous").alias("previous_revenue"),
        from_cents(col("current") - col("previous")).alias("revenue_change"),
        percent_change("current", "previous").alias("change_pct"),
    )


def declining_categories(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, months: int = 3
) -> DataFrame:
    """Return monthly revenue by category for the last ``months`` complete months.

    ``is_declining`` flags categories whose revenue fell every month. ``base_revenue`` covers the
    month before the period and is the baseline for the first comparison.
    """
    tables = open_tables(spark, source)
    base_month = shift_months(as_of.replace(day=1), -months - 1)
    revenue_cols = ["base_revenue", *(f"revenue_{n}" for n in range(1, months + 1))]
    monthly_aggregates = (
        sum_cents(
            "line_total",
            in_months("transaction_date", shift_months(base_month, offset)),
        ).alias(name)
        for offset, name in enumerate(revenue_cols)
    )
    sku_revenue = (
        _sold_lines(tables, base_month, len(revenue_cols))
        .groupBy("sku")
        .agg(*monthly_aggregates)
    )
    decline_count = sum(
        (col(curr) < col(prev)).cast("int") for prev, curr in pairwise(revenue_cols)
    )
    return (
        tables["sku_reference"]
        .join(sku_revenue, "sku", "left")
        .groupBy("category")
        .agg(*sum_columns(*revenue_cols))
        .withColumns(
            {"falling_months": decline_count, "is_declining": decline_count == months}
        )
        .withColumns({name: from_cents(name) for name in revenue_cols})
    )


def product_ratings(
    spark: SparkSession, source: Source, ratings: DataFrame
) -> DataFrame:
    """Return the mean rating and product counts per star band, by category.

    ``ratings`` has one ``rating`` from 1 to 5 per rated ``sku``. Band upper bounds are inclusive.
    """
    bands = {f"stars_{stars - 1}_{stars}": stars for stars in (2, 3, 4)}
    return (
        open_tables(spark, source)["sku_reference"]
        .join(ratings.select("sku", "rating"), "sku", "left")
        .groupBy("category")
        .agg(
            count("*").alias("products"),
            count("rating").alias("rated_products"),
            avg("rating").alias("avg_rating"),
            count_if(col("rating") >= 4).alias("highly_rated"),
            *count_by_band("rating", bands, "stars_4_5"),
        )
    )


def _sales_with_buyer_counts(
    tables: Tables, products: DataFrame, active_members: DataFrame
) -> DataFrame:
    """Aggregate line totals and ``members`` by category, brand, active status and buyer flags.

    Each buyer is flagged on exactly one row per category and one row per brand, so the distinct
    buyer count at every grouping level can be computed as a sum.
    """
    has_purchase = col("bought")

    def is_first_purchase_row(partition_col: str) -> Column:
        window = Window.partitionBy("member_id", partition_col).orderBy(
            has_purchase.desc(), "category", "brand"
        )
        return has_purchase & (row_number().over(window) == 1)

    buyer_flags = {
        "counts_for_category": is_first_purchase_row("category"),
        "counts_for_brand": is_first_purchase_row("brand"),
        "counts_for_category_brand": has_purchase,
    }
    return (
        tables["transaction_items"]
        .drop("category")
        .join(
            tables["member_transactions"].select("transaction_id", "member_id"),
            "transaction_id",
        )
        .join(products, "sku")
        .groupBy("member_id", "category", "brand")
        .agg(
            *line_total_aggregates(),
            bool_or(is_sold_line() & isnotnull("member_id")).alias("bought"),
        )
        # Each member has few rows after aggregation. Repartition so the join and both windows
        # share one shuffle.
        .repartition("member_id")
        .join(
            active_members.select("member_id", lit(True).alias("is_active")),
            "member_id",
            "left",
        )
        .withColumns(buyer_flags)
        .groupBy("category", "brand", "is_active", *buyer_flags)
        .agg(*sum_columns(*LINE_TOTAL_COLUMNS), count("*").alias("members"))
    )


def _sold_lines(tables: Tables, start: date, months: int) -> DataFrame:
    """Return non-return line items with transaction dates, for ``months`` months from ``start``."""
    transactions = tables["member_transactions"].where(
        in_months("transaction_date", start, months)
    )
    sold_items = tables["transaction_items"].where(is_sold_line())
    pruned_items = filter_to_key_range(sold_items, transactions, "transaction_id")
    return pruned_items.join(
        transactions.select("transaction_id", "transaction_date"), "transaction_id"
    )


def _in_top_quartile() -> Column:
    return col("revenue_cents") > percentile("revenue_cents", 0.75).over(
        Window.partitionBy()
    )
