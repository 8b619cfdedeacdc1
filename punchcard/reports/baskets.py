"""Market basket analysis. A basket is a purchase with its sold line items of catalogue products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    collect_set,
    count,
    dense_rank,
    expr,
    row_number,
    sort_array,
)

from punchcard.functions.arithmetic import total
from punchcard.functions.codes import has_status, is_purchase, is_sold_line
from punchcard.functions.money import avg_money
from punchcard.operators.cooccurrence import item_counts, pair_counts
from punchcard.operators.relational import semi_join
from punchcard.sources.storage import stage
from punchcard.sources.tables import Source, open_tables


def basket_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, size, value and coupon use of baskets containing each category or brand.

    Each category and brand is assigned one bit in a 64-bit mask, so a basket's line items reduce
    to one or two bitmasks before the shuffle, regardless of basket size.
    """
    tables = open_tables(spark, source)
    coupon_counts = (
        tables["coupons"]
        .where(has_status("redeemed"))
        .groupBy(col("redeemed_transaction_id").alias("transaction_id"))
        .agg(count("*").alias("coupons"))
    )
    label_index = dense_rank().over(Window.orderBy("dimension", "label")) - 1
    label_bits = (
        tables["sku_reference"]
        .unpivot("sku", ["category", "brand"], "dimension", "label")
        .withColumn("number", label_index)
        .withColumns(
            {"word": expr("number div 64"), "bit": expr("shiftleft(1L, number % 64)")}
        )
    )
    basket_bitmasks = (
        tables["transaction_items"]
        .where(is_sold_line())
        .join(label_bits, "sku")
        .groupBy("transaction_id", "word")
        .agg(bit_or("bit").alias("bits"))
    )
    return (
        tables["member_transactions"]
        .where(is_purchase())
        .join(coupon_counts, "transaction_id", "left")
        .join(basket_bitmasks, "transaction_id")
        .join(label_bits.drop("sku").distinct(), "word")
        .where(col("bits").bitwiseAND(col("bit")) != 0)
        .groupBy("dimension", "label")
        .agg(
            count("*").alias("baskets"),
            avg("item_count").alias("avg_basket_size"),
            avg_money("total").alias("avg_basket_value"),
            total("coupons").alias("redemptions"),
        )
    )


def cross_sell_affinity(
    spark: SparkSession, source: Source, *, min_baskets: int = 3
) -> DataFrame:
    """Return confidence and lift for product pairs that share at least ``min_baskets`` baskets.

    ``confidence_a`` is the share of baskets with product a that also contain b. ``lift`` is the
    ratio of observed co-occurrence to that expected by chance. Large baskets are not truncated.
    """
    tables = open_tables(spark, source)
    # Integer indices keep baskets compact and preserve SKU order.
    sku_index = row_number().over(Window.orderBy("sku"))
    catalogue = tables["sku_reference"].select("sku", sku_index.alias("item"))
    item_sets = (
        tables["transaction_items"]
        .where(is_sold_line())
        .join(catalogue, "sku")
        .groupBy("transaction_id")
        # The set is bounded by the catalogue size, regardless of the number of line items.
        .agg(sort_array(collect_set("item")).alias("items"))
    )
    purchases = tables["member_transactions"].where(is_purchase())
    baskets = stage(
        semi_join(item_sets, purchases, "transaction_id").toDF("basket", "items")
    )

    products = stage(catalogue.join(item_counts(baskets), "item"))
    pair_count = col("together")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    basket_count = baskets.groupBy().count().scalar().cast("double")
    return (
        pair_counts(baskets, products, min_baskets)
        .join(products.toDF("item", "sku_a", "baskets_a"), "item")
        .join(products.toDF("partner", "sku_b", "baskets_b"), "partner")
        .select(
            "sku_a",
            "sku_b",
            pair_count.alias("baskets_together"),
            count_a,
            count_b,
            (pair_count / count_a).alias("confidence_a"),
            (pair_count / count_b).alias("confidence_b"),
            (pair_count * basket_count / (count_a.cast("double") * count_b)).alias(
                "lift"
            ),
        )
    )
