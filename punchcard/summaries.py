"""Member, store, product and coupon aggregations shared by views and reports.

Each fact table is aggregated by its join key before being joined to a dimension. This prevents
fan-out between fact tables and lets partial aggregation reduce hot keys before the shuffle.
Metrics that a caller does not select are pruned from the plan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    max_by,
    struct,
    try_divide,
    when,
)

from punchcard.functions.arithmetic import only, or_zero, total
from punchcard.functions.codes import has_status, is_purchase, is_refund, is_sold_line
from punchcard.functions.money import sum_cents, from_cents, avg_money, to_cents
from punchcard.operators.relational import semi_join, union_all
from punchcard.sources.tables import Tables

LINE_TOTAL_COLUMNS = ["units_sold", "revenue_cents", "units_returned"]


def with_purchase_metrics(
    members: DataFrame, transactions: DataFrame, *, preferred_channel: bool = False
) -> DataFrame:
    """Add each member's transaction counts, spend, average purchase and first and last visit.

    ``spend_cents`` sums purchases and treats other transactions as 0. It is null for a member with
    no priced transactions. Computing ``preferred_channel`` requires an extra aggregation.
    """
    purchase_cents = only(to_cents("total"), is_purchase())
    metrics = {
        "transaction_count": (count("*"), F.sum),
        "purchase_count": (count_if(is_purchase()), F.sum),
        "priced_purchases": (count(purchase_cents), F.sum),
        "spend_cents": (
            F.sum(when(is_purchase(), to_cents("total")).otherwise(0)),
            F.sum,
        ),
        "first_visit": (F.min("transaction_date"), F.min),
        "last_visit": (F.max("transaction_date"), F.max),
    }
    keys = ["member_id", "channel"] if preferred_channel else ["member_id"]
    sales = transactions.groupBy(*keys).agg(
        *(c.alias(name) for name, (c, _) in metrics.items())
    )
    if preferred_channel:
        channel_sort_key = struct(
            -col("transaction_count"), isnull("channel"), "channel"
        )
        sales = sales.groupBy("member_id").agg(
            *(merge_fn(name).alias(name) for name, (_, merge_fn) in metrics.items()),
            F.min(channel_sort_key)["channel"].alias("preferred_channel"),
        )
    return (
        members.join(sales, "member_id", "left")
        .fillna(0, ["transaction_count", "purchase_count"])
        .withColumn(
            "avg_purchase", try_divide(from_cents("spend_cents"), "priced_purchases")
        )
    )


def spend_or_zero() -> Column:
    """Return a member's spend from :func:`with_purchase_metrics`, replacing null with 0."""
    return from_cents(or_zero("spend_cents"))


def aggregate_points_by_member(points: DataFrame) -> DataFrame:
    """One row per account in a points ledger, which may be a stream.

    ``points_balance`` adds up the amounts. ``reported_balance`` is what the source stated on the
    entry with the highest id, which includes points from before the ledger began.
    """
    amount = col("points_amount")
    return (
        points.where(isnotnull("member_id"))
        .groupBy("member_id")
        .agg(
            count("*").alias("entry_count"),
            total(amount).alias("points_balance"),
            total(amount, amount > 0).alias("points_gained"),
            (-total(amount, amount < 0)).alias("points_spent"),
            F.max("point_id").alias("last_point_id"),
            max_by("balance_after", "point_id")
            .cast("bigint")
            .alias("reported_balance"),
            F.max("activity_date").alias("last_activity_date"),
        )
    )


def with_points_metrics(members: DataFrame, points: DataFrame) -> DataFrame:
    """Add the :func:`aggregate_points_by_member` metrics, defaulting counts and sums to 0."""
    return members.join(aggregate_points_by_member(points), "member_id", "left").fillna(
        0, ["entry_count", "points_balance", "points_gained", "points_spent"]
    )


def with_coupon_counts(members: DataFrame, coupons: DataFrame) -> DataFrame:
    """Add each member's issued and redeemed coupon counts."""
    counts = coupons.groupBy("member_id").agg(
        count("*").alias("coupons_issued"),
        count_if(has_status("redeemed")).alias("coupons_redeemed"),
    )
    return members.join(counts, "member_id", "left").fillna(
        0, ["coupons_issued", "coupons_redeemed"]
    )


def aggregate_store_sales(tables: Tables, *extra_aggs: Column) -> DataFrame:
    """Return every store with its transaction metrics, including any ``extra_aggs``."""
    totals = {
        "transaction_count": count("*"),
        "purchase_count": count_if(is_purchase()),
        "return_count": count_if(is_refund()),
        "revenue_cents": sum_cents("total", is_purchase()),
        "refund_cents": sum_cents(F.abs("total"), is_refund()),
        "unique_members": count_distinct("member_id"),
    }
    sales = (
        tables["member_transactions"]
        .groupBy("store_id")
        .agg(
            *(expr.alias(name) for name, expr in totals.items()),
            avg_money("total", is_purchase()).alias("avg_purchase"),
            avg("item_count").alias("avg_basket_size"),
            F.min("transaction_date").alias("first_transaction_date"),
            F.max("transaction_date").alias("last_transaction_date"),
            *extra_aggs,
        )
    )
    return tables["stores"].join(sales, "store_id", "left").fillna(0, list(totals))


def line_total_aggregates() -> list[Column]:
    """Return line item aggregates for units sold, revenue in cents and units returned."""
    return [
        total("quantity", is_sold_line()).alias("units_sold"),
        sum_cents("line_total", is_sold_line()).alias("revenue_cents"),
        total("quantity", col("is_return")).alias("units_returned"),
    ]


def aggregate_product_sales(tables: Tables) -> DataFrame:
    """Return every product with its :func:`line_total_aggregates`, ignoring orphaned line items."""
    line_items = tables["transaction_items"]
    line_items = semi_join(line_items, tables["member_transactions"], "transaction_id")
    sales = line_items.groupBy("sku").agg(*line_total_aggregates())
    return (
        tables["sku_reference"].join(sales, "sku", "left").fillna(0, LINE_TOTAL_COLUMNS)
    )


def join_coupons_to_transactions(tables: Tables) -> DataFrame:
    """Return all coupons, adding transaction ID, buyer, type, subtotal and total to redeemed ones.

    Most coupons have no transaction ID, so they bypass the join to avoid skew on the null key.
    """
    coupons = tables["coupons"]
    is_linked = (
        has_status("redeemed") & isnotnull("redeemed_transaction_id")
    ).eqNullSafe(True)
    transactions = tables["member_transactions"].select(
        col("transaction_id").alias("basket_id"),
        col("member_id").alias("buyer_id"),
        "transaction_type",
        "subtotal",
        "total",
    )
    join_condition = col("redeemed_transaction_id") == col("basket_id")
    linked_coupons = coupons.where(is_linked).join(transactions, join_condition, "left")
    return union_all([linked_coupons, coupons.where(~is_linked)])


def join_coupon_rules(coupons: DataFrame, tables: Tables, *columns: str) -> DataFrame:
    """Inner join coupons to their rules on ``rule_id``, adding the given rule columns."""
    rules = tables["coupon_rules"].select("rule_id", *columns)
    return coupons.withColumnRenamed("coupon_rule_id", "rule_id").join(rules, "rule_id")


def coupon_funnel_aggregates() -> list[Column]:
    """Return aggregates counting all coupons (``issued``) and those in each terminal status."""
    statuses = ("redeemed", "expired", "voided")
    return [
        count("*").alias("issued"),
        *(count_if(has_status(s)).alias(s) for s in statuses),
    ]


def coupon_discount() -> Column:
    """Return a coupon's discount amount for the row's ``subtotal``, as an exact decimal."""
    value = col("discount_value").try_cast("decimal(16,6)")
    subtotal = col("subtotal").try_cast("decimal(15,2)")
    discount_type = col("discount_type")
    return (
        when(discount_type == "percentage", value * subtotal * F.expr("0.01"))
        .when(discount_type == "fixed", value)
        .when(discount_type == "bogo", 0)
    )
