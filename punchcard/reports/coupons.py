"""Campaign and coupon performance reports. A redeeming transaction counts once per coupon."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    lit,
    rank,
    row_number,
    struct,
    try_divide,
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
from punchcard.functions.codes import count_by_band, has_status, is_purchase, look_up
from punchcard.functions.dates import month_start
from punchcard.functions.money import avg_money, sum_money
from punchcard.operators.ordered import top_per_group
from punchcard.operators.relational import expand_grouping_levels, null_safe_left_join
from punchcard.programme import AS_OF
from punchcard.sources.tables import Source, Tables, open_tables
from punchcard.summaries import (
    coupon_discount,
    join_coupons_to_transactions,
    coupon_funnel_aggregates,
    join_coupon_rules,
)
from punchcard.views.performance import campaign_effectiveness


def campaign_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return each campaign's coupon funnel alongside the programme-wide redemption rate."""
    tables = open_tables(spark, source)
    campaigns = (
        tables["coupon_rules"]
        .groupBy("campaign_name")
        .agg(
            count("*").alias("rule_count"),
            avg("discount_value").alias("avg_discount_value"),
        )
    )
    funnels = (
        join_coupon_rules(join_coupons_to_transactions(tables), tables, "campaign_name")
        .groupBy("campaign_name")
        .agg(
            *coupon_funnel_aggregates(),
            count_if(has_status("issued")).alias("outstanding"),
            sum_money("total").alias("revenue"),
            count_distinct(only("member_id", has_status("redeemed"))).alias(
                "redeeming_members"
            ),
        )
    )
    return (
        null_safe_left_join(campaigns, funnels, ["campaign_name"])
        .fillna(0, funnels.columns[1:])
        .select(
            *campaigns.columns,
            "issued",
            "redeemed",
            "expired",
            "voided",
            "outstanding",
            ratio("redeemed", "issued").alias("redemption_rate"),
            ratio(window_sum("redeemed"), window_sum("issued")).alias("programme_rate"),
            "revenue",
            "redeeming_members",
        )
    )


def redemptions_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate redeemed coupons, their baskets and their holders by store and channel.

    In this report a basket counts once, regardless of how many coupons it used.
    """
    tables = open_tables(spark, source)
    baskets = tables["member_transactions"].select(
        "transaction_id", "store_id", "channel", "total"
    )
    redemptions = (
        tables["coupons"]
        .where(has_status("redeemed"))
        .select(col("redeemed_transaction_id").alias("transaction_id"), "member_id")
        .join(baskets, "transaction_id")
    )
    # Each coupon is counted once at the basket level and once at the holder level.
    expanded = expand_grouping_levels(
        redemptions, {"basket": ["transaction_id", "total"], "holder": ["member_id"]}
    )
    is_holder_level = col("level") == "holder"
    store_channel_totals = (
        expanded.groupBy(*expanded.columns)
        .count()
        .groupBy("store_id", "channel")
        .agg(
            total("count", is_holder_level).alias("redemptions"),
            count("transaction_id").alias("baskets"),
            sum_money("total").alias("basket_value"),
            count("member_id").alias("redeeming_members"),
            total("count", is_holder_level & isnull("member_id")).alias(
                "anonymous_redemptions"
            ),
        )
    )
    return store_channel_totals.join(tables["stores"], "store_id", "left").select(
        "store_id", "channel", "store_name", "region", *store_channel_totals.columns[2:]
    )


def campaign_roi(spark: SparkSession, source: Source) -> DataFrame:
    """Rank campaigns by ROI on discount spend, including their start and end dates."""
    spend = col("spend").cast("double")
    roi = percent((col("revenue") - col("spend")).cast("double"), spend)
    return _campaign_costs(open_tables(spark, source)).select(
        "campaign_name",
        "start_date",
        "end_date",
        "redemptions",
        spend.alias("spend"),
        try_divide(spend, "discounts").alias("avg_discount"),
        col("revenue").cast("double").alias("revenue"),
        roi.alias("roi_pct"),
        rank().over(Window.orderBy(roi.desc())).alias("roi_rank"),
    )


def campaign_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate discount spend and revenue by campaign start month."""
    return (
        _campaign_costs(open_tables(spark, source))
        .groupBy(month_start("start_date").alias("start_month"))
        .agg(
            count("*").alias("campaigns"),
            *sum_columns("redemptions"),
            F.sum("spend").cast("double").alias("spend"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )


def rule_rankings(spark: SparkSession, source: Source) -> DataFrame:
    """Rank rules with issued coupons by redemption rate and by revenue.

    ``targeted_rank`` is the redemption rate rank among tier-targeted rules only.
    """
    is_targeted = isnotnull("target_tier")
    rate_order = [precise_ratio("redeemed", "issued").desc(), "rule_id"]
    rank_in_group = row_number().over(
        Window.partitionBy(is_targeted).orderBy(*rate_order)
    )
    return (
        campaign_effectiveness(spark, source)
        .select(
            "rule_id",
            "rule_name",
            "target_tier",
            col("total_issued").alias("issued"),
            col("total_redeemed").alias("redeemed"),
            "redemption_rate_pct",
            col("revenue_from_redeemed_transactions").alias("revenue"),
        )
        .where(col("issued") > 0)
        .withColumns(
            {
                "rate_rank": row_number().over(Window.orderBy(*rate_order)),
                "revenue_rank": row_number().over(
                    Window.orderBy(desc("revenue"), "rule_id")
                ),
                "targeted_rank": only(rank_in_group, is_targeted),
            }
        )
    )


def rewards_by_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Return redemption metrics and the most redeemed rule per tier and campaign.

    Anonymous coupons and those of unknown members are grouped under a null tier.
    """
    redeemed = col("redeemed")
    most_redeemed = F.min(only(struct(-redeemed, "rule_id", "redeemed"), redeemed > 0))
    tier_window = Window.partitionBy("tier").orderBy(redeemed.desc())
    return (
        _funnel_by_tier_and_rule(open_tables(spark, source))
        .groupBy("tier", "campaign_name")
        .agg(*sum_columns("issued", "redeemed"), most_redeemed.alias("top"))
        .select(
            "tier",
            "campaign_name",
            "issued",
            "redeemed",
            percent("redeemed", "issued").alias("redemption_rate_pct"),
            col("top.rule_id").alias("top_rule_id"),
            col("top.redeemed").alias("top_rule_redeemed"),
            rank().over(tier_window).alias("campaign_rank"),
        )
    )


def popular_rewards_by_tier(
    spark: SparkSession, source: Source, *, n: int = 5
) -> DataFrame:
    """Return the ``n`` most redeemed rules for each tier, across all campaigns."""
    rules = _funnel_by_tier_and_rule(open_tables(spark, source)).where(
        col("redeemed") > 0
    )
    return top_per_group(rules, ["tier"], [-col("redeemed"), "rule_id"], n).select(
        "tier", "place", "rule_id", "rule_name", "campaign_name", "issued", "redeemed"
    )


def coupon_liability(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the liability of unexpired, unused coupons per discount type, with expiry buckets.

    Fixed coupons are valued at face value, and percentage coupons at their percentage of the mean
    purchase amount. Other types have no estimate.
    """
    tables = open_tables(spark, source)
    outstanding = tables["coupons"].where(
        has_status("issued") & (col("expiry_date") >= as_of)
    )
    purchases = tables["member_transactions"].where(is_purchase())
    avg_purchase = purchases.agg(avg_money("total")).scalar()
    days_to_expiry = datediff("expiry_date", lit(as_of))
    face_value = total(col("discount_value").try_cast("decimal(16,6)")).cast("double")
    liability_by_type = {
        "fixed": col("face_value"),
        "percentage": col("outstanding")
        * col("avg_discount_value")
        / 100
        * avg_purchase,
    }
    return (
        join_coupon_rules(outstanding, tables)
        .groupBy("discount_type")
        .agg(
            count("*").alias("outstanding"),
            *count_by_band(
                days_to_expiry, {"expiring_30": 30, "expiring_60": 60}, "expiring_later"
            ),
            face_value.alias("face_value"),
            try_divide(face_value, count("discount_value")).alias("avg_discount_value"),
        )
        .withColumn("liability", look_up("discount_type", liability_by_type))
    )


def coupon_monthly_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the funnel, basket value and days to redemption per issue month and discount type."""
    month = month_start("issued_date").alias("issue_month")
    return _funnel_by(open_tables(spark, source), month, col("discount_type"))


def discount_type_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Return the all-time funnel, basket value and days to redemption per discount type."""
    return _funnel_by(open_tables(spark, source), col("discount_type"))


def _funnel_by(tables: Tables, *group_keys: Column) -> DataFrame:
    is_redeemed = has_status("redeemed")
    days_to_redeem = only(datediff("redeemed_date", "issued_date"), is_redeemed)
    return (
        join_coupon_rules(join_coupons_to_transactions(tables), tables)
        .groupBy(*group_keys)
        .agg(
            *coupon_funnel_aggregates(),
            percent(count_if(is_redeemed), count("*")).alias("redemption_rate_pct"),
            avg("discount_value").alias("avg_discount_value"),
            sum_money("total").alias("revenue"),
            avg_money("total").alias("avg_basket"),
            avg(days_to_redeem).alias("avg_days_to_redeem"),
        )
    )


def _funnel_by_tier_and_rule(tables: Tables) -> DataFrame:
    funnels = (
        tables["coupons"]
        .groupBy("member_id", "coupon_rule_id")
        .agg(*coupon_funnel_aggregates())
        .join(
            tables["loyalty_members"].select("member_id", "tier"), "member_id", "left"
        )
        .groupBy("tier", "coupon_rule_id")
        .agg(*sum_columns("issued", "redeemed"))
    )
    return join_coupon_rules(funnels, tables, "rule_name", "campaign_name")


def _campaign_costs(tables: Tables) -> DataFrame:
    """Return the date range and exact decimal spend and revenue of each campaign with coupons."""
    discount = only(coupon_discount(), isnotnull("basket_id"))
    return (
        join_coupon_rules(join_coupons_to_transactions(tables), tables, "campaign_name")
        .groupBy("campaign_name")
        .agg(
            F.min("issued_date").alias("start_date"),
            F.max("expiry_date").alias("end_date"),
            count("basket_id").alias("redemptions"),
            count(discount).alias("discounts"),
            total(discount).cast("decimal(30,10)").alias("spend"),
            sum_money("total").cast("decimal(22,2)").alias("revenue"),
        )
    )
