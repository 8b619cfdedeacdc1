"""Campaign reports on store-level engagement and reactivation of dormant members."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    inline,
    isnotnull,
    isnull,
    struct,
    try_divide,
    when,
)

from punchcard.functions.arithmetic import only, ratio, sum_columns, total
from punchcard.functions.codes import has_status, is_purchase
from punchcard.functions.money import sum_cents, from_cents
from punchcard.operators.relational import semi_join, null_safe_left_join, union_all
from punchcard.programme import CHURN_DAYS
from punchcard.reports.stores import store_revenue_ranking
from punchcard.sources.tables import Source, open_tables
from punchcard.summaries import coupon_funnel_aggregates, join_coupon_rules


def campaign_store_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Return redemptions and the share of store members engaged, per store and campaign.

    Stores are ranked by revenue, and each has a row for every campaign. A basket counts once per
    campaign, and its buyer counts as engaged regardless of who held the coupon.
    """
    tables = open_tables(spark, source)
    redeemed = join_coupon_rules(
        tables["coupons"].where(has_status("redeemed")), tables, "campaign_name"
    )
    group_keys = ["store_id", "campaign_name"]
    engagement = (
        redeemed.groupBy(
            col("redeemed_transaction_id").alias("transaction_id"), "campaign_name"
        )
        .agg(count("*").alias("redemptions"))
        .join(tables["member_transactions"], "transaction_id")
        .groupBy(*group_keys, "member_id")
        .agg(
            *sum_columns("redemptions"),
            count("*").alias("baskets"),
            sum_cents("total").alias("cents"),
        )
        .groupBy(*group_keys)
        .agg(
            *sum_columns("redemptions", "baskets", "cents"),
            count("member_id").alias("engaged"),
        )
    )
    campaigns = (
        tables["coupon_rules"].agg(collect_set(struct("campaign_name"))).scalar()
    )
    stores = store_revenue_ranking(spark, tables).withColumn("campaigns", campaigns)
    return (
        null_safe_left_join(
            stores.select("*", inline("campaigns")), engagement, group_keys
        )
        .fillna(0, engagement.columns[2:])
        .select(
            *group_keys,
            col("revenue_rank").alias("store_rank"),
            "redemptions",
            "baskets",
            from_cents("cents").alias("basket_value"),
            col("unique_members").alias("store_members"),
            col("engaged").alias("engaged_members"),
            ratio("engaged", "unique_members").alias("engagement_rate"),
        )
    )


def campaign_reactivation(
    spark: SparkSession, source: Source, *, dormant_days: int = CHURN_DAYS
) -> DataFrame:
    """Return each campaign's coupon response rate for dormant, recent and new members.

    The segment is based on the holder's last visit before the coupon was issued. Any purchase from
    the issue date through the expiry date counts as a response, even if the coupon was not used.
    """
    tables = open_tables(spark, source)
    complete_coupons = tables["coupons"].dropna(
        subset=["member_id", "issued_date", "expiry_date"]
    )
    daily_coupons = (
        join_coupon_rules(complete_coupons, tables, "campaign_name")
        .groupBy(
            "member_id", col("issued_date").alias("day"), "expiry_date", "campaign_name"
        )
        .agg(*coupon_funnel_aggregates())
    )
    daily_visits = (
        tables["member_transactions"]
        .dropna(subset=["member_id", "transaction_date"])
        .groupBy("member_id", col("transaction_date").alias("day"))
        .agg(bool_or(is_purchase()).alias("bought"))
    )
    # Both inputs are aggregated by day, which bounds window partitions even for very active members.
    lookback_window = Window.partitionBy("member_id").orderBy("day", isnull("issued"))
    lookahead_window = Window.partitionBy("member_id").orderBy(desc("day"))
    idle_days = datediff(
        "day", F.max(only("day", isnull("issued"))).over(lookback_window)
    )
    next_purchase = F.min(only("day", col("bought"))).over(lookahead_window)
    segment = when(idle_days.isNull(), "new").when(idle_days > dormant_days, "dormant")
    has_response = col("next_purchase") <= col("expiry_date")
    timeline = union_all([daily_coupons, daily_visits]).withColumns(
        {"segment": segment.otherwise("recent"), "next_purchase": next_purchase}
    )
    member_responses = (
        timeline.where(isnotnull("issued"))
        .groupBy("member_id", "campaign_name", "segment")
        .agg(
            *sum_columns("issued", "redeemed"),
            total("issued", has_response).alias("answered"),
            total(col("issued") * datediff("next_purchase", "day"), has_response).alias(
                "days"
            ),
        )
    )
    return (
        semi_join(member_responses, tables["loyalty_members"], "member_id")
        .groupBy("campaign_name", "segment")
        .agg(
            *sum_columns("issued", "redeemed", "answered"),
            count("*").alias("members"),
            count_if(col("answered") > 0).alias("answering_members"),
            ratio(F.sum("answered"), F.sum("issued")).alias("response_rate"),
            try_divide(F.sum("days"), F.sum("answered")).alias("avg_days_to_purchase"),
        )
    )
