"""Data quality checks on the profiles.

Each check returns rows of ``check_name``, ``metric``, ``status`` and ``detail``. Shares are rounded
to one decimal before comparison, so that they match the values shown in the report.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    format_string,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    stddev_samp,
    struct,
    when,
)

from punchcard.functions import ColumnOrName
from punchcard.functions.arithmetic import (
    only,
    or_zero,
    percent,
    window_sum,
    ratio,
    rounded_percent,
    rounded_ratio,
    sum_columns,
    total,
)
from punchcard.programme import TIERS
from punchcard.quality.limits import Limits

ENTRY_TIER, TOP_TIER = TIERS[0], TIERS[-1]


def check_status(condition: Column, failure_status: str) -> Column:
    """Return 'PASS' if the condition is true, otherwise ``failure_status``."""
    return when(condition, "PASS").otherwise(failure_status)


def tier_split(tiers: DataFrame, limits: Limits) -> DataFrame:
    """Check that each tier's member share is within limits and smaller than the tier below."""
    with_share = tiers.withColumn(
        "share", rounded_percent("members", window_sum("members"))
    )
    shares = with_share.agg(
        *(or_zero(_metric_for_tier(tier, "share")).alias(tier) for tier in TIERS)
    )
    low, high = limits.tier_share
    in_range = (least(*TIERS) > low) & (greatest(*TIERS) < high)
    is_decreasing = least(
        *(col(lower) > col(higher) for lower, higher in pairwise(TIERS))
    )
    status = when(in_range, check_status(is_decreasing, "WARN")).otherwise("FAIL")
    detail = f"{ENTRY_TIER} holds %.1f%%; tiers should hold {low}%% to {high}%% and shrink upward"
    return _build_check_results(shares, tier_split=(col(ENTRY_TIER), status, detail))


def check_transaction_mix(sales: DataFrame, limits: Limits) -> DataFrame:
    """Check that the in-store share exceeds the online share and the return rate is in range."""
    columns = ("in_store", "online", "returns")
    shares = sales.agg(
        *(rounded_percent(F.sum(c), F.sum("transactions")).alias(c) for c in columns)
    )
    channel_gap = col("in_store") - col("online")
    return_share = col("returns")
    low, high = limits.return_share
    return _build_check_results(
        shares,
        channel_mix=(
            channel_gap,
            check_status(channel_gap > 0, "FAIL"),
            "in-store leads online by %.1f points",
        ),
        return_rate=(
            return_share,
            check_status(return_share.between(low, high), "FAIL"),
            f"returns are %.1f%% of transactions; expected {low}%% to {high}%%",
        ),
    )


def coupon_status(coupons: DataFrame, limits: Limits) -> DataFrame:
    """Check that the shares of redeemed and of expired coupons are each below the limit."""
    larger_share = rounded_percent(
        greatest(F.sum("redeemed"), F.sum("expired")), F.sum("issued")
    )
    share = col("share")
    max_share = limits.max_coupon_status_share
    detail = f"%.1f%% of coupons are all redeemed or all expired; expected under {max_share}%%"
    return _build_check_results(
        coupons.agg(larger_share.alias("share")),
        coupon_status=(share, check_status(share < max_share, "FAIL"), detail),
    )


def check_category_variation(categories: DataFrame, limits: Limits) -> DataFrame:
    """Check that category revenue is moderately concentrated and return rates vary by category."""
    revenue_share = rounded_percent("revenue_cents", window_sum("revenue_cents"))
    metrics = (
        categories.withColumn("share", only(revenue_share, col("sold_lines") > 0))
        .withColumn("place", row_number().over(Window.orderBy(desc("share"))))
        .agg(
            when(count("share") >= 3, total("share", col("place") <= 3)).alias(
                "top_three"
            ),
            _metric_range("share").alias("spread"),
            _metric_range(rounded_percent("returned_lines", "lines")).alias(
                "return_spread"
            ),
        )
    )
    top_three = or_zero("top_three")
    low, high = limits.top_three_category_share
    within_limits = top_three.between(low, high) & (
        col("spread") > limits.min_category_spread
    )
    return _build_check_results(
        metrics,
        category_concentration=(
            top_three,
            check_status(within_limits, "WARN"),
            f"the top three categories hold %.1f%%; expected {low}%% to {high}%%, unevenly",
        ),
        category_return_variance=_check_above_threshold(
            "return_spread",
            limits.min_category_return_spread,
            "WARN",
            "spread of return rates",
        ),
    )


def check_store_variation(sales: DataFrame, limits: Limits) -> DataFrame:
    """Check that net revenue varies by region and a high-volume store is a return rate outlier."""
    is_high_volume = col("transactions") >= limits.min_store_transactions
    return_pct_tenths = (rounded_percent("returns", "transactions") * 10).cast("bigint")
    regions = (
        sales.where("at_known_store")
        .groupBy("region", "store_id")
        .agg(*sum_columns("transactions", "returns", "net_cents"))
        .groupBy("region")
        .agg(
            *sum_columns("net_cents"),
            total("transactions", is_high_volume).alias("transactions"),
            total("returns", is_high_volume).alias("returns"),
            F.max(only(return_pct_tenths, is_high_volume)).alias("highest_tenths"),
        )
    )
    outlier_ratio = ratio(
        F.max("highest_tenths") * F.sum("transactions"), F.sum("returns") * 1000
    )
    revenue_range_pct = percent(_metric_range("net_cents"), avg("net_cents"))
    return _build_check_results(
        regions.agg(
            revenue_range_pct.alias("variance"), outlier_ratio.alias("multiple")
        ),
        regional_variance=_check_above_threshold(
            "variance",
            limits.min_regional_variance,
            "WARN",
            "range as a percentage of the mean",
        ),
        store_return_outliers=_check_above_threshold(
            "multiple",
            limits.min_store_outlier_multiple,
            "WARN",
            "top store against all stores",
        ),
    )


def campaign_variance(campaigns: DataFrame, limits: Limits) -> DataFrame:
    """Check that redemption rates vary across campaigns."""
    return _build_check_results(
        campaigns.agg(_metric_range("redemption_pct").alias("spread")),
        campaign_variance=_check_above_threshold(
            "spread", limits.min_campaign_spread, "WARN", "spread of redemption rates"
        ),
    )


def discount_types(types: DataFrame, limits: Limits) -> DataFrame:
    """Check that coupons use at least the minimum number of discount types."""
    type_count = col("count")
    min_types = limits.min_discount_types
    detail = f"%.0f discount types are in use; expected at least {min_types}"
    return _build_check_results(
        types.groupBy().count(),
        discount_types=(
            type_count,
            check_status(type_count >= min_types, "WARN"),
            detail,
        ),
    )


def csr_departments(departments: DataFrame, limits: Limits) -> DataFrame:
    """Check that enough CSR departments have activity and that their activity counts differ."""
    metrics = departments.agg(
        count("*").alias("count"), _metric_range("activities").alias("spread")
    )
    department_count = col("count")
    min_departments = limits.min_departments
    status = check_status(
        (department_count >= min_departments) & (col("spread") > 0), "WARN"
    )
    detail = f"%.0f departments have activities; expected at least {min_departments}, unequally busy"
    return _build_check_results(
        metrics, csr_departments=(department_count, status, detail)
    )


def check_tier_behaviour(tiers: DataFrame, limits: Limits) -> DataFrame:
    """Check that higher tiers spend, shop and opt in more, and that redemption rates vary."""
    redemption_pct = rounded_percent("coupons_redeemed", "coupons_issued")
    rates = tiers.select(
        "tier",
        rounded_ratio("spend_cents", "buyers", 0).alias("spend"),
        (rounded_ratio("transaction_count", "members", 1) * 10)
        .cast("bigint")
        .alias("tenths"),
        rounded_percent("email_opt_ins", "members").alias("opt_in"),
        only(redemption_pct, col("coupons_issued") > 0).alias("redemption"),
    )
    spend_by_tier = [or_zero(_metric_for_tier(tier, "spend")) for tier in TIERS]
    non_increasing_flags = [
        ((higher > 0) & (higher <= lower)).cast("int")
        for lower, higher in pairwise(spend_by_tier)
    ]
    entry_frequency_tenths = coalesce(_metric_for_tier(ENTRY_TIER, "tenths"), lit(10))
    opt_in_gap_expr = or_zero(_metric_for_tier(TOP_TIER, "opt_in")) - or_zero(
        _metric_for_tier(ENTRY_TIER, "opt_in")
    )
    metrics = rates.agg(
        sum(non_increasing_flags).alias("flat_steps"),
        ratio(_metric_for_tier(TOP_TIER, "tenths"), entry_frequency_tenths).alias(
            "multiple"
        ),
        opt_in_gap_expr.alias("lead"),
        _metric_range("redemption").alias("spread"),
    )
    spend_violations = col("flat_steps")
    frequency_ratio = col("multiple")
    opt_in_gap = col("lead")
    min_ratio = limits.min_frequency_multiple
    return _build_check_results(
        metrics,
        tier_spend=(
            spend_violations,
            check_status(spend_violations == 0, "FAIL"),
            "spend fails to rise at %.0f tier steps",
        ),
        tier_frequency=(
            frequency_ratio,
            check_status(frequency_ratio >= min_ratio, "FAIL"),
            f"{TOP_TIER} shops %.2f times as often as {ENTRY_TIER}; expected at least {min_ratio}",
        ),
        tier_opt_in=(
            opt_in_gap,
            check_status(opt_in_gap > 0, "FAIL"),
            f"{TOP_TIER} leads {ENTRY_TIER} in email opt-ins by %.1f points",
        ),
        tier_redemption=_check_above_threshold(
            "spread",
            limits.min_tier_redemption_spread,
            "WARN",
            "spread of redemption rates",
        ),
    )


def seasonality(sales: DataFrame, limits: Limits) -> DataFrame:
    """Check that the coefficient of variation of volume by calendar month exceeds the minimum."""
    dated_sales = sales.where(isnotnull("month_of_year"))
    monthly_totals = dated_sales.groupBy("month_of_year").agg(
        *sum_columns("transactions")
    )
    variation = percent(stddev_samp("transactions"), avg("transactions"))
    return _build_check_results(
        monthly_totals.agg(variation.alias("variation")),
        seasonality=_check_above_threshold(
            "variation",
            limits.min_seasonal_variation,
            "FAIL",
            "percent variation between months",
        ),
    )


def member_recency(tiers: DataFrame, limits: Limits) -> DataFrame:
    """Check that some active members are churn candidates but most have shopped recently."""
    recent_share = percent(F.sum("recent") + F.sum("cooling"), F.sum("active_members"))
    return _build_check_results(
        tiers.agg(*sum_columns("churn_candidates"), recent_share.alias("share")),
        churn_candidates=_check_above_threshold(
            "churn_candidates", 0, "FAIL", "active members long idle"
        ),
        member_recency=_check_above_threshold(
            "share",
            limits.min_recent_share,
            "FAIL",
            "percent of active members seen lately",
        ),
    )


def _build_check_results(
    metrics: DataFrame, **checks: tuple[Column, Column, str]
) -> DataFrame:
    """Expand a single row of metrics into one result row per check.

    Each check is a tuple of its metric, its status, and a format string describing the metric.
    """
    rows = (
        struct(
            lit(name).alias("check_name"),
            metric.cast("double").alias("metric"),
            status.alias("status"),
            format_string(detail, metric.cast("double")).alias("detail"),
        )
        for name, (metric, status, detail) in checks.items()
    )
    return metrics.select(inline(array(*rows)))


def _check_above_threshold(
    metric_name: str, threshold: float, failure_status: str, description: str
) -> tuple[Column, Column, str]:
    metric = col(metric_name)
    return (
        metric,
        check_status(metric > threshold, failure_status),
        f"{description}: %.2f; expected above {threshold}",
    )


def _metric_for_tier(tier: str, metric_name: str) -> Column:
    return F.max(only(metric_name, col("tier") == tier))


def _metric_range(metric: ColumnOrName) -> Column:
    return or_zero(F.max(metric) - F.min(metric))
