"""Member profile, engagement, retention and churn reports."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    when,
)

from punchcard.functions.arithmetic import (
    only,
    percent,
    window_sum,
    ratio,
    rounded_percent,
    share,
    total,
)
from punchcard.functions.codes import (
    band,
    count_by_band,
    is_active_member,
    is_activity,
    is_purchase,
    look_up,
)
from punchcard.functions.dates import (
    days_since,
    in_year,
    month_boundaries_since,
    month_start,
    period_start,
)
from punchcard.functions.money import from_cents, mean_from_cents
from punchcard.functions.text import normalize_text, full_name
from punchcard.operators.edit_distance import edit_distance_join
from punchcard.operators.ordered import row_number, prefix_scan, top_per_group
from punchcard.operators.relational import (
    expand_grouping_levels,
    semi_join,
    rollup_levels,
    with_placeholder_row,
)
from punchcard.operators.timeline import fill_gaps
from punchcard.programme import AS_OF, CHURN_DAYS, NEVER_PURCHASED_DAYS, TIER_TARGET_PCT
from punchcard.sources.storage import stage
from punchcard.sources.tables import Source, Tables, open_tables
from punchcard.summaries import (
    spend_or_zero,
    with_coupon_counts,
    with_points_metrics,
    with_purchase_metrics,
)

# Maximum days of inactivity for each churn-risk band. Members above the last threshold are 'Lapsed'.
CHURN_BANDS = {"Active": 90, "Watch": 180, "At Risk": 365}


def tier_profile(
    spark: SparkSession,
    source: Source,
    *,
    targets: Mapping[str, float] = TIER_TARGET_PCT,
) -> DataFrame:
    """Return the count, spend, engagement and marketing opt-ins of active members by tier.

    ``share_pct`` is the tier's actual share of active members; ``target_pct`` is its planned share.
    """
    tables = open_tables(spark, source)
    members = with_points_metrics(_active_shoppers(tables), tables["member_points"])
    email_opt_in, sms_opt_in = (
        col(flag).eqNullSafe(True) for flag in ("opt_in_email", "opt_in_sms")
    )
    member_count = count("*")
    return (
        with_coupon_counts(members, tables["coupons"])
        .groupBy("tier")
        .agg(
            member_count.alias("members"),
            rounded_percent(member_count, window_sum(member_count))
            .cast("double")
            .alias("share_pct"),
            look_up("tier", targets).cast("double").alias("target_pct"),
            mean_from_cents("spend_cents").alias("avg_spend"),
            avg("transaction_count").alias("avg_transactions"),
            avg("points_balance").alias("avg_points"),
            avg(percent("coupons_redeemed", "coupons_issued")).alias(
                "avg_redemption_pct"
            ),
            count_if(email_opt_in).alias("email_members"),
            count_if(sms_opt_in).alias("sms_members"),
            count_if(email_opt_in & sms_opt_in).alias("both_members"),
            count_if(~email_opt_in & ~sms_opt_in).alias("neither_members"),
        )
    )


def member_leaderboards(
    spark: SparkSession, source: Source, *, size: int = 20, as_of: date = AS_OF
) -> DataFrame:
    """Rank top members by spend, Platinum spend, points balance, points earned and status changes.

    The first three leaderboards include only active members. Status changes are counted for the
    year of ``as_of``. Ties are broken by ascending member id.
    """
    tables = open_tables(spark, source)
    status_changes = (
        tables["csr_activities"]
        .where(is_activity("status_change") & in_year("activity_date", as_of.year))
        .groupBy("member_id")
        .agg(count("*").alias("status_changes"))
    )
    members = with_purchase_metrics(
        tables["loyalty_members"], tables["member_transactions"]
    )
    members = with_points_metrics(members, tables["member_points"]).join(
        status_changes, "member_id", "left"
    )

    is_active = is_active_member()
    score_exprs = {
        "spend": only(spend_or_zero(), is_active),
        "platinum_spend": only(
            spend_or_zero(), is_active & (col("tier") == "Platinum")
        ),
        "points_balance": only("points_balance", is_active),
        "points_earned": col("points_gained"),
        "status_changes": col("status_changes"),
    }
    scores = members.withColumns({"full_name": full_name(), **score_exprs}).unpivot(
        ["member_id", "full_name", "tier"], list(score_exprs), "board", "score"
    )
    non_null_scores = scores.where(isnotnull("score"))
    return top_per_group(
        non_null_scores, ["board"], [-col("score"), "member_id"], size
    ).select("board", "place", "member_id", "full_name", "tier", "score")


def churn_risk_list(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    idle_days: int = CHURN_DAYS,
) -> DataFrame:
    """Return active members idle for more than ``idle_days``, including those with no purchases.

    ``priority`` is a global outreach rank, ordered by descending lifetime spend.
    """
    tables = open_tables(spark, source)
    at_risk = _active_shoppers(tables).where(_idle_days(as_of) > idle_days)
    at_risk_profiles = with_points_metrics(at_risk, tables["member_points"]).select(
        "member_id",
        full_name().alias("full_name"),
        "tier",
        from_cents("spend_cents").alias("total_spend"),
        col("last_visit").alias("last_purchase_date"),
        _idle_days(as_of).alias("days_since_last_purchase"),
        "points_balance",
    )
    return prefix_scan(
        stage(at_risk_profiles),
        [],
        [-col("total_spend"), "member_id"],
        priority=row_number(),
    )


def churn_segments(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    bands: Mapping[str, int] = CHURN_BANDS,
) -> DataFrame:
    """Return the count and lifetime spend of active members by tier and churn-risk band."""
    return (
        _active_shoppers(open_tables(spark, source))
        .groupBy("tier", band(_idle_days(as_of), bands, "Lapsed").alias("band"))
        .agg(
            count("*").alias("members"),
            share(count("*"), "tier").alias("tier_share_pct"),
            from_cents(total("spend_cents")).alias("total_spend"),
        )
    )


def enrollment_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return gap-filled monthly and cumulative enrolments by tier and enrolment source."""
    group_keys = ["tier", "enrollment_source"]
    monthly = (
        open_tables(spark, source)["loyalty_members"]
        .where(isnotnull("enrollment_date"))
        .groupBy(*group_keys, month_start("enrollment_date").alias("month"))
        .agg(count("*").alias("enrollments"))
    )
    running_total = F.sum("enrollments").over(
        Window.partitionBy(*group_keys).orderBy("month")
    )
    filled = fill_gaps(monthly, "month", "month", group_keys).fillna(0)
    return filled.withColumn("cumulative_enrollments", running_total)


def member_insights_report(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return outstanding points, enrolment growth and visit recency of active members by tier.

    Growth compares the calendar year of ``as_of``, even if incomplete, with the previous year.
    """
    tables = open_tables(spark, source)
    days_since_visit = days_since("last_visit", as_of)
    current_year_count, previous_year_count = (
        count_if(in_year("enrollment_date", year))
        for year in (as_of.year, as_of.year - 1)
    )
    return (
        with_points_metrics(_active_shoppers(tables), tables["member_points"])
        .groupBy("tier")
        .agg(
            count("*").alias("active_members"),
            F.sum("points_balance").alias("points_outstanding"),
            ratio(current_year_count - previous_year_count, previous_year_count).alias(
                "enrollment_growth"
            ),
            avg(days_since_visit).alias("avg_days_since_visit"),
            *count_by_band(
                days_since_visit,
                {f"within_{days}": days for days in (30, 60, 90)},
                "over_90",
            ),
            count_if(days_since_visit.isNull()).alias("never_visited"),
        )
    )


def member_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Count total, new, reactivated and retained buyers per quarter.

    Reactivated buyers return after a gap; retained buyers purchase again in the next quarter.
    Retention is null for the latest quarter because there is no data for the next one yet.
    """
    quarter = col("quarter_start")

    def has_purchase_at_offset(month_offset: int) -> Column:
        return array_contains("quarters", add_months(quarter, month_offset))

    is_new = quarter == array_min("quarters")
    has_next_quarter = quarter < F.max(quarter).over(Window.partitionBy())
    return (
        open_tables(spark, source)["member_transactions"]
        .where(is_purchase() & isnotnull("member_id"))
        .groupBy("member_id")
        # The set is bounded at four entries per year, regardless of purchase volume.
        .agg(collect_set(period_start("transaction_date", "quarter")).alias("quarters"))
        .withColumn("quarter_start", explode("quarters"))
        .groupBy(quarter)
        .agg(
            count("*").alias("buyers"),
            count_if(is_new).alias("new_buyers"),
            count_if(~is_new & ~has_purchase_at_offset(-3)).alias("reactivated_buyers"),
            when(has_next_quarter, count_if(has_purchase_at_offset(3))).alias(
                "retained_buyers"
            ),
        )
        .withColumn("retention_rate", col("retained_buyers") / col("buyers"))
    )


def lookup_name() -> Column:
    """Return the normalized first and last name for matching, or null if either is missing."""
    return concat(normalize_text("first_name"), lit(" "), normalize_text("last_name"))


def member_lookup(
    spark: SparkSession,
    source: Source,
    requests: DataFrame,
    *,
    as_of: date = AS_OF,
    max_distance: int = 0,
) -> DataFrame:
    """Return the customer service profile of each requested member, with unmasked contact details.

    ``requests`` must have a ``member_id`` column or, failing that, a case-insensitive
    ``lookup_name`` column. A name matches all members with that name or with a name within an
    edit distance of ``max_distance``.
    """
    tables = open_tables(spark, source)
    members = tables["loyalty_members"].withColumn("lookup_name", lookup_name())
    if "member_id" in requests.columns:
        matched = semi_join(members, requests, "member_id")
    else:
        search_names = requests.select(lower("lookup_name").alias("lookup_name"))
        if max_distance:
            member_names = members.select("lookup_name").toDF("text")
            fuzzy_matches = edit_distance_join(
                search_names.toDF("text"), member_names, max_distance
            )
            search_names = fuzzy_matches.select(col("other").alias("lookup_name"))
        matched = semi_join(members, stage(search_names.distinct()), "lookup_name")
    # Stage the matches so Spark knows their size and can broadcast a small result,
    # which avoids shuffling the fact tables.
    matched = stage(matched)

    transactions = semi_join(tables["member_transactions"], matched, "member_id")
    points = semi_join(tables["member_points"], matched, "member_id")
    return with_points_metrics(
        with_purchase_metrics(matched, transactions, preferred_channel=True), points
    ).select(
        "member_id",
        "lookup_name",
        "tier",
        "email",
        "phone",
        "opt_in_email",
        "opt_in_sms",
        month_boundaries_since("enrollment_date", as_of).alias("tenure_months"),
        "points_balance",
        spend_or_zero().alias("total_spend"),
        days_since("last_visit", as_of).alias("days_since_visit"),
        "preferred_channel",
    )


def engagement_score_trend(
    spark: SparkSession, source: Source, scores: DataFrame
) -> DataFrame:
    """Return the mean engagement score of active members, by month of last visit and overall.

    ``scores`` has one ``score`` per ``member_id``. Members without a score are counted but excluded
    from the mean.
    """
    members = (
        _active_shoppers(open_tables(spark, source))
        .join(scores.select("member_id", "score"), "member_id", "left")
        .select(
            "member_id", "score", month_start("last_visit").alias("last_visit_month")
        )
    )
    return (
        with_placeholder_row(
            expand_grouping_levels(members, rollup_levels(month="last_visit_month")),
            level="all",
        )
        .groupBy("level", "last_visit_month")
        .agg(count("member_id").alias("members"), avg("score").alias("avg_score"))
    )


def _active_shoppers(tables: Tables) -> DataFrame:
    active_members = tables["loyalty_members"].where(is_active_member())
    return with_purchase_metrics(active_members, tables["member_transactions"])


def _idle_days(as_of: date) -> Column:
    return coalesce(days_since("last_visit", as_of), lit(NEVER_PURCHASED_DAYS))
