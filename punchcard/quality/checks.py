"""Data quality checks in independently runnable groups. Failures are returned, not raised."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from punchcard.functions.arithmetic import only
from punchcard.functions.codes import look_up
from punchcard.operators.relational import row_counts, union_all
from punchcard.programme import AS_OF
from punchcard.quality import profiles, verdicts
from punchcard.quality.limits import Limits
from punchcard.quality.verdicts import ENTRY_TIER, TOP_TIER, check_status
from punchcard.sources.storage import (
    Target,
    resolve_output_folder,
    save_tables,
    save_result,
    stage,
)
from punchcard.sources.tables import Source, open_tables

DEFAULT_LIMITS = Limits()


def census_checks(
    spark: SparkSession, source: Source, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Check table row counts and transaction date coverage against their expected ranges.

    A missing table is reported with zero rows and fails regardless of its expected range.
    """
    source_tables = open_tables(spark, source)
    tables = source_tables.missing_as_empty()
    in_range = {
        name: col("row_count").between(*expected_range)
        for name, expected_range in limits.row_ranges.items()
        if name in source_tables
    }
    counts = row_counts({name: tables[name] for name in limits.row_ranges}, "subject")
    counts = counts.withColumn(
        "status", check_status(look_up("subject", in_range, False), "FAIL")
    )

    first_date = F.min("transaction_date")
    last_date = F.max("transaction_date")
    covers_period = (first_date <= limits.first_date_by) & (
        last_date >= limits.last_date_from
    )
    date_range = tables["member_transactions"].agg(
        lit("date_range").alias("subject"),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        check_status(covers_period, "FAIL").alias("status"),
    )
    columns = ["subject", "row_count", "first_date", "last_date", "status"]
    return union_all([counts, date_range]).select(*columns)


def foreign_key_checks(
    spark: SparkSession, source: Source, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count orphan rows for each configured foreign key; any orphan fails that key's check."""
    orphans = profiles.orphan_counts(open_tables(spark, source), limits)
    return orphans.withColumn("status", check_status(col("orphan_rows") == 0, "FAIL"))


def null_rate_checks(
    spark: SparkSession, source: Source, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Check each key column's null rate and warn if it exceeds ``limits.max_null_share``."""
    null_counts = profiles.null_counts(open_tables(spark, source), limits)
    return null_counts.withColumn(
        "status", check_status(col("null_pct") <= limits.max_null_share, "WARN")
    )


def mix_checks(
    spark: SparkSession, source: Source, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Check that tiers, channels, returns and coupon statuses have plausible distributions."""
    tables = open_tables(spark, source)
    tier_counts = (
        tables["loyalty_members"].groupBy("tier").agg(count("*").alias("members"))
    )
    return _combine_results(
        verdicts.tier_split(tier_counts, limits),
        verdicts.check_transaction_mix(profiles.sales_profile(tables), limits),
        verdicts.coupon_status(profiles.coupon_profile(tables), limits),
    )


def product_store_checks(
    spark: SparkSession, source: Source, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Check that revenue and returns vary realistically across categories, regions and stores."""
    tables = open_tables(spark, source)
    return _combine_results(
        verdicts.check_category_variation(profiles.category_profile(tables), limits),
        verdicts.check_store_variation(profiles.sales_profile(tables), limits),
    )


def campaign_service_checks(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Check for variation across campaigns, discount types and service departments.

    Writes the supporting profiles: ``campaigns`` and ``discount_types`` with their redemption
    percentages, and ``departments`` with their activity counts and types.
    """
    tables = open_tables(spark, source)
    coupon_stats = stage(profiles.coupon_profile(tables))
    saved_profiles = save_tables(
        resolve_output_folder(spark, target, "campaign_service_checks"),
        campaigns=profiles.redemption_rate_by(coupon_stats, tables, "campaign_name"),
        discount_types=profiles.redemption_rate_by(
            coupon_stats, tables, "discount_type"
        ),
        departments=profiles.department_profile(tables),
    )
    return _combine_results(
        verdicts.campaign_variance(saved_profiles["campaigns"], limits),
        verdicts.discount_types(saved_profiles["discount_types"], limits),
        verdicts.csr_departments(saved_profiles["departments"], limits),
    )


def tier_checks(
    spark: SparkSession, source: Source, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Check that spend, visit frequency and opt-ins rise with tier, and redemption rates vary."""
    tier_stats = profiles.tier_behaviour(open_tables(spark, source), limits, AS_OF)
    return _combine_results(verdicts.check_tier_behaviour(tier_stats, limits))


def lifecycle_checks(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    limits: Limits = DEFAULT_LIMITS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Check that sales are seasonal, churn candidates exist and most members shopped recently.

    Writes ``member_recency``: active member counts per tier, bucketed by time since the last
    visit. The last bucket holds the churn candidates.
    """
    tables = open_tables(spark, source)
    recency_counts = profiles.tier_behaviour(tables, limits, as_of).select(
        "tier",
        "active_members",
        "never_shopped",
        "recent",
        "cooling",
        "churn_candidates",
    )
    return _combine_results(
        verdicts.seasonality(profiles.sales_profile(tables), limits),
        verdicts.member_recency(
            save_result(recency_counts, target, "member_recency"), limits
        ),
    )


def enrollment_timing_check(spark: SparkSession, source: Source) -> DataFrame:
    """Profile enrolment dates by tier and check the top tier's median precedes the entry tier's."""

    def get_median_date(tier: str) -> Column:
        return F.max(only("median_date", col("tier") == tier)).over(
            Window.partitionBy()
        )

    enrollment_stats = profiles.enrollment_profile(open_tables(spark, source))
    return enrollment_stats.withColumn(
        "status",
        check_status(get_median_date(TOP_TIER) < get_median_date(ENTRY_TIER), "WARN"),
    )


def _combine_results(*results: DataFrame) -> DataFrame:
    return union_all(results).drop("detail")
