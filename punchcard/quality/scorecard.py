"""Run all 23 data quality checks, with a status per block and advice for warnings and failures."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    format_string,
    lit,
    sort_array,
    when,
)

from punchcard.functions.arithmetic import only
from punchcard.operators.relational import union_all
from punchcard.programme import AS_OF
from punchcard.quality import checks, profiles, verdicts
from punchcard.quality.advice import ADVICE, DEFAULT_ADVICE, Advice
from punchcard.quality.checks import DEFAULT_LIMITS
from punchcard.quality.limits import Limits
from punchcard.quality.verdicts import ENTRY_TIER, TOP_TIER
from punchcard.sources.literals import literal_table
from punchcard.sources.storage import (
    Target,
    child,
    resolve_output_folder,
    save,
    save_tables,
)
from punchcard.sources.tables import Source, Tables, open_tables


def quality_scorecard(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    limits: Limits = DEFAULT_LIMITS,
    as_of: date = AS_OF,
    advice: Mapping[str, Advice] = ADVICE,
) -> DataFrame:
    """Run every check and return status counts per block and overall.

    Writes the underlying ``profiles``, the 23 ``results``, and ``diagnostics`` for each warning or
    failure. A missing table fails the row count check and is treated as empty by the other checks.
    """
    output_folder = resolve_output_folder(spark, target, "quality_scorecard")
    results = check_results(
        open_tables(spark, source), child(output_folder, "profiles"), limits, as_of
    )
    results = save(results.coalesce(1), child(output_folder, "results"))
    save(diagnostics(results, advice), child(output_folder, "diagnostics"))
    return summarise(results)


def check_results(
    source_tables: Tables, output_folder: str, limits: Limits, as_of: date
) -> DataFrame:
    """Return a row per check: ``block``, ``check_name``, ``metric``, ``status`` and ``detail``.

    Profiles are computed concurrently and written to ``output_folder``. The checks are then
    evaluated against the saved profiles.
    """
    spark = source_tables.spark
    tables = source_tables.missing_as_empty()
    saved_profiles = save_tables(
        output_folder,
        tiers=profiles.tier_behaviour(tables, limits, as_of),
        links=checks.foreign_key_checks(spark, tables, limits=limits),
        census=checks.census_checks(spark, source_tables, limits=limits),
        nulls=checks.null_rate_checks(spark, tables, limits=limits),
        sales=profiles.sales_profile(tables),
        categories=profiles.category_profile(tables),
        coupons=profiles.coupon_profile(tables),
        departments=profiles.department_profile(tables),
        enrollment=checks.enrollment_timing_check(spark, tables),
    )
    campaigns = profiles.redemption_rate_by(
        saved_profiles["coupons"], tables, "campaign_name"
    )
    discount_types = profiles.redemption_rate_by(
        saved_profiles["coupons"], tables, "discount_type"
    )
    is_date_range = col("subject") == "date_range"
    results_by_block = {
        "Census": [
            _summarise_check(
                "row_counts",
                saved_profiles["census"].where(~is_date_range),
                "subject",
                "row_count",
            ),
            _summarise_check(
                "date_range",
                saved_profiles["census"].where(is_date_range),
                "first_date",
                "last_date",
            ),
            _summarise_check(
                "foreign_keys",
                saved_profiles["links"],
                "child_table",
                "child_column",
                "orphan_rows",
            ),
            _summarise_check(
                "null_rates",
                saved_profiles["nulls"],
                "table_name",
                "column_name",
                "null_count",
            ),
        ],
        "Distributions": [
            verdicts.tier_split(saved_profiles["tiers"], limits),
            verdicts.check_transaction_mix(saved_profiles["sales"], limits),
            verdicts.coupon_status(saved_profiles["coupons"], limits),
            verdicts.check_category_variation(saved_profiles["categories"], limits),
            verdicts.check_store_variation(saved_profiles["sales"], limits),
            verdicts.campaign_variance(campaigns, limits),
            verdicts.discount_types(discount_types, limits),
            verdicts.csr_departments(saved_profiles["departments"], limits),
        ],
        "Logic": [
            verdicts.check_tier_behaviour(saved_profiles["tiers"], limits),
            verdicts.seasonality(saved_profiles["sales"], limits),
            verdicts.member_recency(saved_profiles["tiers"], limits),
            _check_enrollment_timing(saved_profiles["enrollment"]),
        ],
    }
    return union_all(
        union_all(results).select(lit(block).alias("block"), "*")
        for block, results in results_by_block.items()
    )


def summarise(results: DataFrame) -> DataFrame:
    """Return status counts and the worst status for each block, plus an 'Overall' row.

    ``results`` may include custom checks.
    """
    status = col("status")
    return (
        results.withColumn("block", explode(array("block", lit("Overall"))))
        .groupBy("block")
        .agg(
            count_if(status == "PASS").alias("passed"),
            count_if(status == "WARN").alias("warned"),
            count_if(status == "FAIL").alias("failed"),
            _worst_status().alias("status"),
        )
    )


def diagnostics(results: DataFrame, advice: Mapping[str, Advice] = ADVICE) -> DataFrame:
    """Return each warning or failure with its ``likely_cause`` and ``remedy``."""
    advice_lookup = literal_table(
        results.sparkSession,
        [(check_name, *entry) for check_name, entry in advice.items()],
        "check_name string, likely_cause string, remedy string",
    )
    issues = results.where(col("status") != "PASS")
    return issues.join(advice_lookup, "check_name", "left").fillna(
        DEFAULT_ADVICE._asdict()
    )


def _worst_status() -> Column:
    status = col("status")
    return (
        when(bool_or(status == "FAIL"), "FAIL")
        .when(bool_or(status == "WARN"), "WARN")
        .otherwise("PASS")
    )


def _summarise_check(
    check_name: str, results: DataFrame, *detail_columns: str
) -> DataFrame:
    """Aggregate a check's results per table, foreign key or column into a single row.

    The metric is the number of result rows that did not pass.
    """
    issue = only(concat_ws(" ", *detail_columns), col("status") != "PASS")
    issue_summary = array_join(sort_array(collect_list(issue)), "; ")
    detail = when(count(issue) == 0, "all as expected")
    return results.agg(
        lit(check_name).alias("check_name"),
        count(issue).cast("double").alias("metric"),
        _worst_status().alias("status"),
        detail.otherwise(concat(lit("not as expected: "), issue_summary)).alias(
            "detail"
        ),
    )


def _check_enrollment_timing(enrollment_stats: DataFrame) -> DataFrame:
    entry_median, top_median = (
        F.max(only("median_date", col("tier") == t)) for t in (ENTRY_TIER, TOP_TIER)
    )
    detail_template = f"median enrolment of {TOP_TIER} is %s and of {ENTRY_TIER} %s"
    return enrollment_stats.agg(
        lit("enrollment_timing").alias("check_name"),
        datediff(entry_median, top_median).cast("double").alias("metric"),
        coalesce(F.max("status"), lit("WARN")).alias("status"),
        format_string(
            detail_template, top_median.cast("string"), entry_median.cast("string")
        ).alias("detail"),
    )
