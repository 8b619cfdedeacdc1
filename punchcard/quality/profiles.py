"""Small aggregate profiles that let several data quality checks share one table scan."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    month,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from punchcard.functions.arithmetic import percent, rounded_percent, sum_columns, total
from punchcard.functions.codes import (
    count_by_band,
    is_active_member,
    is_refund,
    is_sold_line,
)
from punchcard.functions.dates import days_since
from punchcard.functions.money import sum_cents
from punchcard.operators.joins import shuffle_hash_join, estimate_join_tasks
from punchcard.operators.relational import union_all
from punchcard.quality.limits import Limits
from punchcard.sources.schemas import ForeignKey, primary_key
from punchcard.sources.tables import Tables
from punchcard.summaries import (
    coupon_funnel_aggregates,
    with_coupon_counts,
    with_purchase_metrics,
    join_coupon_rules,
)


def null_counts(tables: Tables, limits: Limits) -> DataFrame:
    """Count rows and nulls for each key column in a single pass per table."""

    def build_column_stats(table: str, column: str) -> Column:
        return struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
        )

    counts = union_all(
        tables[table].agg(
            array(*(build_column_stats(table, column) for column in columns)).alias(
                "columns"
            )
        )
        for table, columns in limits.key_columns.items()
    )
    return counts.select(inline("columns")).withColumn(
        "null_pct", percent("null_count", "row_count")
    )


def orphan_counts(tables: Tables, limits: Limits) -> DataFrame:
    """Count child rows with no matching parent for each configured foreign key."""

    def count_orphans(fk: ForeignKey) -> DataFrame:
        child_keys = tables[fk.child].groupBy(fk.column).count()
        if fk in limits.optional_links:
            child_keys = child_keys.where(isnotnull(fk.column))
        parent_keys = tables[fk.parent].select(
            col(primary_key(fk.parent)).alias(fk.column)
        )
        if num_tasks := estimate_join_tasks(tables[fk.child], parent_keys):
            unmatched = shuffle_hash_join(
                child_keys, parent_keys, [fk.column], "left_anti", num_tasks
            )
        else:
            unmatched = child_keys.join(parent_keys, fk.column, "left_anti")
        return unmatched.agg(
            lit(fk.child).alias("child_table"),
            lit(fk.column).alias("child_column"),
            lit(fk.parent).alias("parent_table"),
            total("count").alias("orphan_rows"),
        )

    return union_all(map(count_orphans, limits.links))


def sales_profile(tables: Tables) -> DataFrame:
    """Aggregate transactions by store and month of year.

    ``at_known_store`` is false when the store id has no match in ``stores``.
    """
    stores = tables["stores"].select(
        "store_id", "region", lit(True).alias("at_known_store")
    )
    return (
        tables["member_transactions"]
        .groupBy("store_id", month("transaction_date").alias("month_of_year"))
        .agg(
            count("*").alias("transactions"),
            count_if(is_refund()).alias("returns"),
            count_if(col("channel") == "in-store").alias("in_store"),
            count_if(col("channel") == "online").alias("online"),
            sum_cents("total").alias("net_cents"),
        )
        .join(stores, "store_id", "left")
        .fillna(False, ["at_known_store"])
    )


def category_profile(tables: Tables) -> DataFrame:
    """Aggregate line counts, returns and revenue by the category recorded at the point of sale."""
    return (
        tables["transaction_items"]
        .groupBy("category")
        .agg(
            count("*").alias("lines"),
            count_if("is_return").alias("returned_lines"),
            count_if(is_sold_line()).alias("sold_lines"),
            sum_cents("line_total", is_sold_line()).alias("revenue_cents"),
        )
    )


def coupon_profile(tables: Tables) -> DataFrame:
    """Compute coupon funnel metrics per rule id, including ids missing from ``coupon_rules``."""
    return tables["coupons"].groupBy("coupon_rule_id").agg(*coupon_funnel_aggregates())


def redemption_rate_by(
    coupon_stats: DataFrame, tables: Tables, rule_column: str
) -> DataFrame:
    """Compute redemption percentages from a :func:`coupon_profile`, grouped by ``rule_column``."""
    return (
        join_coupon_rules(coupon_stats, tables, rule_column)
        .groupBy(rule_column)
        .agg(*sum_columns("issued", "redeemed"))
        .withColumn("redemption_pct", rounded_percent("redeemed", "issued"))
    )


def department_profile(tables: Tables) -> DataFrame:
    """Return the activity count and sorted distinct activity types for each department."""
    return (
        tables["csr_activities"]
        .groupBy("csr_id", "activity_type")
        .count()
        .join(tables["csr"].select("csr_id", "department"), "csr_id")
        .groupBy("department")
        .agg(
            F.sum("count").alias("activities"),
            sort_array(collect_set("activity_type")).alias("activity_types"),
        )
    )


def tier_behaviour(tables: Tables, limits: Limits, as_of: date) -> DataFrame:
    """Aggregate member counts, opt-ins, spend, coupon usage and active member recency by tier."""
    members = with_purchase_metrics(
        tables["loyalty_members"], tables["member_transactions"]
    )
    days_since_visit = when(is_active_member(), days_since("last_visit", as_of))
    recency_thresholds = {"recent": limits.recent_days, "cooling": limits.churn_days}
    return (
        with_coupon_counts(members, tables["coupons"])
        .groupBy("tier")
        .agg(
            count("*").alias("members"),
            count_if("opt_in_email").alias("email_opt_ins"),
            count_if("opt_in_sms").alias("sms_opt_ins"),
            count_if(col("purchase_count") > 0).alias("buyers"),
            *sum_columns(
                "transaction_count", "spend_cents", "coupons_issued", "coupons_redeemed"
            ),
            count_if(is_active_member()).alias("active_members"),
            count_if(is_active_member() & isnull("last_visit")).alias("never_shopped"),
            *count_by_band(days_since_visit, recency_thresholds, "churn_candidates"),
        )
    )


def enrollment_profile(tables: Tables) -> DataFrame:
    """Return each tier's earliest, latest and approximate median enrolment date."""
    return (
        tables["loyalty_members"]
        .where(isnotnull("enrollment_date"))
        .groupBy("tier")
        .agg(
            count("*").alias("members"),
            F.min("enrollment_date").alias("earliest_date"),
            F.max("enrollment_date").alias("latest_date"),
            percentile_approx("enrollment_date", 0.5, 20_000).alias("median_date"),
        )
    )
