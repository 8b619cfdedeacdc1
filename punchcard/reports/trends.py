"""Monthly and quarterly trend reports for the loyalty programme."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lag,
    lit,
    max_by,
    months_between,
    row_number,
    sequence,
    struct,
)

from punchcard.functions.arithmetic import only, or_zero, ratio, sum_columns, total
from punchcard.functions.codes import (
    has_status,
    is_activity,
    is_purchase,
    is_refund,
    is_sold_line,
)
from punchcard.functions.dates import month_boundaries_since, month_start, period_start
from punchcard.functions.money import sum_cents, from_cents, sum_money
from punchcard.operators.relational import merge_on_groups
from punchcard.operators.timeline import fill_gaps
from punchcard.programme import AS_OF, POINT_VALUE
from punchcard.sources.tables import Source, open_tables
from punchcard.summaries import line_total_aggregates


def enrollment_cohorts(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return monthly buyer counts and cumulative revenue per member for each enrolment cohort.

    Only purchases from a member's enrolment date through ``as_of`` are included.
    """
    tables = open_tables(spark, source)
    day = col("transaction_date")
    cohort_keys = ["cohort_month", "months_since"]
    members = tables["loyalty_members"].where(col("enrollment_date") <= as_of)
    members = members.withColumn("cohort_month", month_start("enrollment_date"))
    sales = (
        tables["member_transactions"]
        .where(is_purchase() & (day <= as_of))
        .groupBy("member_id", day)
        .agg(count("*").alias("purchase_count"), sum_cents("total").alias("cents"))
        .join(members, "member_id")
        .where(day >= col("enrollment_date"))
        .withColumn(
            "months_since", months_between(month_start(day), "cohort_month").cast("int")
        )
        .groupBy(*cohort_keys)
        .agg(
            *sum_columns("purchase_count", "cents"),
            count_distinct("member_id").alias("buyers"),
        )
    )
    month_offsets = sequence(lit(0), month_boundaries_since("cohort_month", as_of))
    cumulative_cents = F.sum("cents").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        members.groupBy("cohort_month")
        .agg(count("*").alias("cohort_size"))
        .withColumn("months_since", explode(month_offsets))
        .join(sales, cohort_keys, "left")
        .fillna(0, sales.columns[2:])
        .select(
            *cohort_keys,
            "cohort_size",
            "purchase_count",
            "buyers",
            from_cents("cents").alias("revenue"),
            ratio("buyers", "cohort_size").alias("buyer_rate"),
            ratio(from_cents(cumulative_cents), "cohort_size").alias(
                "cumulative_revenue_per_member"
            ),
        )
    )


def points_liability_trend(
    spark: SparkSession, source: Source, *, point_value: float = POINT_VALUE
) -> DataFrame:
    """Return reported month-end outstanding points, liability and monthly change by tier.

    Each account contributes balance deltas only for months with ledger entries. A running sum then
    carries balances forward through inactive months, avoiding a row for every account and month.
    """
    tables = open_tables(spark, source)
    member_window, tier_window = (
        Window.partitionBy(key).orderBy("month") for key in ("member_id", "tier")
    )

    def compute_delta(value: Column) -> Column:
        return value.cast("bigint") - lag(value.cast("bigint"), default=0).over(
            member_window
        )

    balance = or_zero(max_by("balance_after", "point_id").over(member_window))
    monthly_deltas = (
        tables["member_points"]
        .dropna(subset=["member_id", "activity_date"])
        .groupBy("member_id", month_start("activity_date").alias("month"))
        .agg(F.max("point_id"), max_by("balance_after", "point_id"))
        .toDF("member_id", "month", "point_id", "balance_after")
        .withColumn("balance", balance)
        .withColumns(
            {
                "points": compute_delta(col("balance")),
                "holders": compute_delta(col("balance") > 0),
            }
        )
        .join(tables["loyalty_members"], "member_id", "left")
        .groupBy("month", "tier")
        .agg(*sum_columns("holders", "points"))
    )
    outstanding_points = or_zero(F.sum("points").over(tier_window))
    return fill_gaps(monthly_deltas, "month", "month", ["tier"]).select(
        "month",
        "tier",
        or_zero(F.sum("holders").over(tier_window)).alias("holders"),
        outstanding_points.alias("points"),
        (outstanding_points * point_value).alias("liability"),
        only(or_zero("points"), row_number().over(tier_window) > 1).alias(
            "points_change"
        ),
    )


def cross_department_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per quarter of store, merchandising, loyalty, marketing and service metrics.

    Records are assigned to a quarter by their own date, except line items, which use the
    transaction date. Records with a null date are excluded.
    """
    tables = open_tables(spark, source)

    def read_with_quarter(table_name: str, date_col: str) -> DataFrame:
        df = tables[table_name].where(isnotnull(date_col))
        return df.withColumn("quarter", period_start(date_col, "quarter"))

    def agg_by_quarter(df: DataFrame, **metrics: Column) -> DataFrame:
        return df.groupBy("quarter").agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )

    transactions = read_with_quarter("member_transactions", "transaction_date")
    category_sales = (
        tables["transaction_items"]
        .where(is_sold_line())
        .drop("category")
        .join(tables["sku_reference"].select("sku", "category"), "sku")
        .join(transactions.select("transaction_id", "quarter"), "transaction_id")
        .groupBy("quarter", "category")
        .agg(*line_total_aggregates())
    )
    top_seller = F.min(
        only(struct(-col("revenue_cents"), "category"), isnotnull("category"))
    )
    department_metrics = [
        agg_by_quarter(
            transactions,
            revenue=sum_money("total", is_purchase()),
            return_rate=ratio(count_if(is_refund()), count_if(is_purchase())),
        ),
        agg_by_quarter(
            category_sales,
            units_sold=total("units_sold"),
            top_category=top_seller["category"],
        ),
        agg_by_quarter(
            read_with_quarter("loyalty_members", "enrollment_date"),
            enrollments=count("*"),
        ),
        agg_by_quarter(
            read_with_quarter("member_points", "activity_date"),
            points_earned=total("points_amount", is_activity("earn")),
            points_redeemed=F.abs(total("points_amount", is_activity("redeem"))),
        ),
        agg_by_quarter(
            read_with_quarter("coupons", "issued_date"),
            coupons_issued=count("*"),
            redemption_rate=ratio(count_if(has_status("redeemed")), count("*")),
        ),
        agg_by_quarter(
            read_with_quarter("csr_activities", "activity_date"),
            service_events=count("*"),
        ),
    ]
    summary = merge_on_groups(department_metrics, ["quarter"]).fillna(0)
    return summary.withColumnRenamed("quarter", "quarter_start")
