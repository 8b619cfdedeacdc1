"""Programme-wide dashboard metrics built from multiple fact tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_format,
    desc,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from punchcard.functions.arithmetic import only, ratio, sum_columns, total
from punchcard.functions.codes import (
    count_by_band,
    is_active_member,
    is_activity,
    is_purchase,
)
from punchcard.functions.dates import in_year, shift_months
from punchcard.functions.money import (
    sum_cents,
    from_cents,
    mean_from_cents,
    avg_money,
    sum_money,
)
from punchcard.operators.relational import (
    semi_join,
    merge_on_groups,
    union_all,
    with_placeholder_row,
)
from punchcard.programme import AS_OF
from punchcard.sources.storage import Target, save_result, stage
from punchcard.sources.tables import Source, open_tables
from punchcard.summaries import with_points_metrics, with_purchase_metrics
from punchcard.views.activity import points_activity, transaction_history


def overview_dashboard(
    spark: SparkSession, source: Source, target: Target = None, *, top_members: int = 10
) -> DataFrame:
    """Build the overview's four KPI cards and four charts as ``(visual, label, value)`` rows.

    The dataset is written as ``overview_dashboard``, overwriting the previous refresh.
    """
    tables = open_tables(spark, source)
    members = tables["loyalty_members"]
    transactions = tables["member_transactions"]
    member_metrics = stage(
        with_points_metrics(
            with_purchase_metrics(members, transactions), tables["member_points"]
        ).select(
            "member_id",
            is_active_member().alias("is_active"),
            only("spend_cents", col("priced_purchases") > 0).alias("spend_cents"),
            "points_balance",
            "points_gained",
        )
    )
    member_kpis = member_metrics.agg(
        count_if("is_active").alias("active_members"),
        total("points_balance").alias("points_outstanding"),
        mean_from_cents("spend_cents").alias("avg_lifetime_spend"),
    )
    top_earners = member_metrics.orderBy(desc("points_gained"), "member_id").limit(
        top_members
    )
    visuals = [
        ("card", member_kpis.unpivot([], member_kpis.columns, "label", "value")),
        (
            "card",
            transactions.agg(lit("total_revenue"), sum_money("total", is_purchase())),
        ),
        ("members_by_tier", members.groupBy("tier").count()),
        ("transactions_by_channel", transactions.groupBy("channel").count()),
        (
            "enrollments",
            members.groupBy(date_format("enrollment_date", "yyyy-MM")).count(),
        ),
        ("top_members", top_earners.select("member_id", "points_gained")),
    ]
    dataset = union_all(
        df.toDF("label", "value").select(
            lit(visual).alias("visual"),
            col("label").cast("string"),
            col("value").cast("double"),
        )
        for visual, df in visuals
    )
    return save_result(dataset, target, "overview_dashboard")


def trailing_period_kpis(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the count, amount and average for five recent-activity KPIs.

    The KPIs are enrolments by source and transactions by tier over the trailing month, points by
    type over the trailing three months, this year's purchases and the trailing 30 days'
    transactions. Trailing periods have no upper bound, so rows dated after ``as_of`` are included.
    """
    tables = open_tables(spark, source)
    enrolments = (
        tables["loyalty_members"]
        .where(col("enrollment_date") >= shift_months(as_of, -1))
        .groupBy(
            lit("new_members").alias("question"),
            col("enrollment_source").alias("label"),
        )
        .agg(count("*").alias("row_count"))
    )
    abs_points = F.abs(col("points_amount").cast("bigint"))
    points = (
        points_activity(spark, tables)
        .where(col("activity_date") >= shift_months(as_of, -3))
        .groupBy(
            lit("points_by_type").alias("question"), col("activity_type").alias("label")
        )
        .agg(
            count("*").alias("row_count"),
            total(abs_points).cast("double").alias("amount"),
            avg(abs_points).alias("average"),
        )
    )
    return union_all(
        [
            _recent_sales_metrics(transaction_history(spark, tables), as_of),
            points,
            enrolments,
        ]
    )


def _recent_sales_metrics(transactions: DataFrame, as_of: date) -> DataFrame:
    """Compute the three transaction KPIs in a single scan of recent transactions."""
    transaction_date = col("transaction_date")
    month_ago = shift_months(as_of, -1)
    thirty_days_ago = as_of - timedelta(days=30)

    def build_kpi_key(kpi_name: str, label: Column, condition: Column) -> Column:
        return when(
            condition, struct(lit(kpi_name).alias("question"), label.alias("label"))
        )

    kpi_keys = array(
        build_kpi_key(
            "transactions_by_tier", col("member_tier"), transaction_date >= month_ago
        ),
        build_kpi_key(
            "revenue_this_year",
            lit("all"),
            is_purchase() & in_year(transaction_date, as_of.year),
        ),
        build_kpi_key("last_30_days", lit("all"), transaction_date >= thirty_days_ago),
    )
    kpi_rows = (
        transactions.where(
            transaction_date >= min(month_ago, thirty_days_ago, date(as_of.year, 1, 1))
        )
        .select(inline(kpi_keys), "transaction_date", "total")
        .where(isnotnull("question"))
    )
    for kpi_name in ("revenue_this_year", "last_30_days"):
        kpi_rows = with_placeholder_row(kpi_rows, question=kpi_name, label="all")
    return kpi_rows.groupBy("question", "label").agg(
        count(transaction_date).alias("row_count"),
        sum_money("total").alias("amount"),
        avg_money("total").alias("average"),
    )


def operations_report(
    spark: SparkSession,
    source: Source,
    *,
    high_value: float = 100.0,
    exception_types: Sequence[str] = ("tier_override", "coupon_adjust"),
) -> DataFrame:
    """Return one row of transaction, points and service totals, with a reported-balance histogram.

    Only rows whose member, store and representative exist are counted.
    """
    tables = open_tables(spark, source)

    def aggregate_for_known_members(
        events: DataFrame, **aggregates: Column
    ) -> DataFrame:
        per_member = events.groupBy("member_id").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        matched = semi_join(per_member, tables["loyalty_members"], "member_id")
        return matched.agg(*sum_columns(*aggregates))

    sales_totals = aggregate_for_known_members(
        semi_join(tables["member_transactions"], tables["stores"], "store_id"),
        transaction_count=count("*"),
        cents=sum_cents("total"),
        high_value_count=count_if(col("total") > high_value),
    ).withColumn("transaction_value", from_cents("cents"))
    service_totals = aggregate_for_known_members(
        semi_join(tables["csr_activities"], tables["csr"], "csr_id"),
        service_events=count("*"),
        exception_events=count_if(col("activity_type").isin(*exception_types)),
    )
    points_by_member = (
        tables["member_points"]
        .groupBy("member_id")
        .agg(
            total("points_amount", is_activity("earn")).alias("points_issued"),
            total("points_amount", is_activity("redeem")).alias("redeemed"),
            max_by("balance_after", "point_id").alias("points_float"),
        )
    )
    bands = {
        f"balance_to_{upper_bound}": upper_bound for upper_bound in (100, 500, 1000)
    }
    points_totals = semi_join(
        points_by_member, tables["loyalty_members"], "member_id"
    ).agg(
        *sum_columns("points_issued", "redeemed", "points_float"),
        *count_by_band("points_float", bands, "balance_over_1000"),
    )
    return merge_on_groups([sales_totals, service_totals, points_totals]).select(
        "transaction_count",
        "transaction_value",
        ratio("transaction_value", "transaction_count").alias("avg_value"),
        "high_value_count",
        "points_issued",
        F.abs("redeemed").alias("points_redeemed"),
        ratio("points_issued", "transaction_count").alias("points_per_transaction"),
        "service_events",
        "exception_events",
        "points_float",
        *bands,
        "balance_over_1000",
    )
