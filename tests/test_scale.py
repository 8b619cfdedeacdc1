"""Tests for the query plan properties that let jobs scale to large, skewed data."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, spark_partition_id, when

from punchcard import CatalogTables, FolderTables
from punchcard.definitions import get_sql_definition
from punchcard.jobs import discover_jobs
from punchcard.operators.joins import skew_join
from punchcard.plans.load import load_into_catalog
from punchcard.questions.pack import answer_question
from punchcard.views.members import member_summary
from punchcard.views.publish import publish_views
from tests.support import assert_matches_sql, get_physical_plan, to_sorted_tuples

JOBS = discover_jobs()


def get_scanned_columns(df):
    """Map each table scanned in the physical plan to the columns read from it."""
    scans = re.findall(
        r"FileScan parquet \[(.*?)\].*?/(\w+)\.parquet", get_physical_plan(df)
    )
    return {table: set(re.findall(r"(\w+)#", columns)) for columns, table in scans}


@pytest.fixture
def session(spread_out):
    spread_out.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return spread_out


@pytest.mark.parametrize(
    "name",
    [
        "churn_risk_list",
        "member_audit_timeline",
        "points_running_balance",
        "expire_points",
        "cross_sell_affinity",
        "issue_campaign_coupons",
        "tag_question_terms",
        "category_brand_scorecard",
        "geography_measures",
    ],
)
def test_results_match_sql_without_broadcasts_and_with_many_partitions(
    session, awkward_dir, name
):
    assert_matches_sql(
        JOBS[name](session, awkward_dir), get_sql_definition(JOBS[name]), awkward_dir
    )


@pytest.mark.parametrize(
    "name, table, key",
    [
        ("product_popularity", "transaction_items", "transaction_id"),
        ("campaign_effectiveness", "coupons", "redeemed_transaction_id"),
    ],
)
def test_aqe_splits_skewed_join_partition(session, data_dir, name, table, key):
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    tables = FolderTables(session, data_dir / "sf0.1")
    df = tables[table].repartition(4)
    skewed_key = when(col(df.columns[0]) % 3 == 0, 1).otherwise(col(key))
    result = JOBS[name](
        session, tables.replacing(**{table: df.withColumn(key, skewed_key)})
    )
    result.toArrow()
    assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize("how, busy", [("inner", 7), ("left", 7), ("left", None)])
def test_skew_join_balances_hot_or_null_key_across_partitions_at_any_size(
    session, how, busy
):
    member_id = when(col("id") % 3 == 0, busy).otherwise(col("id") % 5000)
    events = session.range(60_000).withColumn("member_id", member_id)
    members = session.range(4000).selectExpr("id AS member_id", "-id AS label")
    joined = skew_join(events, members, "member_id", "id", how)
    partition_sizes = [
        row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / 8
    assert to_sorted_tuples(joined) == to_sorted_tuples(
        events.join(members, "member_id", how)
    )


@pytest.mark.parametrize(
    "name", ["transaction_history", "points_activity", "coupon_activity", "audit_trail"]
)
def test_event_views_salt_member_join_key_and_match_sql(session, data_dir, name):
    view = JOBS[name](session, data_dir / "sf0.01")
    assert re.search(r"hashpartitioning\(member_id#\w+, _salt", get_physical_plan(view))
    assert_matches_sql(view, get_sql_definition(JOBS[name]), data_dir / "sf0.01")


def test_transaction_measures_share_one_aggregation(session, awkward_dir):
    measure_names = (
        "total_revenue unique_transacting_members churn_risk_members avg_lifetime_spend"
    )
    plan = get_physical_plan(
        JOBS["measure_query"](session, awkward_dir, measures=measure_names.split())
    )
    assert (
        plan.count("member_transactions.parquet")
        == plan.count("loyalty_members.parquet")
        == 1
    )


def test_member_summary_shuffles_each_table_once_and_prunes_columns(
    session, awkward_dir
):
    summary = member_summary(session, awkward_dir)
    assert get_physical_plan(summary).count("Exchange") == 3
    assert get_scanned_columns(summary)["member_points"] == {
        "member_id",
        "points_amount",
    }


def test_points_flow_aggregates_by_member_before_join(session, awkward_dir):
    _, join_subplan = get_physical_plan(
        JOBS["points_flow"](session, awkward_dir)
    ).split("Join", 1)
    assert "partial_count" in join_subplan


def test_queries_on_wide_views_prune_fact_tables_and_push_down_filters(
    session, awkward_dir
):
    publish_views(session, awkward_dir)
    count_df = answer_question(session, "active_members_in_tier")
    assert get_scanned_columns(count_df) == {
        "loyalty_members": {"member_status", "tier"}
    }
    assert "EqualTo(tier,Gold)" in get_physical_plan(count_df)
    revenue_plan = get_physical_plan(answer_question(session, "revenue_this_year"))
    assert "GreaterThanOrEqual(transaction_date,2026-01-01)" in revenue_plan


@pytest.mark.parametrize("name", ["declining_categories", "cross_fact_measures"])
def test_date_filter_is_pushed_down_to_line_items_as_id_range(session, data_dir, name):
    plan = get_physical_plan(JOBS[name](session, data_dir / "sf0.01"))
    (items_scan,) = [
        line for line in plan.splitlines() if "transaction_items.parquet" in line
    ]
    assert "GreaterThanOrEqual(transaction_id," in items_scan


def test_bucketed_transactions_join_line_items_without_shuffle(session, awkward_dir):
    session.sql("CREATE DATABASE IF NOT EXISTS bucketed")
    table_names = ["sku_reference", "member_transactions", "transaction_items"]
    load_into_catalog(
        session, awkward_dir, database="bucketed", tables=table_names, buckets=4
    )
    job = JOBS["product_popularity"]
    result = job(session, CatalogTables(session, "bucketed"))
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*transaction_id", get_physical_plan(result)
    )
    assert_matches_sql(result, get_sql_definition(job), awkward_dir)


def test_bucketed_join_avoids_shuffle_regardless_of_bucket_size(
    session, awkward_dir, monkeypatch
):
    monkeypatch.setattr("punchcard.views.performance._JOINED_ROWS_PER_TASK", 10)
    session.sql("CREATE DATABASE IF NOT EXISTS large_buckets")
    table_names = ["sku_reference", "member_transactions", "transaction_items"]
    load_into_catalog(
        session, awkward_dir, database="large_buckets", tables=table_names, buckets=4
    )
    result = JOBS["product_popularity"](
        session, CatalogTables(session, "large_buckets")
    )
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*transaction_id", get_physical_plan(result)
    )


@pytest.mark.parametrize(
    "name, table",
    [
        ("points_running_balance", "member_points"),
        ("expire_points", "member_points"),
        ("merge_member_changes", "loyalty_members"),
        ("linked_accounts", "loyalty_members"),
    ],
)
def test_task_retries_do_not_change_results(session, awkward_dir, name, table):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor was lost")
            yield batch

    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    tables = FolderTables(session, awkward_dir)
    flaky_tables = tables.replacing(
        **{table: tables[table].mapInArrow(fail_on_first_attempt, tables[table].schema)}
    )
    assert_matches_sql(
        JOBS[name](session, flaky_tables), get_sql_definition(JOBS[name]), awkward_dir
    )
