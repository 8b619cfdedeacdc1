"""Tests that the product view's distinct counts scale shuffle partitions with line item count."""

import re

import pytest

from punchcard.definitions import get_sql_definition
from punchcard.plans.refresh import nightly_refresh
from punchcard.questions.catalog import QUESTIONS
from punchcard.questions.pack import business_question_pack
from punchcard.views import performance
from punchcard.views.performance import product_popularity
from punchcard.views.releases import rehearse_view_release
from tests.handmade import LOYALTY_TABLES
from tests.support import assert_matches_sql, get_physical_plan, records, write_folder


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write 8,000 line items; one member has half the baskets and a quarter have a null member."""
    baskets = ((n, (1, None, 1, n % 300)[n % 4]) for n in range(2000))
    skus = ("OIL", "OIL", "PAD", "unknown", None, "PAD", "OIL")
    line_items = (
        (n, n % 2010, skus[n % 7], 2, 1.25, (False, True, None)[n % 3])
        for n in range(8000)
    )
    sales_tables = {
        "member_transactions": records("transaction_id member_id", *baskets),
        "transaction_items": records(
            "item_id transaction_id sku quantity line_total is_return", *line_items
        ),
    }
    return write_folder(
        tmp_path_factory.mktemp("baskets"), **LOYALTY_TABLES | sales_tables
    )


@pytest.fixture
def tasks(spark, monkeypatch):
    """Set 500 line items per task and return the expected shuffle partition count."""
    monkeypatch.setattr(performance, "_LINES_PER_TASK", 500, raising=False)
    return max(17, spark.sparkContext.defaultParallelism)


def get_shuffle_partition_count(df):
    return int(
        re.search(
            r"hashpartitioning\(sku#\w+, member_id#.*?, (\d+)\)", get_physical_plan(df)
        )[1]
    )


def test_partitions_scale_with_input_size_and_repeat_buyer_counts_once(
    spread_out, source, tasks
):
    view_df = product_popularity(spread_out, source)
    assert get_shuffle_partition_count(view_df) == tasks
    assert_matches_sql(view_df, get_sql_definition(product_popularity), source)


@pytest.fixture
def built(monkeypatch):
    """Record the shuffle partition count of each product view that a job builds."""
    partition_counts = []

    def record_partition_count(*args):
        view_df = product_popularity(*args)
        partition_counts.append(get_shuffle_partition_count(view_df))
        return view_df

    monkeypatch.setattr(performance, "product_popularity", record_partition_count)
    return partition_counts


def test_questions_share_one_view_with_scaled_partitions(
    spread_out, source, tasks, built
):
    questions = {
        name: question
        for name, question in QUESTIONS.items()
        if "v_product_popularity" in question.sql
    }
    assert business_question_pack(
        spread_out, source, questions=questions
    ).count() == len(questions)
    assert built == [tasks]
    published_df = spread_out.table("v_product_popularity")
    assert_matches_sql(published_df, get_sql_definition(product_popularity), source)


def test_refresh_publishes_view_with_scaled_partitions(
    spread_out, source, tasks, built
):
    nightly_refresh(spread_out, source)
    assert built == [tasks]
    published_df = spread_out.table("v_product_popularity")
    assert_matches_sql(published_df, get_sql_definition(product_popularity), source)


def test_both_releases_store_view_with_scaled_partitions(
    spread_out, source, tasks, built
):
    rehearse_view_release(spread_out, source, schema="dealt_by_size")
    assert built == [tasks, tasks]
    published_df = spread_out.table("dealt_by_size.v_product_popularity")
    assert_matches_sql(published_df, get_sql_definition(product_popularity), source)
