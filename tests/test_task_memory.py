"""Peak execution memory per task stays bounded in the jobs that compute the views."""

import pytest

from punchcard.definitions import get_sql_definition
from punchcard.operators import joins
from punchcard.plans.refresh import nightly_refresh
from punchcard.questions.catalog import QUESTIONS
from punchcard.questions.pack import business_question_pack
from punchcard.views import activity, performance
from punchcard.views.releases import rehearse_view_release
from tests.handmade import LOYALTY_TABLES
from tests.support import (
    assert_matches_sql,
    run_with_task_log,
    get_physical_plan,
    records,
    write_folder,
)

# Less than the memory needed to sort the largest transaction's line items in a single task.
TASK_BYTES = 12 << 20
PRODUCT_SQL = get_sql_definition(performance.product_popularity)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """400,000 skewed line items: half in one transaction, some with a null or orphaned key."""
    transactions = ((n, (1, None, 2, n % 300)[n % 4]) for n in range(2000))
    skus = ("OIL", "OIL", "PAD", "unknown", None, "PAD", "OIL")
    line_items = (
        (
            n,
            7 if n % 2 else n % 2011 or None,
            skus[n % 7],
            2,
            1.25,
            (False, True, None)[n % 3],
        )
        for n in range(400_000)
    )
    sales_tables = {
        "member_transactions": records("transaction_id member_id", *transactions),
        "transaction_items": records(
            "item_id transaction_id sku quantity line_total is_return", *line_items
        ),
    }
    return write_folder(
        tmp_path_factory.mktemp("many_lines"), **LOYALTY_TABLES | sales_tables
    )


@pytest.fixture
def most_task_bytes(spread_out, tmp_path, monkeypatch):
    """Return a function that measures a job's peak task memory at 20,000 joined rows per task."""
    monkeypatch.setattr(performance, "_JOINED_ROWS_PER_TASK", 20_000, raising=False)
    # Restore Spark's default, under which shuffle joins use sort-merge.
    spread_out.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "0")

    def measure_peak_memory(job):
        _, tasks = run_with_task_log(spread_out, tmp_path / "events", job)
        return max(task["Peak Execution Memory"] for task in tasks)

    return measure_peak_memory


def test_question_pack_task_memory_is_bounded(spread_out, source, most_task_bytes):
    selected = {
        name: q for name, q in QUESTIONS.items() if "v_product_popularity" in q.sql
    }
    peak = most_task_bytes(
        lambda: business_question_pack(spread_out, source, questions=selected)
    )
    assert peak < TASK_BYTES
    assert_matches_sql(spread_out.table("v_product_popularity"), PRODUCT_SQL, source)


def test_nightly_refresh_task_memory_is_bounded(spread_out, source, most_task_bytes):
    assert most_task_bytes(lambda: nightly_refresh(spread_out, source)) < TASK_BYTES
    assert_matches_sql(spread_out.table("v_product_popularity"), PRODUCT_SQL, source)


def test_view_release_task_memory_is_bounded(spread_out, source, most_task_bytes):
    peak = most_task_bytes(
        lambda: rehearse_view_release(spread_out, source, schema="small_tasks")
    )
    assert peak < TASK_BYTES
    assert_matches_sql(
        spread_out.table("small_tasks.v_product_popularity"), PRODUCT_SQL, source
    )


def test_view_release_task_memory_is_bounded_on_large_ledger(
    spread_out, tmp_path, most_task_bytes
):
    # Shuffling 32 MB of ledger entries into only two partitions would exceed the memory limit.
    spread_out.conf.set("spark.sql.shuffle.partitions", "2")
    entries = ((n, (1, 1, 2, n % 50 or None)[n % 4], "x" * 4000) for n in range(8000))
    ledger = {"member_points": records("point_id member_id description", *entries)}
    source = write_folder(tmp_path / "source", **LOYALTY_TABLES | ledger)
    peak = most_task_bytes(
        lambda: rehearse_view_release(spread_out, source, schema="long_ledger")
    )
    assert peak < TASK_BYTES
    published_df = spread_out.table("long_ledger.v_points_activity")
    assert_matches_sql(
        published_df, get_sql_definition(activity.points_activity), source
    )


def test_large_compressible_member_table_is_not_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 20, raising=False)
    view_df = activity.points_activity(spark, awkward_dir)
    assert_matches_sql(
        view_df, get_sql_definition(activity.points_activity), awkward_dir
    )
    assert "Broadcast" not in get_physical_plan(view_df)
