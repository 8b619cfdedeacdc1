"""Test that streaming jobs match batch results regardless of arrival order or point of failure."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from punchcard import CatalogTables, FolderTables
from punchcard.definitions import get_sql_definition
from punchcard.mirror.drift import EvolvingReplica
from punchcard.mirror.replica import merge_member_changes
from punchcard.plans.load import load_into_catalog
from punchcard.sources.keyed_table import KeyedTable
from punchcard.streaming.history import live_transaction_history
from punchcard.streaming.live import (
    live_points_balance,
    live_sales_by_region,
    live_store_postings,
)
from punchcard.streaming.replication import (
    live_revenue_corrections,
    mirror_evolving_replicas,
    mirror_table,
    mirror_transactions,
)
from tests import awkward
from tests.handmade import LOYALTY_TABLES
from tests.support import (
    FEED_START,
    append_rows,
    assert_matches_sql,
    collect_by_key,
    make_change,
    day,
    records,
    to_sorted_tuples,
    write_folder,
)


def crash_on_next_write(monkeypatch, *, after_writing):
    original_write = KeyedTable._write_part

    def failing_write(*args):
        if after_writing:
            original_write(*args)
        raise OSError("the machine went down")

    monkeypatch.setattr(KeyedTable, "_write_part", failing_write)


@pytest.mark.parametrize(
    "job, streamed",
    [
        (mirror_transactions, "mirror_changes"),
        (live_revenue_corrections, "mirror_changes"),
        (mirror_evolving_replicas, "mirror_changes"),
        (live_transaction_history, "mirror_changes"),
        (live_store_postings, "member_transactions"),
        (live_sales_by_region, "member_transactions"),
        (live_points_balance, "member_points"),
    ],
)
def test_stream_recovers_from_crashes_before_and_after_write(
    spark, tmp_path, job, streamed
):
    rows_by_table = awkward.rows(seed=11)
    batches = [rows_by_table[streamed][n::4] for n in range(4)]
    source_dir = write_folder(
        tmp_path / "source", **rows_by_table | {streamed: batches[0]}
    )

    def run_job():
        return job(
            spark,
            FolderTables(spark, source_dir, files_per_batch=1),
            tmp_path / "target",
        )

    assert_matches_sql(run_job(), get_sql_definition(job), source_dir)
    for batch, after_writing in zip(batches[1:], (False, True)):
        append_rows(source_dir, streamed, batch)
        with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
            StreamingQueryException
        ):
            crash_on_next_write(monkeypatch, after_writing=after_writing)
            run_job()
        assert not spark.streams.active
    append_rows(source_dir, streamed, batches[3])
    assert_matches_sql(run_job(), get_sql_definition(job), source_dir)
    assert_matches_sql(run_job(), get_sql_definition(job), source_dir)


def test_update_retracts_old_month_revenue_and_stale_update_does_not_undo_delete(
    spark, tmp_path
):
    def make_sale_change(seq, op, transaction_id, store_id=None, **fields):
        payload = fields | {"transaction_type": "purchase"}
        ids = {"transaction_id": transaction_id, "store_id": store_id}
        return make_change(seq, op, "member_transactions", payload, **ids)

    source = write_folder(tmp_path / "source", **LOYALTY_TABLES)
    correction = make_sale_change(
        5, "update", 100, 11, transaction_date="2025-10-09", total=7
    )
    stale_update = make_sale_change(
        4, "update", 102, 10, transaction_date="2026-01-01", total=1
    )
    for batch in ([correction, make_sale_change(6, "delete", 102)], [stale_update]):
        append_rows(source, "mirror_changes", batch)
        totals = live_revenue_corrections(spark, source, tmp_path / "target")
        assert to_sorted_tuples(totals) == [(11, day("2025-10-01"), 2, 207.0)]


def test_undated_transactions_are_quarantined_exactly_once(spark, tmp_path):
    source = write_folder(tmp_path / "source", **LOYALTY_TABLES)
    for transaction_id in (900, 901):
        append_rows(source, "member_transactions", [{"transaction_id": transaction_id}])
        assert live_sales_by_region(spark, source, tmp_path / "target").count() == 5
    quarantined = spark.read.parquet(str(tmp_path / "target" / "undated_transactions"))
    assert to_sorted_tuples(quarantined.select("transaction_id")) == [(900,), (901,)]


def test_every_posting_is_counted_or_quarantined_regardless_of_event_time(
    spark, tmp_path
):
    source = write_folder(tmp_path / "source", stores=LOYALTY_TABLES["stores"])
    far_future = FEED_START + timedelta(days=9000)
    batches = [
        [(1, 10, FEED_START), (2, 11, far_future), (3, 10, None)],
        [(4, 10, FEED_START), (5, 99, FEED_START)],
        [
            (6, 10, FEED_START + timedelta(minutes=59)),
            (7, 10, FEED_START - timedelta(days=400)),
        ],
    ]
    for batch in batches:
        sales = records("transaction_id store_id created_at", *batch)
        append_rows(source, "member_transactions", sales)
        totals = live_store_postings(spark, source, tmp_path, window="1 hour")
    assert collect_by_key(totals, "window_start", "transaction_count") == {
        FEED_START - timedelta(days=400): 1,
        FEED_START: 3,
        far_future: 1,
    }
    quarantined = collect_by_key(
        spark.read.parquet(str(tmp_path / "unposted")), "transaction_id", "reason"
    )
    assert quarantined == {3: "no posting time", 5: "unknown store"}


def test_streaming_replica_schema_evolves_across_restarts(spark, tmp_path):
    def make_update(seq, member_id, **fields):
        return make_change(
            seq, "update", "loyalty_members", fields, member_id=member_id
        )

    source = write_folder(tmp_path / "source", **LOYALTY_TABLES)
    batches = [
        [make_update(5, 1, cars=2, Tier="x"), make_update(6, 2, cars=1)],
        [
            make_update(7, 2, tier="Gold", **{"a.b": {"c": [1.5]}, "_part": True}),
            make_update(1, 1, lost="y"),
        ],
    ]
    for batch in batches:
        append_rows(source, "mirror_changes", batch)
        new_column_values = mirror_evolving_replicas(spark, source, tmp_path)
    assert to_sorted_tuples(new_column_values.drop("table_name")) == [
        (1, "Tier", 5, "x"),
        (1, "cars", 5, "2"),
        (2, "_part", 7, "true"),
        (2, "a.b", 7, '{"c":[1.5]}'),
    ]
    replica = EvolvingReplica(spark, str(tmp_path), "loyalty_members").read()
    members = collect_by_key(replica, "member_id", "tier", "Tier_", "cars", "lost")
    assert [members[n] for n in (1, 2, 3)] == [
        (None, "x", "2", None),
        ("Gold", None, None, None),
        ("Platinum", None, None, None),
    ]


def test_materialized_history_reflects_updated_deleted_and_late_arriving_members(
    spark, tmp_path
):
    def make_member_change(seq, op, member_id, tier=None):
        return make_change(
            seq, op, "loyalty_members", {"tier": tier}, member_id=member_id
        )

    def make_sale_change(seq, transaction_id, member_id):
        ids = {"transaction_id": transaction_id, "member_id": member_id, "store_id": 10}
        return make_change(seq, "update", "member_transactions", {}, **ids)

    source = write_folder(tmp_path / "source", **LOYALTY_TABLES)

    def apply_changes(*changes):
        append_rows(source, "mirror_changes", changes)
        history = live_transaction_history(spark, source, tmp_path)
        return collect_by_key(history, "transaction_id", "member_tier")

    assert apply_changes(
        make_sale_change(1, 200, 8),
        make_member_change(2, "delete", 1),
        make_member_change(3, "update", 2, "Gold"),
    ) == {
        102: "Gold",
        103: "Platinum",
        104: "Bronze",
    }
    member_inserts = [
        make_member_change(4, "insert", 1, "Silver"),
        make_member_change(5, "insert", 8, "New"),
    ]
    assert apply_changes(
        *member_inserts, make_sale_change(6, 101, 3), make_member_change(7, "delete", 5)
    ) == {
        100: "Silver",
        101: "Platinum",
        102: "Gold",
        103: "Platinum",
        200: "New",
    }


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    source = write_folder(tmp_path / "source", **LOYALTY_TABLES)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            live_points_balance, spark, source, every="100 milliseconds"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_rows(
                source,
                "member_points",
                [{"point_id": 0, "member_id": 1, "points_amount": 5}],
            )
            query.processAllAvailable()
            assert not future.done()
        finally:
            query.stop()
    assert collect_by_key(
        future.result(), "member_id", "points_balance", "reported_balance"
    ) == {1: (25, 70)}


def test_accepts_catalog_tables_and_custom_streams_as_source(spark, programme):
    spark.sql("CREATE DATABASE IF NOT EXISTS streamed")
    load_into_catalog(spark, programme, database="streamed", tables=["member_points"])
    catalog = CatalogTables(spark, "streamed")
    assert live_points_balance(spark, catalog).first().points_balance == 20

    credits_source = catalog.replacing(
        member_points=catalog.stream("member_points").where("points_amount > 0")
    )
    assert live_points_balance(spark, credits_source).first().points_balance == 230
    with pytest.raises(TypeError, match="cannot stream member_points"):
        live_points_balance(spark, programme)


def test_streaming_member_replica_matches_batch_merge(spark, awkward_dir):
    replica = mirror_table(spark, awkward_dir, table="loyalty_members")
    assert_matches_sql(replica, get_sql_definition(merge_member_changes), awkward_dir)
    with pytest.raises(ValueError, match="covers only"):
        mirror_table(spark, awkward_dir, table="coupons")
