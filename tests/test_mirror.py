import random
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from punchcard import FolderTables
from punchcard.mirror import drift, erasure
from punchcard.mirror.history import member_snapshot_diff, member_tier_history
from punchcard.mirror.lag import lag_percentiles
from punchcard.mirror.replica import IDS_PER_RANGE, Replica, merge_member_changes
from punchcard.operators.changes import apply_changes
from tests.support import (
    FEED_START,
    collect_by_key,
    make_change,
    make_df,
    make_tables,
    to_sorted_tuples,
)

MEMBERS_TABLE = "loyalty_members"


def member_change(seq, op, member_id, payload=None):
    return make_change(seq, op, MEMBERS_TABLE, payload, member_id=member_id)


def with_change_feed(tables, *changes):
    return tables.replacing(
        mirror_changes=make_df(tables.spark, "mirror_changes", changes)
    )


def test_stale_and_replayed_changes_are_ignored_across_merges(
    spark, programme, tmp_path
):
    first_batch = [
        member_change(30, "delete", 1),
        member_change(31, "update", 2, {"tier": "Gold"}),
    ]
    late_batch = [
        member_change(20, "update", 1, {"tier": "Silver"}),
        member_change(21, "delete", 2),
        member_change(22, "update", 8, {"tier": 5, "opt_in_sms": True}),
    ]
    for batch in (first_batch, late_batch, first_batch):
        replica_df = merge_member_changes(
            spark, with_change_feed(programme, *batch), tmp_path
        )
    assert collect_by_key(
        replica_df, "member_id", "first_name", "tier", "last_change_seq"
    ) == {
        2: (None, "Gold", 31),
        3: (" ADA ", "Platinum", None),
        4: ("Di", "Silver", None),
        5: ("Ed", "Bronze", None),
        8: (None, None, 22),
    }


def test_invalid_changes_are_quarantined_once_with_a_reason(spark, programme, tmp_path):
    # The malformed payloads are synthetic test data.
    invalid_changes = [
        member_change(1, "update", None, {}),
        member_change(2, "lock", 1, {}),
        member_change(3, "insert", 1, '{"tier": "Go'),
        member_change(4, "update", 1),
        member_change(5, "update", 1, '{"tier":"Gold"},null]'),
        member_change(6, "update", 1, '{"tier":"Gold"},{}] junk'),
    ]
    for _ in range(2):
        replica_df = merge_member_changes(
            spark,
            with_change_feed(programme, *invalid_changes, *invalid_changes),
            tmp_path,
        )
    assert to_sorted_tuples(replica_df.drop("last_change_seq")) == to_sorted_tuples(
        programme[MEMBERS_TABLE]
    )
    quarantine_df = Replica(spark, str(tmp_path), MEMBERS_TABLE).quarantine.read()
    assert collect_by_key(quarantine_df, "change_seq", "reason") == {
        1: "missing key",
        2: "unknown operation",
        **dict.fromkeys((3, 4, 5, 6), "payload is not a JSON object"),
    }


def test_failed_merge_leaves_replica_readable(spark, programme, tmp_path):
    source = with_change_feed(programme, member_change(1, "delete", 1))
    rows_before = to_sorted_tuples(merge_member_changes(spark, source, tmp_path))
    failing_expr = raise_error("connection lost").cast("bigint")
    replica = Replica(spark, str(tmp_path), MEMBERS_TABLE)
    with pytest.raises(PySparkException):
        replica.merge(
            source["mirror_changes"]
            .repartition(2)
            .withColumn("change_seq", failing_expr)
        )
    assert to_sorted_tuples(replica.read()) == rows_before


def test_new_columns_have_inferred_types_and_are_null_on_older_rows(
    spark, programme, tmp_path
):
    source = with_change_feed(
        programme,
        member_change(
            1, "update", 1, {"cars": 2, "rate": 1, "vip": True, "Tier": "x", "a.b": 1}
        ),
        member_change(
            2, "update", 2, {"cars": None, "rate": 0.5, "a.b": {"c": 1}, "op": "delete"}
        ),
    )
    report = collect_by_key(drift.schema_drift(spark, source, tmp_path), "column_name")
    assert [
        report["cars"][name] for name in ("change_count", "filled_rows", "null_rows")
    ] == [2, 1, 4]

    replica_df = FolderTables(spark, tmp_path).as_stored(MEMBERS_TABLE)
    expected_types = {
        "cars": "bigint",
        "rate": "double",
        "vip": "boolean",
        "Tier_": "string",
        "a_b": "string",
    }
    assert expected_types.items() <= dict(replica_df.dtypes).items()
    rows = collect_by_key(replica_df, "member_id", *expected_types, "op_")
    assert rows[1] == (2, 1.0, True, "x", "1", None)
    assert rows[2] == (None, 0.5, None, None, '{"c":1}', "delete")
    assert rows[3] == (None,) * 6


def test_schema_drift_reports_and_stores_many_new_columns(spark, programme, tmp_path):
    fields = {f"field_{n}": n for n in range(1500)}
    source = with_change_feed(programme, member_change(1, "update", 1, fields))
    report_df = drift.schema_drift(spark, source, tmp_path)
    counts_by_column = collect_by_key(
        report_df, "column_name", "filled_rows", "null_rows"
    )
    assert counts_by_column == dict.fromkeys(fields, (1, 4))
    replicas = FolderTables(spark, tmp_path)
    assert (
        fields.items()
        <= collect_by_key(replicas.as_stored(MEMBERS_TABLE), "member_id")[1].items()
    )
    assert replicas["member_transactions"].count() == 5


def test_small_batch_reads_only_affected_range_partitions(spark, programme, tmp_path):
    replica = Replica(spark, str(tmp_path), MEMBERS_TABLE)
    members_df = programme[MEMBERS_TABLE]
    replica.seed(members_df.withColumn("member_id", col("member_id") * IDS_PER_RANGE))
    # Deliberately corrupt the other partitions so that reading any of them fails.
    other_files = [
        path for path in tmp_path.rglob("*.parquet") if path.parent.name != "_range=3"
    ]
    assert len(other_files) == 4
    for path in other_files:
        path.write_bytes(b"not Parquet")
    feed_df = make_df(
        spark, "mirror_changes", [member_change(1, "delete", 3 * IDS_PER_RANGE)]
    )
    assert to_sorted_tuples(replica.pending(feed_df, "tier").select("stored.tier")) == [
        ("Platinum",)
    ]
    replica.merge(feed_df)


def test_written_diff_rebuilds_new_snapshot(spark, awkward_dir, programme, tmp_path):
    member_snapshot_diff(spark, awkward_dir, programme, tmp_path)
    changes_df = spark.read.parquet(str(tmp_path / "member_changes")).drop(
        "changed_columns"
    )
    rebuilt_df = apply_changes(
        FolderTables(spark, awkward_dir)[MEMBERS_TABLE], changes_df, "member_id"
    )
    assert to_sorted_tuples(rebuilt_df) == to_sorted_tuples(programme[MEMBERS_TABLE])


def test_tier_history_with_frequent_changes_matches_sequential_replay(
    spread_out, tmp_path
):
    rng = random.Random(2)
    events = [
        rng.choice(["Gold", "Gold", "Silver", None, "delete"]) for _ in range(300)
    ]
    periods = [[1, 1, "Gold", None, None]]
    is_open = True
    for seq, event in enumerate(events):
        event_time = FEED_START + timedelta(seconds=seq)
        if is_open and event != periods[-1][2]:
            periods[-1][4], is_open = event_time, False
        if not is_open and event != "delete":
            periods.append([1, len(periods) + 1, event, event_time, None])
            is_open = True

    feed = [
        (
            member_change(seq, "delete", 1)
            if event == "delete"
            else member_change(seq, "update", 1, {"tier": event})
        )
        for seq, event in enumerate(events)
    ]
    source = make_tables(
        spread_out,
        loyalty_members=[{"member_id": 1, "tier": "Gold"}],
        mirror_changes=feed[::-1] + feed,
    )
    for _ in range(2):
        assert to_sorted_tuples(
            member_tier_history(spread_out, source, tmp_path)
        ) == list(map(tuple, periods))


def test_erasure_is_idempotent(spark, programme, tmp_path):
    changes = [
        member_change(1, "delete", 1),
        member_change(2, "delete", 2),
        member_change(3, "insert", 2, {}),
    ]
    report_df = erasure.member_erasure(
        spark, with_change_feed(programme, *changes), tmp_path
    )
    assert collect_by_key(report_df, "table_name", "rows_removed") == {
        "loyalty_members": 1,
        "member_transactions": 2,
        "transaction_items": 3,
        "member_points": 4,
        "coupons": 1,
        "csr_activities": 2,
    }
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "erased_members"))) == [
        (1,)
    ]
    output_tables = with_change_feed(FolderTables(spark, tmp_path), *changes)
    assert {
        row.rows_removed
        for row in erasure.member_erasure(spark, output_tables).collect()
    } == {0}
    with pytest.raises(ValueError, match="overwrite"):
        erasure.member_erasure(spark, with_change_feed(output_tables), tmp_path)
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "erased_members"))) == [
        (1,)
    ]


def test_erasure_fails_if_output_still_contains_member(spark, programme, monkeypatch):
    monkeypatch.setattr(erasure, "write_tables", lambda source, *_: source)
    with pytest.raises(RuntimeError, match="transaction_items"):
        erasure.member_erasure(
            spark, with_change_feed(programme, member_change(1, "delete", 1))
        )


def test_lag_percentiles_are_within_rank_error_tolerance(spark):
    lags = [(n - 100) / 8 for n in range(30_000)]
    feed = [
        make_change(0, "lock", "any")
        | {"change_seq": n, "received_at": FEED_START + timedelta(seconds=lag)}
        for n, lag in enumerate(random.Random(4).sample(lags, len(lags)))
    ]
    source = make_tables(
        spark, mirror_changes=[*feed, *feed[:5000], make_change(-1, "delete", "any")]
    )
    (row,) = lag_percentiles(spark, source).collect()
    assert (row.commit_date, row.change_count, row.max_lag) == (
        FEED_START.date(),
        30_000,
        lags[-1],
    )
    assert row.over_one_minute == sum(lag > 60 for lag in lags)
    for p in (50, 95, 99):
        assert abs(lags.index(row[f"p{p}_lag"]) + 1 - 300 * p) <= 30
