from collections import Counter

import pytest

from punchcard.mirror.feed import MIRRORED_TABLES, apply_change_feed
from punchcard.operators.retractable import RetractableTotals
from punchcard.sources.keyed_table import KeyedTable
from punchcard.sources.literals import literal_table
from punchcard.views.incremental import MEMBER_VIEW, STORE_VIEW, StoredViews
from punchcard.views.members import member_summary
from punchcard.views.performance import store_performance
from tests import awkward
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_change,
    day,
    make_df,
    make_tables,
    to_sorted_tuples,
)


def sale(seq, op, transaction_id, member_id=None, store_id=None, **fields):
    ids = {
        "transaction_id": transaction_id,
        "member_id": member_id,
        "store_id": store_id,
    }
    return make_change(seq, op, "member_transactions", fields, **ids)


def member_change(seq, op, member_id, **fields):
    return make_change(seq, op, "loyalty_members", fields, member_id=member_id)


def test_value_is_counted_until_last_occurrence_is_retracted(spark, tmp_path):
    def make_changes_df(*rows):
        return literal_table(spark, rows, "owner bigint, value bigint, sign int")

    aggregates = dict.fromkeys(("sums", "extremes", "distinct"), ["value"])
    totals = RetractableTotals(
        spark, str(tmp_path), make_changes_df().schema, "owner", **aggregates
    )
    steps = [
        (
            [(1, 3, 1), (1, 3, 1), (1, 9, 1), (1, None, 1), (None, 5, 1)],
            (1, 4, 15, 2, 3, 9),
        ),
        ([(1, 3, -1), (1, 9, -1), (1, 7, 1)], (1, 3, 10, 2, 3, 7)),
        ([(1, 3, -1), (1, 7, -1)], (1, 1, 0, 0, None, None)),
    ]
    for step, (changes, expected) in enumerate(steps, 1):
        for _ in range(2):
            totals.apply(make_changes_df(*changes), step)
        assert to_sorted_tuples(totals.totals.read()) == [expected]
    with pytest.raises(ValueError, match="cannot follow"):
        totals.apply(make_changes_df(), 5)


def test_refresh_upserts_only_affected_members_and_stores(spark, programme, tmp_path):
    def get_last_upserted(name):
        table = views.views[name]
        return collect_by_key(table.last_upserted(), *table.key, "last_refresh")

    views = StoredViews(spark, str(tmp_path))
    views.seed(programme)
    updated_fields = {
        "transaction_date": "2026-04-02",
        "transaction_type": "purchase",
        "total": 7,
    }
    # Member 4's update affects no headline metrics. The last change has a truncated payload.
    batch = [sale(1, "update", 101, 8, 12, **updated_fields), sale(2, "delete", 102)]
    batch += [
        member_change(3, "update", 4, tier="Silver"),
        member_change(4, "update", 5) | {"payload": "{"},
    ]
    for _ in range(2):
        views.refresh(make_df(spark, "mirror_changes", batch), 1)
    assert get_last_upserted(MEMBER_VIEW) == {1: 1, 2: 1, 4: 0}
    assert get_last_upserted(STORE_VIEW) == {10: 1, 12: 1}
    assert to_sorted_tuples(views.headlines(STORE_VIEW).drop("view_name")) == [
        (10, "East", 1, 100.0, day("2026-03-01"), day("2026-03-01"), 1, 1),
        (11, "West", 2, 200.0, day("2025-01-01"), day("2025-10-02"), 2, 0),
        (12, "West", 1, 7.0, day("2026-04-02"), day("2026-04-02"), 1, 1),
    ]

    batch = [member_change(5, "insert", 8, tier="New"), member_change(6, "delete", 3)]
    views.refresh(make_df(spark, "mirror_changes", batch), 2)
    assert get_last_upserted(STORE_VIEW) == {}
    assert collect_by_key(
        views.headlines(MEMBER_VIEW), "row_id", "revenue", "last_refresh"
    ) == {1: (100.0, 1), 2: (0.0, 1), 4: (0.0, 0), 5: (0.0, 0), 8: (7.0, 2)}
    session = spark.newSession()
    StoredViews(session, str(tmp_path)).publish()
    assert (
        session.sql(f"SELECT tier FROM {MEMBER_VIEW} WHERE member_id = 8").first().tier
        == "New"
    )
    log_df = views.log().dropna().select("refresh", "changed_rows")
    assert to_sorted_tuples(log_df) == [(1, 0), (1, 3), (2, 2)]
    reasons = collect_by_key(views.members.quarantine.read(), "change_seq", "reason")
    assert reasons == {4: "payload is not a JSON object"}


def test_views_match_full_rebuild_after_each_batch_despite_crashes(spark, tmp_path):
    rows = awkward.rows(seed=5)
    snapshot = make_tables(spark, **rows)
    batches = [rows["mirror_changes"][n::2] for n in range(2)]
    original_write = KeyedTable._write_part
    attempts = Counter()

    def write_then_fail_once_per_table(table, *args):
        original_write(table, *args)
        attempts[table.folder] += 1
        if attempts[table.folder] == 1:
            raise OSError("the machine went down")

    def refresh_with_retry(batch):
        while True:
            try:
                views = StoredViews(spark, str(tmp_path))
                views.seed(snapshot)
                views.refresh(make_df(spark, "mirror_changes", batch), 1)
                return views
            except OSError as error:
                assert "went down" in str(error)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "_write_part", write_then_fail_once_per_table)
        for batch_count, batch in enumerate(batches, 1):
            attempts.clear()
            views = refresh_with_retry(batch)
            feed_df = make_df(spark, "mirror_changes", sum(batches[:batch_count], []))
            source = snapshot.replacing(mirror_changes=feed_df)
            current = source.replacing(
                **{name: apply_change_feed(source, name) for name in MIRRORED_TABLES}
            )
            for name, job in (
                (MEMBER_VIEW, member_summary),
                (STORE_VIEW, store_performance),
            ):
                assert views.read(name).dtypes == job(spark, current).dtypes
                assert_same_rows(views.read(name), job(spark, current), name)
