from datetime import datetime, time, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from punchcard.definitions import get_sql_definition
from punchcard.sources.keyed_table import KeyedTable
from punchcard.streaming.closing import (
    DailyCloseLedger,
    close_store_days,
    closing_delay_profile,
    restated_store_days,
)
from tests.support import (
    FEED_START,
    append_rows,
    assert_matches_sql,
    collect_by_key,
    day,
    connect_duckdb,
    make_df,
    to_sorted_tuples,
    write_folder,
)


def sale(transaction_id, store_id, date, total=10.0, kind="purchase"):
    """Build a transaction for the given day of March, with posting times in ID order."""
    return {
        "transaction_id": transaction_id,
        "store_id": store_id,
        "transaction_date": date and march_date(date),
        "transaction_type": kind,
        "total": total,
        "created_at": FEED_START + timedelta(seconds=transaction_id // 2),
    }


def with_posting_date(row, date):
    """Copy a transaction, setting ``created_at`` to noon UTC on the given day of March."""
    return row | {
        "created_at": datetime.combine(march_date(date), time(12), timezone.utc)
    }


def march_date(day_number):
    return day("2026-02-28") + timedelta(day_number)


def test_days_are_closed_independently_per_store(spark, tmp_path):
    ledger = DailyCloseLedger(spark, str(tmp_path))
    first_batch = [
        sale(1, 1, 1),
        sale(2, 1, 3),
        sale(3, 1, 1),
        sale(4, 1, 4, kind="return"),
    ]
    first_batch += [
        sale(5, 1, 1),
        sale(6, 2, 1),
        sale(7, 3, 9000),
        sale(8, None, 9),
        sale(9, 2, None),
    ]
    first_batch.append(sale(10, 2, 9) | {"created_at": None})
    second_batch = [
        sale(11, 2, 1, None),
        sale(12, 3, 8997),
        sale(13, 1, 2),
        sale(14, 1, -400, 2.5),
    ]
    for batch_id, batch in enumerate((first_batch, second_batch)):
        for _ in range(2):
            ledger.post(make_df(spark, "member_transactions", batch[::-1]), batch_id)
    assert to_sorted_tuples(ledger.read()) == [
        (1, march_date(-400), "correction", 14, 1, 2.5),
        (1, march_date(1), "correction", 5, 1, 10.0),
        (1, march_date(1), "final", None, 2, 20.0),
        (1, march_date(2), "open", None, 1, 10.0),
        (1, march_date(3), "open", None, 1, 10.0),
        (1, march_date(4), "open", None, 1, 0.0),
        (2, march_date(1), "open", None, 2, 10.0),
        (3, march_date(8997), "correction", 12, 1, 10.0),
        (3, march_date(9000), "open", None, 1, 10.0),
    ]
    reasons = collect_by_key(ledger.set_aside.read(), "transaction_id", "reason")
    assert reasons == {8: "no store", 9: "no date", 10: "no posting time"}


def test_increasing_delay_does_not_reopen_closed_days(spark, tmp_path):
    batches = {0: [sale(1, 1, 1), sale(2, 1, 2)], 30: [sale(3, 1, 1), sale(4, 1, 9)]}
    for batch_id, (delay, batch) in enumerate(batches.items()):
        ledger = DailyCloseLedger(spark, str(tmp_path), delay)
        ledger.post(make_df(spark, "member_transactions", batch), batch_id)
    entries = to_sorted_tuples(ledger.read().select("transaction_date", "entry_type"))
    assert [entry_type for _, entry_type in entries] == [
        "correction",
        "final",
        "open",
        "open",
    ]


def test_timeout_closes_idle_store_days_and_future_dates_are_quarantined(
    spark, tmp_path
):
    ledger = DailyCloseLedger(spark, str(tmp_path), timeout_days=5, max_days_ahead=1)
    first_batch = [
        with_posting_date(sale(1, 1, 1), 1),
        with_posting_date(sale(2, 1, 1), 6),
        with_posting_date(sale(3, 2, 9000), 6),
    ]
    first_batch += [
        with_posting_date(sale(4, 2, 8), 7),
        with_posting_date(sale(5, 3, 1), 7),
        with_posting_date(sale(6, 3, 2), 7),
    ]
    ledger.post(make_df(spark, "member_transactions", first_batch), 0)
    # Neither an earlier posting time nor a run without the timeout reopens the idle store's day.
    second_batch = [
        with_posting_date(sale(7, 1, 1), 2),
        with_posting_date(sale(8, 2, 8), 8),
    ]
    DailyCloseLedger(spark, str(tmp_path)).post(
        make_df(spark, "member_transactions", second_batch), 1
    )
    assert to_sorted_tuples(ledger.read()) == [
        (1, march_date(1), "correction", 7, 1, 10.0),
        (1, march_date(1), "final", None, 2, 20.0),
        (2, march_date(8), "open", None, 2, 20.0),
        (3, march_date(1), "correction", 5, 1, 10.0),
        (3, march_date(2), "open", None, 1, 10.0),
    ]
    assert collect_by_key(ledger.set_aside.read(), "transaction_id", "reason") == {
        3: "dated ahead"
    }


def test_restated_days_are_independent_of_batch_boundaries(spark, data_dir, tmp_path):
    ordered_sql = "FROM member_transactions ORDER BY created_at, transaction_id"
    rows = (
        connect_duckdb(data_dir / "sf0.001")
        .sql(ordered_sql)
        .to_arrow_table()
        .to_pylist()
    )
    source = write_folder(tmp_path / "source")
    for start in range(0, len(rows), 400):
        append_rows(source, "member_transactions", rows[start : start + 400][::-1])
        restated_df = restated_store_days(spark, source, tmp_path / "target")
        assert_matches_sql(restated_df, get_sql_definition(restated_store_days), source)


def test_delay_profile_reports_late_transactions_per_delay(spread_out, tmp_path):
    rows = [
        sale(1, 1, 10),
        sale(2, 1, 8),
        sale(3, 1, 3, 2.5),
        sale(4, 1, 3, kind="return"),
    ]
    rows += [sale(5, 2, 1), sale(6, None, 1), sale(7, 1, None)]
    profile_df = closing_delay_profile(
        spread_out, write_folder(tmp_path, member_transactions=rows)
    )
    assert to_sorted_tuples(profile_df) == [
        (0, 2, 3, 0.6, 12.5),
        (2, 1, 2, 0.4, 2.5),
        (7, 2, 0, 0.0, 0.0),
    ]


def test_delay_profile_matches_sql_when_stores_span_partitions(spread_out, data_dir):
    profile_df = closing_delay_profile(spread_out, data_dir / "sf0.01")
    assert_matches_sql(
        profile_df, get_sql_definition(closing_delay_profile), data_dir / "sf0.01"
    )


def test_final_entries_are_written_exactly_once_across_batches_and_crashes(
    spark, data_dir, tmp_path
):
    ordered_sql = "FROM member_transactions ORDER BY created_at, transaction_id"
    rows = (
        connect_duckdb(data_dir / "sf0.001")
        .sql(ordered_sql)
        .to_arrow_table()
        .to_pylist()
    )
    source = write_folder(tmp_path / "source")
    target = tmp_path / "target"

    def simulate_crash(*_):
        raise OSError("the machine went down")

    for start in range(0, len(rows), 400):
        append_rows(source, "member_transactions", rows[start : start + 400][::-1])
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(KeyedTable, "replace", simulate_crash)
            close_store_days(spark, source, target)
        entries_df = close_store_days(spark, source, target)
        assert_matches_sql(entries_df, get_sql_definition(close_store_days), source)

    ledger = DailyCloseLedger(spark, str(target / "store_days"))
    all_written_df = spark.read.parquet(f"{ledger.closed.folder}/*")
    assert to_sorted_tuples(all_written_df) == to_sorted_tuples(ledger.closed.read())
    posted_count = sum(row.transaction_count for row in entries_df.collect())
    assert posted_count + ledger.set_aside.read().count() == len(rows)
