import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from punchcard.operators import ordered
from punchcard.sources.literals import literal_table
from punchcard.sources.storage import stage
from tests.support import collect_by_key, get_physical_plan, to_sorted_tuples


def make_skewed_ledger(size=900):
    """Return ledger entries skewed across one hot account, a null account and many small ones."""
    rng = random.Random(3)
    accounts = [5] * 60 + [None] * 25 + list(range(15))
    ids = rng.sample(range(-(10**15), 10**15), size)
    return [
        (n, rng.choice(accounts), rng.choice([None, 0, 7, 40, -9, -45])) for n in ids
    ]


@pytest.mark.parametrize("session", ["spread_out", "spark"])
def test_prefix_scan_matches_sequential_loop_with_one_or_many_partitions(
    request, session
):
    session = request.getfixturevalue(session)
    entries = make_skewed_ledger()
    histories = defaultdict(list)
    for entry, account, amount in sorted(entries):
        histories[account].append((entry, amount))
    expected = {}
    for history in histories.values():
        amounts = [None, *(amount for _, amount in history), None]
        total = balance = 0
        for n, (entry, amount) in enumerate(history, 1):
            total = total + (amount or 0)
            raw_balance = balance + (amount or 0)
            balance = max(raw_balance, 0)
            expected[entry] = (n, total, amounts[n - 1], amounts[n + 1], raw_balance)

    steps = {
        "position": ordered.row_number(),
        "total": ordered.running_sum("amount"),
        "before": ordered.previous("amount"),
        "after": ordered.lead("amount"),
        "due": ordered.balance_before_floor("amount"),
    }
    df = literal_table(session, entries, "entry bigint, account int, amount int")
    assert (
        collect_by_key(
            ordered.prefix_scan(df, ["account"], ["entry"], **steps), "entry", *steps
        )
        == expected
    )


def test_prefix_scan_splits_hot_key_across_window_partitions(spread_out):
    df = literal_table(
        spread_out, make_skewed_ledger(), "entry bigint, account int, amount int"
    )
    local_row_number = ordered.row_number()._replace(result=lambda local, _: local)
    scanned_df = ordered.prefix_scan(df, ["account"], ["entry"], n=local_row_number)
    assert df.where("account = 5").count() > 500
    assert scanned_df.agg(F.max("n")).first()[0] < 200


def test_prefix_scan_shuffles_input_once(spread_out, monkeypatch):
    plans = []
    monkeypatch.setattr(
        ordered, "stage", lambda df: plans.append(get_physical_plan(df)) or stage(df)
    )
    df = literal_table(
        spread_out, make_skewed_ledger(), "entry bigint, account int, amount int"
    )
    scanned_df = ordered.prefix_scan(df, ["account"], ["entry"], n=ordered.row_number())
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert "Exchange" not in get_physical_plan(scanned_df).split("BroadcastExchange")[0]


def test_global_row_number_handles_ties_and_nulls(spread_out):
    entries = make_skewed_ledger()
    df = literal_table(spread_out, entries, "entry bigint, account int, amount int")
    ranked_df = ordered.prefix_scan(
        df, [], [-col("amount"), "entry"], n=ordered.row_number()
    )
    sorted_entries = sorted(
        entries, key=lambda row: (row[2] is None, -(row[2] or 0), row[0])
    )
    assert collect_by_key(ranked_df, "entry", "n") == {
        row[0]: n for n, row in enumerate(sorted_entries, 1)
    }


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_per_group_with_and_without_window_group_limit_pushdown(
    spread_out, threshold
):
    spread_out.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    df = spread_out.range(100).withColumn("parity", col("id") % 2)
    top_df = ordered.top_per_group(df, ["parity"], [-col("id")], 3)
    assert to_sorted_tuples(top_df) == [
        (94, 0, 3),
        (95, 1, 3),
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
    assert ("3, Partial" in get_physical_plan(top_df)) == (threshold == "1000")
