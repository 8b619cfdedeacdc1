"""Test points lots and effective-dated rules against simple reference implementations."""

import random
from collections import Counter, defaultdict, deque
from datetime import date, timedelta

import pytest

from punchcard.operators.intervals import with_overlap_lengths, join_periods
from punchcard.rules.dated import (
    RULE_SCHEMA,
    WINDOW_SCHEMA,
    replay_tier_rules,
    verify_rules,
)
from punchcard.rules.pools import POOLS, split_points_pools
from punchcard.sources.literals import literal_table
from tests.support import (
    collect_by_key,
    day,
    get_physical_plan,
    records,
    make_tables,
    to_sorted_tuples,
)

LEDGER_COLUMNS = "point_id member_id activity_date activity_type points_amount"
RELEASED = day("2026-03-02")
HELD = day("2026-03-03")


def date_from_offset(offset):
    return None if offset is None else day("2024-01-01") + timedelta(offset)


def test_deductions_are_fifo_and_shortfall_is_not_carried_forward(spark, tmp_path):
    ledger = records(
        LEDGER_COLUMNS,
        (1, 1, HELD, "earn", 150),
        (2, 1, None, "redeem", -200),
        (3, 1, None, "redeem", 80),
        (4, 1, HELD, "bonus", 40),
        (5, 1, None, "expire", -85),
        (6, 1, None, None, -5),
        (7, 1, RELEASED, "earn", 9),
        (8, 2, None, "redeem", -1),
        (9, None, None, "earn", 5),
    )
    lots_df = split_points_pools(
        spark, make_tables(spark, member_points=ledger), tmp_path
    )
    assert to_sorted_tuples(lots_df) == [
        (1, 1, 150, 150, 0, 0, 0, 0),
        (3, 1, 80, 0, 80, 0, 0, 0),
        (4, 1, 40, 0, 5, 5, 30, 0),
        (7, 1, 9, 0, 0, 0, 0, 9),
    ]
    totals_df = spark.read.parquet(str(tmp_path / "points_pools"))
    assert collect_by_key(
        totals_df, "member_id", "redeemable", "pending", "expired"
    ) == {1: (9, 30, 85), 2: (0, 0, 0)}


def test_pools_match_fifo_reference_when_account_spans_partitions(spread_out):
    rng = random.Random(6)
    queues = defaultdict(deque)
    lots = {}
    ledger = []
    for point_id in range(6000):
        member_id = rng.choice([1, rng.randrange(300)])
        amount = rng.choice([None, 0, 5, 10, 40, -5, -30, rng.randint(-99, 99)])
        amount = rng.choice([2**31 - 1, -(2**31)]) if point_id > 5900 else amount
        activity_type = rng.choice(["redeem", "expire", "Redeem", None])
        ledger.append(
            (
                point_id,
                member_id,
                rng.choice([None, RELEASED, HELD]),
                activity_type,
                amount,
            )
        )
    for point_id, member_id, activity_date, activity_type, amount in ledger:
        queue = queues[member_id]
        to_deduct = -(amount or 0)
        if to_deduct < 0:
            pool = "pending" if activity_date == HELD else "redeemable"
            queue.append((lots.setdefault(point_id, Counter({pool: amount})), pool))
        while to_deduct > 0 and queue:
            lot, pool = queue[0]
            deducted = min(to_deduct, lot[pool])
            lot[
                {"redeem": "redeemed", "expire": "expired"}.get(
                    activity_type, "adjusted"
                )
            ] += deducted
            lot[pool], to_deduct = lot[pool] - deducted, to_deduct - deducted
            if not lot[pool]:
                queue.popleft()
    source = make_tables(
        spread_out, member_points=records(LEDGER_COLUMNS, *ledger[::-1])
    )
    actual = collect_by_key(split_points_pools(spread_out, source), "point_id", *POOLS)
    assert actual == {n: tuple(lot[pool] for pool in POOLS) for n, lot in lots.items()}


def test_overlapping_intervals_each_contribute_to_overlap_length(spark):
    schema = "g int, low int, high int"
    intervals_df = literal_table(spark, [(1, 0, 10), (1, 5, 6), (2, 0, 10)], schema)
    covering_intervals = [
        (1, -5, 3, "a"),
        (1, 2, 6, "a"),
        (1, 6, 99, "b"),
        (3, 0, 10, "a"),
    ]
    covering_intervals = literal_table(
        spark, covering_intervals, f"{schema}, kind string"
    )
    result_df = with_overlap_lengths(
        intervals_df, covering_intervals, ["g"], ["a", "b"]
    )
    assert to_sorted_tuples(result_df) == [
        (1, 0, 10, 7, 4),
        (1, 5, 6, 1, 0),
        (2, 0, 10, 0, 0),
    ]


def test_range_join_matches_brute_force_for_many_overlapping_periods(spread_out):
    rng = random.Random(8)
    starts = [rng.randrange(-25_000, 3000) for _ in range(10_000)]
    periods = [
        (date_from_offset(n), date_from_offset(n + int(2 ** rng.uniform(0, 12)) - 2))
        for n in starts
    ]
    periods += [
        (None, None),
        (None, date_from_offset(0)),
        (date_from_offset(0), None),
        (date_from_offset(-9), date.max),
    ]
    dates = [
        date_from_offset(0),
        *(date_from_offset(rng.randrange(-25_000, 3000)) for _ in range(300)),
    ]
    periods = [(n, *period) for n, period in enumerate(periods)]
    periods_df = literal_table(spread_out, periods, "n int, a date, b date")
    dates_df = literal_table(spread_out, [(dt,) for dt in [*dates, None]], "day date")
    joined_df = join_periods(dates_df, "day", periods_df, "a", "b").select("day", "n")
    assert to_sorted_tuples(joined_df) == sorted(
        (dt, n)
        for dt in dates
        for n, start, end in periods
        if (start or dt) <= dt <= (end or dt)
    )
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)


def test_points_use_rules_effective_on_purchase_date(spread_out):
    purchases = [
        (0, 100.0),
        (0, 50.0),
        (1, 100.0),
        (10, -300.0),
        (11, 0.2),
        (21, 100.0),
        (40, 7.9),
    ]
    sales = [
        (n, 1, date_from_offset(offset), "purchase", total)
        for n, (offset, total) in enumerate(purchases)
    ]
    sales += [
        (90, 1, date_from_offset(0), "return", 999.0),
        (91, None, date_from_offset(0), "purchase", 5.0),
    ]
    column_names = "transaction_id member_id transaction_date transaction_type total"
    rules = [
        ("Base", None, 1.0, None, date_from_offset(30)),
        ("Plus", 150.0, 1.15, None, date_from_offset(9)),
    ]
    rules += [("Plus", 0.2, 3.0, date_from_offset(10), date_from_offset(30))]
    result_df = replay_tier_rules(
        spread_out,
        make_tables(spread_out, member_transactions=records(column_names, *sales)),
        rules=literal_table(spread_out, rules, RULE_SCHEMA),
        bonus_windows=literal_table(
            spread_out,
            [
                (date_from_offset(11), date_from_offset(21)),
                (date_from_offset(21), None),
            ],
            WINDOW_SCHEMA,
        ),
        lookback_days=10,
    )
    assert collect_by_key(
        result_df, "transaction_id", "prior_spend", "tier", "multiplier", "points"
    ) == {
        0: (0, "Base", 1, 100),
        1: (0, "Base", 1, 50),
        2: (150, "Plus", 1.15, 115),
        3: (250, "Plus", 3, 900),
        4: (-200, "Base", 1, 1),
        5: (0.2, "Plus", 3, 600),
        6: (0, None, 1, 14),
    }


@pytest.mark.parametrize(
    "periods, complaint",
    [
        ([(0, 5), (5, 9)], "overlap from 2024-01-06"),
        ([(None, 0), (20, 21), (1, None)], "overlap"),
        ([(None, 3), (None, 3)], "overlap from the start"),
        ([(4, 3)], "malformed"),
    ],
)
def test_rejects_overlapping_or_malformed_periods_within_tier(
    spark, periods, complaint
):
    rows = [
        ("Gold", 1.0, 2.0, date_from_offset(start), date_from_offset(end))
        for start, end in periods
    ]
    with pytest.raises(ValueError, match=complaint):
        verify_rules(literal_table(spark, rows, RULE_SCHEMA))
