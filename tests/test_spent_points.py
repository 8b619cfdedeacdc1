"""Test FIFO allocation of deductions to lots against hand-computed values and a reference queue."""

import random
from collections import defaultdict, deque

from punchcard.operators.intervals import join_overlapping_intervals
from punchcard.rules.pools import points_vintages, trace_spent_points
from punchcard.sources.literals import literal_table
from tests.support import assert_same_rows, day, records, make_tables, to_sorted_tuples

LEDGER_COLUMNS = "point_id member_id activity_date activity_type points_amount"


def test_deductions_are_traced_to_source_lots_and_vintage_months(spark):
    january = day("2025-01-01")
    february = day("2025-02-01")
    ledger = records(
        LEDGER_COLUMNS,
        (1, 1, january, "earn", 100),
        (2, 1, day("2025-01-11"), "redeem", -60),
        (3, 1, february, "earn", 50),
        (4, 1, day("2025-02-10"), "redeem", -70),
        (5, 1, None, "expire", -99),
        (6, 1, None, "bonus", 8),
        (7, 1, february, None, -3),
        (8, 2, january, "redeem", -5),
        (9, None, january, "earn", 5),
    )
    source = make_tables(spark, member_points=ledger)
    assert to_sorted_tuples(trace_spent_points(spark, source)) == [
        (1, 2, 1, "redeemed", 60, january, 10),
        (1, 4, 1, "redeemed", 40, january, 40),
        (1, 4, 3, "redeemed", 30, february, 9),
        (1, 5, 3, "expired", 20, february, None),
        (1, 7, 6, "adjusted", 3, None, None),
    ]
    expected_vintages = [
        (january, 100, 100, 0, 0, 22.0, 0, 0.0),
        (february, 50, 30, 20, 0, 9.0, 0, 40.0),
        (None, 8, 0, 0, 3, None, 5, None),
    ]
    vintages = points_vintages(spark, source)
    assert_same_rows(vintages, literal_table(spark, expected_vintages, vintages.schema))


def test_trace_matches_fifo_reference_when_account_spans_many_partitions(spread_out):
    rng = random.Random(3)
    queues = defaultdict(deque)
    ledger = []
    expected = []
    for point_id in range(5000):
        member_id = rng.choice([1, rng.randrange(200)])
        amount = rng.choice([None, 0, 5, 10, 10, -5, -10, -30, rng.randint(-400, 400)])
        amount = rng.choice([2**31 - 1, -(2**31)]) if point_id > 4900 else amount
        ledger.append((point_id, member_id, None, "redeem", amount))
        queue = queues[member_id]
        unallocated = -(amount or 0)
        if unallocated < 0:
            queue.append((point_id, amount))
        while unallocated > 0 and queue:
            lot_id, lot_balance = queue.popleft()
            expected.append((point_id, lot_id, min(unallocated, lot_balance)))
            if lot_balance > unallocated:
                queue.appendleft((lot_id, lot_balance - unallocated))
            unallocated -= lot_balance
    source = make_tables(
        spread_out, member_points=records(LEDGER_COLUMNS, *ledger[::-1])
    )
    allocations = trace_spent_points(spread_out, source)
    assert (
        to_sorted_tuples(allocations.select("deduction_id", "lot_id", "points"))
        == expected
    )


def test_overlap_join_excludes_adjacent_and_empty_intervals(spark):
    schema = "g int, low int, high int"
    left = literal_table(
        spark, [(1, 0, 4), (1, 6, 9), (1, 7, 7), (2, 0, 9), (1, None, 3)], schema
    )
    right = literal_table(
        spark, [(1, -3, 1), (1, 4, 6), (1, 6, 7), (1, 8, 20), (3, 0, 9)], schema
    )
    pairs = join_overlapping_intervals(left, right, ["g"]).selectExpr(
        "left.low AS a", "right.low", "overlap"
    )
    assert to_sorted_tuples(pairs) == [(0, -3, 1), (6, 6, 1), (6, 8, 1)]
