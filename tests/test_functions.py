from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, collect_set, lit

from punchcard.functions import arithmetic, chance, codes, dates, money, text
from punchcard.functions.json_fields import (
    is_json_object,
    parse_json_fields,
    strict_cast_variant,
)
from punchcard.sources.literals import literal_table
from punchcard.sources.schemas import BOOLEAN, DATE, DOUBLE, INT, STRING, TIMESTAMP
from tests.support import day


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate an expression for each value of column ``x`` and return the results in order."""
    df = literal_table(spark, zip(values), f"x {data_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


def test_money_aggregates_are_exact(spark):
    dimes_df = spark.range(100_000).select(lit(0.1).alias("x"))
    assert dimes_df.agg(money.sum_money("x"), money.avg_money("x")).first() == (
        10_000.0,
        0.1,
    )
    assert dimes_df.limit(0).agg(
        money.sum_money("x"), money.avg_money("x")
    ).first() == (0.0, None)


def test_to_cents_handles_inexact_doubles(spark):
    amounts = [1.15, -0.29, float("nan"), float("inf"), None]
    assert evaluate_expression(spark, "double", amounts, money.to_cents("x")) == [
        115,
        -29,
        None,
        None,
        None,
    ]


def test_rounded_percent_matches_decimal_arithmetic(spark):
    pairs = [(part, whole) for part in range(-30, 31) for whole in (-16, 3, 400, 2000)]
    pairs += [(5 * 10**14 - 1, 10**18), (5 * 10**14, 10**18), (9 * 10**18, 9 * 10**18)]
    df = literal_table(spark, [*pairs, (1, 0), (None, 1)], "part bigint, whole bigint")
    actual = [
        row[0]
        for row in df.select(arithmetic.rounded_percent("part", "whole")).collect()
    ]
    expected = [
        (Decimal(100 * p) / w).quantize(Decimal("0.1"), ROUND_HALF_UP) for p, w in pairs
    ]
    assert actual == [*expected, 0, 0]


def test_precise_ratio_exceeds_double_precision(spark):
    n = 10**9
    assert (n - 1) / n == n / (n + 1)
    lower, higher = evaluate_expression(
        spark, "bigint", [n, n + 1], arithmetic.precise_ratio(col("x") - 1, "x")
    )
    assert lower < higher


def test_band_upper_bounds_are_inclusive(spark):
    band_expr = codes.band("x", {"low": 30, "mid": 60}, "high")
    actual = evaluate_expression(spark, "int", [-1, 30, 31, 60, 61, None], band_expr)
    assert actual == ["low", "low", "mid", "mid", "high", None]


def test_shift_months_clamps_to_month_end():
    assert dates.shift_months(day("2024-03-31"), -1) == day("2024-02-29")
    assert dates.shift_months(day("2026-01-15"), -13) == day("2024-12-15")
    assert dates.quarter_start(day("2026-06-30")) == day("2026-04-01")


def test_timestamps_are_utc_regardless_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    utc_ts = datetime(2026, 4, 2, 23, 30, tzinfo=timezone.utc)
    assert evaluate_expression(session, "timestamp", [utc_ts], dates.utc_date("x")) == [
        day("2026-04-02")
    ]
    timestamp_expr = strict_cast_variant(
        parse_json_fields("x", ["at"])["at"], TIMESTAMP
    )
    payloads = ['{"at": "2026-04-02T23:30:00"}', '{"at": "2026-04-03T01:30:00+02:00"}']
    assert evaluate_expression(session, "string", payloads, timestamp_expr) == [
        utc_ts,
        utc_ts,
    ]


def test_is_json_object_accepts_only_single_well_formed_object(spark):
    # Synthetic payloads, deliberately malformed.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        "{}, {}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    malformed += ['{"a":1},null]', '{"a":1},{}] junk', '{"a":1},{"_":"0"}]']
    non_objects = ["[{}]", "null", '"{}"', "7", "", None]
    valid = [" {} ", '{"a": 1, "a": 2}', '{"a": {"b": [1, "]"]}}']
    actual = evaluate_expression(
        spark, "string", [*malformed, *non_objects, *valid], is_json_object("x")
    )
    assert actual == [False] * (len(malformed) + len(non_objects)) + [True] * len(valid)


@pytest.mark.parametrize(
    "data_type, expected",
    [
        (
            STRING,
            {
                '"7"': "7",
                '"\\u00e9"': "é",
                '""': "",
                "7": None,
                "{}": None,
                "null": None,
            },
        ),
        (
            INT,
            {
                "7": 7,
                "7.0": 7,
                "7.5": None,
                '"7"': None,
                "true": None,
                "3000000000": None,
            },
        ),
        (DOUBLE, {"7": 7.0, "10.99": 10.99, "1e2": 100.0, '"n/a"': None, '"1"': None}),
        (BOOLEAN, {"false": False, "1": None, '"true"': None}),
        (
            DATE,
            {'"2026-02-28"': day("2026-02-28"), '"2026-02-30"': None, '"2026"': None},
        ),
        (DATE, {"5": None, '"n/a"': None}),
        (TIMESTAMP, {'"n/a"': None, "1700000000": None, '"12:00:00"': None}),
    ],
)
def test_json_type_mismatch_returns_null(spark, data_type, expected):
    payloads = [f'{{"v": {value}}}' for value in expected]
    actual = evaluate_expression(
        spark,
        "string",
        payloads,
        strict_cast_variant(parse_json_fields("x", ["v"])["v"], data_type),
    )
    assert actual == list(expected.values())


def test_words_extracts_alphanumeric_tokens(spark):
    actual = evaluate_expression(
        spark, "string", ["Top-10 RÉSUMÉS_?", " !", None], text.words("x")
    )
    assert actual == [["top", "10", "résumés"], [], []]


def test_strip_handles_unicode_and_long_whitespace_runs(spark):
    inner = "a" + " " * 200_000 + "b"
    assert evaluate_expression(
        spark, "string", [f"\u00a0\n{inner}\u2003\r\n"], text.strip("x")
    ) == [inner]


def test_random_draws_cover_range_and_skip_zero_weight_choices(spark):
    draw = chance.uniform(1, "test", "id")
    date_expr = chance.date_between(
        draw, lit(day("2024-02-28")), lit(day("2024-03-01"))
    )
    choice_expr = chance.weighted_choice(
        draw, {"never": 0, "rare": 1, "usual": 9, "nor": 0}
    )
    days, choices = (
        spark.range(1000).agg(collect_set(date_expr), collect_set(choice_expr)).first()
    )
    assert sorted(days) == [day("2024-02-28"), day("2024-02-29"), day("2024-03-01")]
    assert sorted(choices) == ["rare", "usual"]
    with pytest.raises(ValueError, match="positive"):
        chance.weighted_choice(draw, {"never": 0})
