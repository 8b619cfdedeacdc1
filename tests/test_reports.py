import pytest

from punchcard.reports import baskets, coupons, members, points, products, sales
from punchcard.sources.literals import literal_table
from tests.support import (
    collect_by_key,
    day,
    connect_duckdb,
    records,
    make_tables,
    to_sorted_tuples,
)


def test_churn_risk_list_includes_members_only_past_inactivity_threshold(
    spark, programme
):
    assert collect_by_key(
        members.churn_risk_list(spark, programme), "member_id", "priority"
    ) == {3: 1, 4: 2}
    next_day_df = members.churn_risk_list(spark, programme, as_of=day("2026-04-02"))
    assert collect_by_key(next_day_df, "member_id", "priority") == {3: 1, 2: 2, 4: 3}


def test_lookup_by_name_returns_each_matching_member_once(spark, programme):
    names_df = literal_table(
        spark, zip(["Ada STONE", "ada stone", "nobody", None]), "lookup_name string"
    )
    columns = ("tenure_months", "points_balance", "total_spend", "days_since_visit")
    actual = collect_by_key(
        members.member_lookup(spark, programme, names_df), "member_id", *columns
    )
    assert actual == {1: (4, 20, 100.0, 10), 3: (35, 0, 200.0, 181)}


def test_lookup_by_id_finds_member_with_null_name(spark, programme):
    ids_df = literal_table(spark, [(4,), (77,)], "member_id bigint")
    result_df = members.member_lookup(spark, programme, ids_df)
    assert collect_by_key(result_df, "member_id", "lookup_name", "total_spend") == {
        4: (None, 0.0)
    }


def test_members_without_a_score_are_counted_but_not_averaged(spark, programme):
    scores_df = literal_table(
        spark, [(1, 90), (2, 10), (5, 0)], "member_id bigint, score int"
    )
    assert set(
        to_sorted_tuples(members.engagement_score_trend(spark, programme, scores_df))
    ) == {
        ("all", None, 4, 50.0),
        ("month", day("2026-03-01"), 1, 90.0),
        ("month", day("2025-10-01"), 2, 10.0),
        ("month", None, 1, None),
    }


def test_rating_buckets_include_upper_bound(spark, programme):
    ratings_df = literal_table(
        spark, [("OIL", 4.0), ("PAD", 1.0), ("?", 5.0)], "sku string, rating double"
    )
    assert to_sorted_tuples(products.product_ratings(spark, programme, ratings_df)) == [
        ("Brakes", 1, 1, 1.0, 0, 1, 0, 0, 0),
        ("Fluids", 1, 1, 4.0, 1, 0, 0, 1, 0),
        ("Gifts", 1, 0, None, 0, 0, 0, 0, 0),
    ]


def test_baskets_count_once_per_brand_among_hundreds_of_brands(spark):
    line_items = [
        (basket, f"P{n}") for basket in (1, 2, 3) for n in range(0, 200, basket)
    ] * 2
    source = make_tables(
        spark,
        sku_reference=records("sku brand", *((f"P{n}", str(n)) for n in range(200))),
        member_transactions=[
            {"transaction_id": n, "transaction_type": "purchase"} for n in range(4)
        ],
        transaction_items=records(
            "transaction_id sku is_return", *((*row, False) for row in line_items)
        ),
    )
    expected = {
        str(n): sum(n % basket == 0 for basket in (1, 2, 3)) for n in range(200)
    }
    assert collect_by_key(
        baskets.basket_profile(spark, source), "label", "baskets"
    ) == expected | {None: 3}


def test_reporting_periods_are_relative_to_as_of_date(spark, programme):
    declining_df = products.declining_categories(
        spark, programme, as_of=day("2025-12-15"), months=1
    )
    assert collect_by_key(declining_df, "category", "base_revenue", "is_declining") == {
        "Fluids": (199.99, True),
        "Gifts": (50.0, True),
        "Brakes": (0.0, False),
    }
    for as_of, expected_count in ((day("2026-03-31"), 2), (day("2026-04-01"), 1)):
        assert (
            coupons.coupon_liability(spark, programme, as_of=as_of).first().outstanding
            == expected_count
        )


def test_trends_support_weekly_grain_and_reject_unknown_grain(spark, programme):
    weekly_points = collect_by_key(
        points.points_flow(spark, programme, grain="week"), "week", "points"
    )
    week_starts = map(day, ("2026-02-23", "2026-03-02", "2026-03-09", "2026-03-16"))
    assert weekly_points == dict(zip(week_starts, (150, 80, -10, -200)))
    with pytest.raises(ValueError, match="fortnight"):
        sales.transaction_trend(spark, programme, grain="fortnight")


EXACT_BUYERS_SQL = """
    WITH bought AS (
        SELECT level, if(level = 'region', region, NULL) AS region, transaction_date, member_id
        FROM (SELECT *, unnest(['region', 'network']) AS level
              FROM member_transactions JOIN stores USING (store_id))
        WHERE transaction_type = 'purchase' AND member_id IS NOT NULL
    )
    SELECT level, region, transaction_date + age::INT AS day, count(*), count(DISTINCT member_id)
    FROM (SELECT *, unnest(range(90)) AS age FROM bought)
    WHERE day <= (SELECT max(transaction_date) FROM bought)
    GROUP BY ALL"""


def test_rolling_buyers_are_close_to_the_exact_count(
    spark, data_dir, awkward_dir, empty_dir
):
    for source in (data_dir / "sf0.1", awkward_dir):
        expected = {
            row[:3]: row[3:]
            for row in connect_duckdb(source).sql(EXACT_BUYERS_SQL).fetchall()
        }
        actual = {
            row[:3]: row[3:]
            for row in to_sorted_tuples(sales.rolling_active_buyers(spark, source))
        }
        dates = [key[2] for key in expected]
        assert len(actual) == len({key[:2] for key in expected}) * (
            (max(dates) - min(dates)).days + 1
        )
        for key, (purchases, buyers) in actual.items():
            exact_purchases, exact_buyers = expected.get(key, (0, 0))
            assert purchases == exact_purchases
            assert abs(buyers - exact_buyers) <= 0.05 * exact_buyers
    assert sales.rolling_active_buyers(spark, empty_dir).count() == 0
