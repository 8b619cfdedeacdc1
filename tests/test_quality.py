import random
from dataclasses import replace
from datetime import date

import pytest

from punchcard import FrameTables
from punchcard.programme import TIERS
from punchcard.quality import checks
from punchcard.quality.advice import ADVICE, DEFAULT_ADVICE
from punchcard.quality.limits import ROW_RANGES, Limits
from punchcard.quality.normalize import to_canonical_code, normalize_values
from punchcard.quality.scorecard import diagnostics, quality_scorecard, summarise
from punchcard.sources.literals import literal_table
from tests.support import (
    collect_by_key,
    connect_duckdb,
    make_df,
    records,
    make_tables,
    to_sorted_tuples,
    write_folder,
)

RELAXED_ROW_LIMITS = Limits(row_ranges=dict.fromkeys(ROW_RANGES, (0, 10_000)))


def make_valid_dataset():
    """Build a small loyalty dataset that passes every quality check."""
    rng = random.Random(1)
    tier_ranks = [0] * 60 + [1] * 25 + [2] * 10 + [3] * 5
    members = records(
        "member_id tier member_status enrollment_date opt_in_email",
        *(
            (n, TIERS[r], "active", date(2024 - r, 1, 1), r > 0)
            for n, r in enumerate(tier_ranks)
        ),
    )
    dates = [date(2023, 1, 5), *[date(2025, 12, 5)] * 3, date(2025, 6, 5)]
    visits = [
        (n, rank) for n, rank in enumerate(tier_ranks) for _ in range(3 + 2 * rank)
    ]
    sales = [
        {
            "transaction_id": n,
            "member_id": member_id,
            "store_id": int(n % 3 == 0),
            "transaction_date": rng.choice(dates),
            "transaction_type": "return" if n % 12 == 0 else "purchase",
            "total": 10.0 * (rank + 1),
            "channel": "online" if n % 5 == 0 else "in-store",
        }
        for n, (member_id, rank) in enumerate(visits)
    ]
    line_items = [
        (n, n, "P", "AAABBCDEFG"[n % 10], 5.0, n % 50 == 0) for n in range(300)
    ]
    coupons = [
        (n, n % 2, n, "redeemed" if n > 60 and n % 2 else "issued") for n in range(100)
    ]
    return {
        "stores": records(
            "store_id store_name region", (0, "Mill", "East"), (1, "Dock", "West")
        ),
        "sku_reference": [{"sku": "P"}],
        "coupon_rules": records(
            "rule_id campaign_name discount_type", (0, "A", "x"), (1, "B", "y")
        ),
        "csr": records("csr_id department", (0, "Desk"), (1, "Fraud"), (2, "Tiers")),
        "loyalty_members": members,
        "member_transactions": sales,
        "transaction_items": records(
            "item_id transaction_id sku category line_total is_return", *line_items
        ),
        "coupons": records("coupon_id coupon_rule_id member_id status", *coupons),
        "csr_activities": records(
            "activity_id csr_id member_id activity_type",
            *((n, n % 3, n, "ba"[n % 2]) for n in range(4)),
        ),
    }


@pytest.fixture(scope="module")
def healthy_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("healthy"), **make_valid_dataset())


def test_all_checks_pass_on_valid_data(spark, healthy_dir, tmp_path):
    assert to_sorted_tuples(
        quality_scorecard(spark, healthy_dir, tmp_path, limits=RELAXED_ROW_LIMITS)
    ) == [
        ("Census", 4, 0, 0, "PASS"),
        ("Distributions", 11, 0, 0, "PASS"),
        ("Logic", 8, 0, 0, "PASS"),
        ("Overall", 23, 0, 0, "PASS"),
    ]
    assert (
        collect_by_key(
            spark.read.parquet(str(tmp_path / "results")), "check_name"
        ).keys()
        == ADVICE.keys()
    )
    assert spark.read.parquet(str(tmp_path / "diagnostics")).count() == 0


def test_all_checks_warn_or_fail_with_diagnostics_on_nearly_empty_load(spark, tmp_path):
    partial_tables = {
        "loyalty_members": records("member_id tier", (1, "Bronze"), (2, "Silver")),
        "member_transactions": records(
            "transaction_id member_id transaction_type total",
            (1, 1, "purchase", 5.0),
            (2, 2, "purchase", 5.0),
        ),
        "coupons": [{"coupon_id": 1, "status": "expired"}],
    }
    source = FrameTables(
        spark,
        {name: make_df(spark, name, rows) for name, rows in partial_tables.items()},
    )
    assert to_sorted_tuples(
        quality_scorecard(spark, source, tmp_path, limits=RELAXED_ROW_LIMITS)
    ) == [
        ("Census", 0, 1, 3, "FAIL"),
        ("Distributions", 0, 7, 4, "FAIL"),
        ("Logic", 0, 2, 6, "FAIL"),
        ("Overall", 0, 10, 13, "FAIL"),
    ]
    actual = collect_by_key(
        spark.read.parquet(str(tmp_path / "diagnostics")), "check_name"
    )
    assert {
        name: (row["likely_cause"], row["remedy"]) for name, row in actual.items()
    } == ADVICE
    assert actual["row_counts"]["metric"] == 7
    assert "stores 0" in actual["row_counts"]["detail"]


def test_scorecard_matches_standalone_checks(spark, data_dir, tmp_path):
    source = data_dir / "sf0.01"
    quality_scorecard(spark, source, tmp_path)
    scorecard_results = collect_by_key(
        spark.read.parquet(str(tmp_path / "results")), "check_name", "metric", "status"
    )
    for run_checks in (
        checks.mix_checks,
        checks.product_store_checks,
        checks.campaign_service_checks,
        checks.tier_checks,
        checks.lifecycle_checks,
    ):
        standalone_results = collect_by_key(
            run_checks(spark, source), "check_name", "metric", "status"
        )
        assert all(
            scorecard_results[name] == pytest.approx(result)
            for name, result in standalone_results.items()
        )


def test_custom_checks_are_counted_and_get_default_advice(spark):
    rows = [("Own", "zip_codes", "WARN"), ("Own", "names", "PASS")]
    results_df = literal_table(
        spark, rows, "block string, check_name string, status string"
    )
    assert to_sorted_tuples(summarise(results_df)) == [
        ("Overall", 1, 1, 0, "WARN"),
        ("Own", 1, 1, 0, "WARN"),
    ]
    actual = collect_by_key(
        diagnostics(results_df), "check_name", "likely_cause", "remedy"
    )
    assert actual == {"zip_codes": DEFAULT_ADVICE}


@pytest.mark.parametrize(
    "returns, verdict", [(19, (1.0, "PASS")), (401, (20.1, "FAIL"))]
)
def test_percentages_are_rounded_half_up_before_threshold_check(
    spark, returns, verdict
):
    sales = [(n, "return" if n < returns else "purchase") for n in range(2000)]
    source = make_tables(
        spark, member_transactions=records("transaction_id transaction_type", *sales)
    )
    actual = collect_by_key(
        checks.mix_checks(spark, source), "check_name", "metric", "status"
    )
    assert actual["return_rate"] == verdict


def test_thresholds_are_configurable(spark, programme):
    relaxed_limits = replace(Limits(), return_share=(0, 50))
    actual = collect_by_key(
        checks.mix_checks(spark, programme, limits=relaxed_limits),
        "check_name",
        "metric",
        "status",
    )
    assert actual["return_rate"] == (40.0, "PASS")


def test_checks_write_supporting_metrics(spark, healthy_dir, programme, tmp_path):
    checks.campaign_service_checks(spark, healthy_dir, tmp_path)
    checks.lifecycle_checks(spark, programme, tmp_path)

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    assert collect_by_key(
        read_output("campaigns"), "campaign_name", "redemption_pct"
    ) == {"A": 0, "B": 40}
    assert collect_by_key(
        read_output("discount_types"), "discount_type", "redemption_pct"
    ) == {"x": 0, "y": 40}
    assert to_sorted_tuples(read_output("departments"))[0] == ("Desk", 2, ["a", "b"])
    recency_buckets = ("never_shopped", "recent", "cooling", "churn_candidates")
    assert collect_by_key(read_output("member_recency"), "tier", *recency_buckets) == {
        "Silver": (1, 0, 0, 0),
        "Gold": (0, 1, 0, 0),
        "Bronze": (0, 0, 1, 0),
        "Platinum": (0, 0, 0, 1),
    }


def test_approximate_median_enrollment_date_is_within_one_rank(
    spark, data_dir, awkward_dir
):
    for source in (data_dir / "sf0.1", awkward_dir):
        query = """SELECT tier, list(enrollment_date ORDER BY enrollment_date) FROM loyalty_members
                   WHERE enrollment_date IS NOT NULL GROUP BY tier"""
        dates_by_tier = dict(connect_duckdb(source).sql(query).fetchall())
        actual = collect_by_key(checks.enrollment_timing_check(spark, source), "tier")
        assert actual.keys() == dates_by_tier.keys()
        platinum_is_earlier = (
            actual["Platinum"]["median_date"] < actual["Bronze"]["median_date"]
        )
        for tier, dates in dates_by_tier.items():
            median_candidates = [
                d for rank, d in enumerate(dates, 1) if abs(rank - len(dates) / 2) <= 1
            ]
            row = actual[tier]
            assert row["median_date"] in median_candidates
            assert (row["earliest_date"], row["latest_date"]) == (dates[0], dates[-1])
            assert (row["members"], row["status"]) == (
                len(dates),
                "PASS" if platinum_is_earlier else "WARN",
            )


def test_normalize_values_preserves_rows_and_nulls(spark, tmp_path):
    statuses = [" Lapsed ", "unheard of ", None]
    source = make_tables(
        spark,
        loyalty_members=records("member_id member_status", *enumerate(statuses)),
        coupons=records("coupon_id status", *enumerate(statuses)),
    )
    normalize_values(spark, source, tmp_path)
    members_df = spark.read.parquet(str(tmp_path / "loyalty_members.parquet"))
    coupons_df = spark.read.parquet(str(tmp_path / "coupons.parquet"))
    assert collect_by_key(members_df, "member_id", "member_status") == {
        0: "inactive",
        1: "unheard of ",
        2: None,
    }
    assert collect_by_key(coupons_df, "coupon_id", "status") == {
        0: "expired",
        1: "unheard of ",
        2: None,
    }
    with pytest.raises(ValueError, match="more than one code"):
        to_canonical_code("status", {"open": ["new"], "issued": ["New"]})
