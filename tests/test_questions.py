import re

import pytest

from punchcard.definitions import get_sql_definition
from punchcard.jobs import discover_jobs
from punchcard.programme import AS_OF
from punchcard.questions.catalog import QUESTIONS
from punchcard.questions.pack import answer_question, business_question_pack
from punchcard.views.publish import VIEW_COLUMNS, publish_views
from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    connect_duckdb,
    to_sorted_tuples,
)

SPARK_COMPAT_MACROS = """
    CREATE MACRO rint(x) AS round_even(x, 0);
    CREATE MACRO add_months(d, n) AS (d + to_months(n))::DATE;
    CREATE MACRO date_format(d, pattern) AS strftime(d, '%Y-%m')"""


def test_saved_answers_match_duckdb(spark, data_dir, tmp_path):
    source = data_dir / "sf0.01"
    row_counts = collect_by_key(
        business_question_pack(spark, source, tmp_path), "question", "row_count"
    )
    assert len(row_counts) == 25 and all(row_counts.values())

    conn = connect_duckdb(source)
    jobs = discover_jobs()
    conn.sql(SPARK_COMPAT_MACROS)
    for view in VIEW_COLUMNS:
        conn.sql(get_sql_definition(jobs[view.removeprefix("v_")])).create(view)
    for name, question in QUESTIONS.items():
        params = {"as_of": f"DATE '{AS_OF}'"} | {
            k: repr(v) for k, v in question.defaults.items()
        }
        expected = conn.sql(re.sub(r":(\w+)", r"{\1}", question.sql).format(**params))
        actual = spark.read.parquet(str(tmp_path / name)).toArrow()
        assert_same_rows(actual, expected.to_arrow_table(), name)
        assert row_counts[name] == actual.num_rows


def test_answers_match_hand_computed_values(spark, programme):
    publish_views(spark, programme)
    assert to_sorted_tuples(
        answer_question(spark, "active_members_in_tier", tier="Bronze")
    ) == [(1,)]
    assert to_sorted_tuples(answer_question(spark, "opt_in_percentages")) == [
        (50.0, 0.0)
    ]
    assert to_sorted_tuples(
        answer_question(spark, "revenue_this_year", as_of=day("2025-06-01"))
    ) == [(250.0, 2, 125.0)]
    assert (
        answer_question(spark, "outstanding_coupon_value").first().outstanding_coupons
        == 1
    )
    assert [
        row.member_id for row in answer_question(spark, "members_at_risk").collect()
    ] == [3, 4]
    assert [
        row.member_id
        for row in answer_question(spark, "top_members_by_spend", n=2).collect()
    ] == [3, 1]
    with pytest.raises(ValueError, match="limit"):
        answer_question(spark, "top_brands", limit=3)
