from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, when

from punchcard import FolderTables
from punchcard.models.churn import churn_prediction
from punchcard.models.forecast import revenue_forecast
from punchcard.models.fraud import fraud_risk_scores, linked_accounts
from punchcard.models.router import predict_domains, question_router_model
from punchcard.sources.literals import literal_table
from tests.support import (
    collect_by_key,
    day,
    connect_duckdb,
    records,
    make_tables,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def large(spark, data_dir):
    return FolderTables(spark, data_dir / "sf0.1")


def test_router_is_accurate_on_held_out_sessions(spark, large, tmp_path):
    predictions_df = question_router_model(spark, large, tmp_path)
    held_out = predictions_df.where("held_out AND label IS NOT NULL").collect()
    accuracy = np.mean([row.label == row.predicted_domain for row in held_out])
    report = spark.read.parquet(str(tmp_path / "accuracy")).first()
    assert (report.held_out_questions, report.accuracy) == (
        len(held_out),
        pytest.approx(accuracy),
    )
    assert accuracy >= 0.8 > report.baseline_accuracy

    corrupted_label = when(col("session_id") % 5 == 0, "service").otherwise(
        col("agent")
    )
    relabelled_tables = large.replacing(
        agent_messages=large["agent_messages"].withColumn("agent", corrupted_label)
    )
    assert to_sorted_tuples(
        question_router_model(spark, relabelled_tables).drop("label")
    ) == to_sorted_tuples(predictions_df.drop("label"))

    # Synthetic questions.
    questions_df = literal_table(
        spark,
        zip(["unused vouchers", "UNUSED Vouchers", "", None]),
        "message_text string",
    )
    model = PipelineModel.load(str(tmp_path / "model"))
    lower, upper, blank, null = (
        row[1:] for row in predict_domains(model, questions_df).collect()
    )
    assert lower == upper and lower[0] == "marketing" and blank == null


def area_under_curve(scores, churned):
    retained_scores = np.sort(scores[~churned])
    count_below, count_at_or_below = (
        np.searchsorted(retained_scores, scores[churned], side)
        for side in ("left", "right")
    )
    return np.mean(count_below + count_at_or_below) / 2 / len(retained_scores)


def test_churn_scores_beat_baseline_auc_and_are_calibrated(spark, large, tmp_path):
    scores_pdf = churn_prediction(spark, large, tmp_path).toPandas()
    churned = scores_pdf.churned.to_numpy()
    model_auc = area_under_curve(scores_pdf.churn_probability.to_numpy(), churned)
    baseline_auc = area_under_curve(scores_pdf.idle_days.to_numpy(), churned)
    assert model_auc > baseline_auc
    assert scores_pdf.churn_probability.mean() == pytest.approx(
        churned.mean(), abs=0.05
    )
    reported_auc = collect_by_key(
        spark.read.parquet(str(tmp_path / "quality")), "predictor", "auc"
    )
    assert reported_auc == pytest.approx(
        {"model": model_auc, "idle_days": baseline_auc}, abs=1e-3
    )


def test_churn_scores_use_only_pre_cutoff_data(spark, awkward_dir):
    tables = FolderTables(spark, awkward_dir)
    scores_df = churn_prediction(spark, tables)
    expected_sql = """
        SELECT member_id,
               DATE '2025-10-03' - max(transaction_date) FILTER (transaction_date < '2025-10-03')
                   AS idle,
               max(transaction_date) < '2025-10-03'
        FROM member_transactions SEMI JOIN loyalty_members USING (member_id)
        GROUP BY member_id HAVING idle IS NOT NULL ORDER BY member_id"""
    assert (
        to_sorted_tuples(scores_df.drop("churn_probability"))
        == connect_duckdb(awkward_dir).sql(expected_sql).fetchall()
    )

    pre_cutoff_tables = tables.replacing(
        member_transactions=tables["member_transactions"].where(
            "transaction_date < '2025-10-03'"
        ),
        loyalty_members=tables["loyalty_members"].withColumns(
            {"tier": lit("Gold"), "member_status": lit("active")}
        ),
    )
    pre_cutoff_scores = collect_by_key(
        churn_prediction(spark, pre_cutoff_tables), "member_id", "churn_probability"
    )
    assert pre_cutoff_scores == pytest.approx(
        collect_by_key(scores_df, "member_id", "churn_probability")
    )


def test_forecast_beats_yearly_mean_baseline(spark, large, tmp_path):
    forecast = revenue_forecast(spark, large, tmp_path).collect()
    weekly_mean_sql = """
        SELECT region, sum(total) / 52 FROM member_transactions JOIN stores USING (store_id)
        WHERE transaction_type = 'purchase' AND region IS NOT NULL
          AND transaction_date BETWEEN '2024-12-30' AND '2025-12-28'
        GROUP BY region"""
    weekly_means = dict(connect_duckdb(large.folder).sql(weekly_mean_sql).fetchall())
    weeks = [day("2025-12-29") + timedelta(weeks=n) for n in range(13)]
    assert sorted(row[:2] for row in forecast) == [
        (region, week) for region in sorted(weekly_means) for week in weeks
    ]

    model_error = sum(
        abs(row.forecast_revenue - row.actual_revenue) for row in forecast
    )
    baseline_error = sum(
        abs(weekly_means[row.region] - row.actual_revenue) for row in forecast
    )
    assert model_error < baseline_error / 2
    assert spark.read.parquet(str(tmp_path / "errors")).first()[1:] == pytest.approx(
        (model_error, baseline_error)
    )


def test_forecast_uses_only_pre_cutoff_data(spark, awkward_dir):
    tables = FolderTables(spark, awkward_dir)
    pre_cutoff_tables = tables.sliced(
        {"member_transactions": "transaction_date < '2025-12-29'"}
    )
    full_result, pre_cutoff_result = (
        to_sorted_tuples(revenue_forecast(spark, t).drop("actual_revenue"))
        for t in (tables, pre_cutoff_tables)
    )
    assert full_result == pre_cutoff_result and all(
        0 <= forecast < 1e9 for *_, forecast in full_result
    )


def test_shared_contacts_link_accounts_transitively(spread_out):
    # Synthetic contacts: each member shares an email with one neighbour and a phone with the other.
    members = [
        (n, f" M{n // 2}@mail.example", f"(555) {(n + 1) // 2:04}")
        for n in range(80, 0, -1)
    ]
    members += [(90, "none", "555-01"), (91, "none", "555-01")]
    source = make_tables(
        spread_out, loyalty_members=records("member_id email phone", *members)
    )
    groups_df = linked_accounts(spread_out, source, edges_per_task=10)
    assert to_sorted_tuples(groups_df) == [
        *((n, 1, 80) for n in range(1, 81)),
        (90, 90, 1),
        (91, 91, 1),
    ]


def test_fraud_scores_flag_anomalies_but_not_high_volume(spark):
    typical_ids = range(1, 101)
    high_volume_id = 200
    returner_id = 201
    insider_id = 202
    transactions = [(m, n % 10 == 0) for m in typical_ids for n in range(10)]
    transactions += [(high_volume_id, n % 9 == 0) for n in range(3000)] + [
        (returner_id, n > 1) for n in range(16)
    ]
    points_entries = [(m, "earn") for m in typical_ids for _ in range(5)] + [
        (insider_id, "adjust")
    ] * 8
    source = make_tables(
        spark,
        loyalty_members=records(
            "member_id",
            *zip([*typical_ids, high_volume_id, returner_id, insider_id, 300]),
        ),
        member_transactions=records(
            "transaction_id member_id transaction_type",
            *(
                (n, m, "return" if is_return else "purchase")
                for n, (m, is_return) in enumerate(transactions)
            ),
        ),
        member_points=records(
            "point_id member_id activity_type points_amount",
            *((n, *entry, 50) for n, entry in enumerate(points_entries)),
        ),
    )
    scores_df = fraud_risk_scores(spark, source)
    flagged = collect_by_key(
        scores_df.where("risk_level <> 'low'"), "member_id", "risk_level", "reasons"
    )
    assert flagged == {
        returner_id: ("high", "returns"),
        insider_id: ("high", "points_credits"),
    }
    assert collect_by_key(scores_df, "member_id", "risk_score")[300] == 0
