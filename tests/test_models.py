"""Evaluate the models on held-out months and on synthetic data with injected patterns."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from stipend.models import anomalies, clusters
from stipend.plans import learning
from stipend.queries import learning as queries
from stipend.queries import create_temp_warehouse
from stipend.schema import STAR_TABLES
from tests import small_country
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    month,
    with_payment_ids,
    make_payment,
    rows,
    run_sql,
    make_warehouse,
)

EXITS_SQL = """
    SELECT person_id, NOT bool_or(strftime(payroll_month, '%Y-%m') = '2024-06') AS exited,
           sum(amount::DOUBLE) FILTER (strftime(payroll_month, '%Y-%m') = '2024-05') AS may_amount
    FROM payments GROUP BY 1 HAVING may_amount IS NOT NULL
"""
PAYROLL_COUNTS_SQL = """
    SELECT municipality_id, count(DISTINCT person_id) FILTER (payroll = '2024-05') AS may_persons,
           count(DISTINCT person_id) FILTER (payroll = '2024-06') AS june_persons
    FROM municipalities
    LEFT JOIN (SELECT *, strftime(payroll_month, '%Y-%m') AS payroll FROM payments)
    USING (municipality_id) GROUP BY 1
"""
FEATURES_SQL = """
    SELECT municipality_id, avg(amount) AS avg_amount, avg((amount > 700)::INT) AS high_share,
           avg((payroll_month > last_day(reference_month))::INT) AS late_share,
           count(DISTINCT person_id) FILTER (months = 6) / count(DISTINCT person_id)
               AS continuous_share
    FROM (SELECT *, count(DISTINCT month(reference_month))
                        OVER (PARTITION BY municipality_id, person_id) AS months
          FROM payments WHERE year(reference_month) = 2024)
    GROUP BY 1
"""


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.fixture
def sample(spark, sample_tables):
    return create_temp_warehouse(spark, sample_tables, *STAR_TABLES)


def drop_june_payments(warehouse):
    warehouse.replace(
        "payments", warehouse.read("payments").where("month(payroll_month) < 6")
    )
    return warehouse


def test_exit_model_beats_amount_baseline_without_data_leakage(sample, sample_tables):
    scores = learning.predict_exit(sample)
    labels_pdf = run_sql(sample_tables, EXITS_SQL).df()
    scores_pdf = scores.toPandas().merge(labels_pdf, on=["person_id", "exited"])
    auc = roc_area(scores_pdf.exited, scores_pdf.exit_probability)
    assert len(scores_pdf) == len(labels_pdf) == scores.count()
    assert auc > roc_area(scores_pdf.exited, -scores_pdf.may_amount) + 0.03
    assert scores_pdf.exit_probability.mean() == pytest.approx(
        scores_pdf.exited.mean(), abs=0.03
    )
    assert sample.read("exit_quality").first().roc_area == pytest.approx(auc, abs=1e-12)
    assert PipelineModel.load(sample.marks[learning.EXIT_MODEL]).stages

    scores_without_june = learning.predict_exit(drop_june_payments(sample))
    assert_rows(rows(scores_without_june.drop("exited")), rows(scores.drop("exited")))
    assert learning.EXIT_QUALITY not in sample.tables


def test_forecast_is_comparable_to_naive_baseline_without_data_leakage(sample):
    forecast = learning.forecast_beneficiaries(sample)
    forecast_pdf = forecast.toPandas()
    error, naive_error = (
        (forecast_pdf[prediction_col] - forecast_pdf.actual_persons).abs().sum()
        for prediction_col in ("forecast_persons", "last_persons")
    )
    assert error <= 1.1 * naive_error and error != naive_error
    assert_rows(
        rows(sample.read("forecast_errors")),
        [(error, naive_error, error / naive_error)],
    )

    forecast_without_june = learning.forecast_beneficiaries(drop_june_payments(sample))
    assert_rows(
        rows(forecast_without_june.drop("actual_persons")),
        rows(forecast.drop("actual_persons")),
    )


def test_forecast_extrapolates_linear_trends_and_clips_at_zero(spark, tmp_path):
    monthly_counts = {10: [10, 20, 30, 40, 50], 11: [33, 25, 17, 9, 1], 20: [5] * 5}
    payments = [
        make_payment(person, municipality, payroll)
        for municipality, counts in monthly_counts.items()
        for payroll, count in enumerate(counts, start=1)
        for person in range(count)
    ]
    tables = {**small_country.TABLES, "payments": with_payment_ids(payments)}
    forecast = learning.forecast_beneficiaries(
        make_warehouse(spark, tmp_path, **tables)
    )
    predictions = dict(rows(forecast, "municipality_id", "forecast_persons"))
    assert predictions == pytest.approx({10: 60, 11: 0, 12: 0, 20: 5, 30: 0}, abs=0.5)


def test_models_handle_missing_history(spark, tmp_path):
    tables = {
        **small_country.TABLES,
        "payments": with_payment_ids([make_payment(1, 10, 5)]),
    }
    warehouse = make_warehouse(spark, tmp_path, **tables)
    assert_rows(rows(learning.predict_exit(warehouse)), [(1, True, 0.5)])
    assert rows(learning.forecast_beneficiaries(warehouse))[0] == (10, 1, 0, 1.0)
    assert rows(learning.cluster_municipalities(warehouse)) == [(10, 600, 0, 0, 0, 0)]


def test_predictions_cover_edge_case_tables(spark, awkward):
    exits = queries.predict_exit(spark, awkward).where(
        "exit_probability BETWEEN 0 AND 1"
    )
    expected_sql = f"SELECT person_id, exited FROM ({EXITS_SQL})"
    assert_matches_sql(exits.drop("exit_probability"), awkward, expected_sql)
    forecast = queries.forecast_beneficiaries(spark, awkward)
    finite_forecast = forecast.where("forecast_persons BETWEEN 0 AND 1000")
    assert_matches_sql(
        finite_forecast.drop("forecast_persons"), awkward, PAYROLL_COUNTS_SQL
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward"])
def test_municipalities_are_assigned_to_nearest_centroid(spark, request, tables):
    folder = request.getfixturevalue(tables)
    result = queries.cluster_municipalities(spark, folder)
    assert_matches_sql(result.drop("cluster"), folder, FEATURES_SQL)
    result_pdf = result.toPandas()
    features = result_pdf[clusters.FEATURES]
    scaled = ((features - features.mean()) / features.std()).fillna(0)
    centroids = scaled.groupby(result_pdf.cluster).mean()
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == result_pdf.cluster).all()


def test_clustering_raises_if_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(clusters, "ITERATIONS", 1)
    monkeypatch.setattr(clusters, "ATTEMPTS", 1)
    features = spark.range(9).selectExpr(
        "id AS municipality_id", *(f"id AS {name}" for name in clusters.FEATURES)
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        clusters.cluster_municipalities(features)


def test_four_distinct_feature_vectors_yield_four_clusters(spark, tmp_path):
    amounts = ["100"] * 50 + ["100.01", "100.02", "600"]
    payments = with_payment_ids(
        make_payment(1, municipality, 1, amount)
        for municipality, amount in enumerate(amounts)
    )
    warehouse = make_warehouse(spark, tmp_path, payments=payments)
    learning.cluster_municipalities(warehouse)
    assert_rows(
        rows(warehouse.read("cluster_profiles"), "avg_amount", "municipalities"),
        [(100, 50), (100.01, 1), (100.02, 1), (600, 1)],
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = Random(7)
    baseline = {
        person: rng.choice(["500", "600", "650", "800"]) for person in range(300)
    }
    normal = [
        make_payment(person, 10, ref_month, baseline[person])
        for person in baseline
        for ref_month in range(1, 7)
    ]
    injected = [
        (make_payment(1, 10, 7, "6000"), {"person", "municipality"}),
        (make_payment(2, 10, 7, "-600"), {"person", "municipality"}),
        (make_payment(900, 11, 1, "9000"), {"municipality"}),
        (make_payment(3, 10, month(1, 2022), baseline[3], payroll=1), {"timing"}),
        *[(make_payment(4, 10, 7, baseline[4]), {"repeat"})] * 3,
    ]
    payments = make_df(
        spark, "payments", with_payment_ids([row for row, _ in injected] + normal)
    )
    municipalities = make_df(spark, "municipalities", small_country.MUNICIPALITIES)
    scored = anomalies.payment_anomaly_scores(payments, municipalities)
    _, scores, reasons = zip(
        *rows(scored, "payment_id", "anomaly_score", "main_reason")
    )
    assert min(scores[: len(injected)]) > max(scores[len(injected) :])
    assert all(reason in allowed for reason, (_, allowed) in zip(reasons, injected))


def test_amount_typical_for_municipality_can_be_anomalous_for_person(spark):
    normal = [
        make_payment(person, 10, ref_month, str(300 * person))
        for person in (1, 2, 3)
        for ref_month in (1, 2, 3)
    ]
    payments = make_df(
        spark, "payments", with_payment_ids([make_payment(1, 10, 4, "900"), *normal])
    )
    municipalities = make_df(spark, "municipalities", small_country.MUNICIPALITIES)
    scores = rows(
        anomalies.payment_anomaly_scores(payments, municipalities),
        "payment_id",
        "person_score",
    )
    assert scores[0][1] > 1
    assert [score for _, score in scores[1:]] == pytest.approx([0] * 9)


def test_every_payment_gets_one_finite_score(spark, awkward, nothing_is_small):
    scored = queries.payment_anomaly_scores(spark, awkward).where(
        "anomaly_score BETWEEN 0 AND 999"
    )
    assert_matches_sql(
        scored.select("payment_id"), awkward, "SELECT payment_id FROM payments"
    )
