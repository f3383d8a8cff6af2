"""Train the models and publish their results together with evaluation metrics."""

from datetime import date
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from stipend import defaults
from stipend.functions.periods import in_payroll_month
from stipend.models import anomalies, clusters, exits, forecast
from stipend.sources.scratch import scratch_table
from stipend.sources.warehouse import Transaction, Warehouse

EXIT_MODEL = "exit_model"
EXIT_QUALITY = "exit_quality"
FORECAST_ERRORS = "forecast_errors"
CLUSTER_PROFILES = "cluster_profiles"


def _store_prediction_metrics(
    txn: Transaction, month: date, table: str, metrics: DataFrame
) -> None:
    """Write `metrics` to `table`, or drop the table if `month` has no payments yet."""
    if txn.read("payments").filter(in_payroll_month(month)).isEmpty():
        txn.drop(table)
    else:
        txn.replace(table, metrics)


def predict_exit(warehouse: Warehouse, month: date = defaults.LAST_MONTH) -> DataFrame:
    """Predict which persons on the previous month's payroll will not be paid in `month`.

    Publishes and returns `exit_scores`, and publishes `exit_quality` if `month` has payments.
    Scores come from the saved model, whose path is stored in `warehouse.marks` as `exit_model`.
    """
    payments = warehouse.read("payments")
    features = exits.payroll_histories(
        payments, warehouse.read("municipalities"), month
    )
    with warehouse.change() as txn, scratch_table(features) as histories:
        model_path = txn.marks[EXIT_MODEL] = f"{txn.root}/_models/exit-{uuid4().hex}"
        exits.train_exit_model(histories).save(model_path)
        scores = exits.score_exits(PipelineModel.load(model_path), histories)
        predictions = txn.replace(
            "exit_scores", exits.with_actual_exits(scores, payments, month)
        )
        _store_prediction_metrics(
            txn, month, EXIT_QUALITY, exits.exit_quality(predictions)
        )
    return predictions


def forecast_beneficiaries(
    warehouse: Warehouse, month: date = defaults.LAST_MONTH
) -> DataFrame:
    """Forecast beneficiary counts for `month` from earlier payrolls.

    Publishes and returns `beneficiary_forecast`, and publishes `forecast_errors` if `month` has
    payments.
    """
    payments = warehouse.read("payments")
    municipalities = warehouse.read("municipalities")
    counts = forecast.payroll_counts(payments, municipalities, month)
    with warehouse.change() as txn:
        forecasts = txn.replace(
            "beneficiary_forecast", forecast.forecast_persons(counts)
        )
        _store_prediction_metrics(
            txn, month, FORECAST_ERRORS, forecast.forecast_errors(forecasts)
        )
    return forecasts


def cluster_municipalities(
    warehouse: Warehouse, year: int = defaults.YEAR
) -> DataFrame:
    """Publish and return `municipality_clusters`, and publish their `cluster_profiles`."""
    features = clusters.municipality_features(warehouse.read("payments"), year=year)
    with warehouse.change() as txn:
        assignments = txn.replace(
            "municipality_clusters", clusters.cluster_municipalities(features)
        )
        txn.replace(CLUSTER_PROFILES, clusters.cluster_profiles(assignments))
    return assignments


def score_anomalies(warehouse: Warehouse) -> DataFrame:
    """Publish and return `anomaly_scores`, with one row per payment."""
    scores = anomalies.payment_anomaly_scores(
        warehouse.read("payments"), warehouse.read("municipalities")
    )
    return warehouse.replace("anomaly_scores", scores)
