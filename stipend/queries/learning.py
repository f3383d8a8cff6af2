"""Machine learning queries. Predictive models hold out the last payroll of the half year."""

from pyspark.sql import DataFrame, SparkSession

from stipend.models import anomalies
from stipend.plans import learning
from stipend.queries import create_temp_warehouse
from stipend.schema import STAR_TABLES
from stipend.sources.tables import read_tables


def predict_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the June exit probability and actual outcome for each person on May's payroll."""
    return learning.predict_exit(create_temp_warehouse(spark, data_dir, *STAR_TABLES))


def forecast_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's May and June beneficiary counts with the forecast for June."""
    forecasts = learning.forecast_beneficiaries(
        create_temp_warehouse(spark, data_dir, *STAR_TABLES)
    )
    column_mapping = {"last_persons": "may_persons", "actual_persons": "june_persons"}
    return forecasts.withColumnsRenamed(column_mapping)


def cluster_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's payment features and its assignment to one of four clusters."""
    return learning.cluster_municipalities(
        create_temp_warehouse(spark, data_dir, "payments")
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payment with its anomaly scores."""
    tables = read_tables(spark, data_dir, "payments", "municipalities")
    return anomalies.payment_anomaly_scores(*tables)
