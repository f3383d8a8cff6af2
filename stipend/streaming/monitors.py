"""Streaming payment monitors: running totals and outlier alerts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stipend import defaults
from stipend.functions.money import total
from stipend.functions.periods import month_start, months_late
from stipend.operators.selection import (
    join_municipalities,
    municipality_totals,
    filter_reference_year,
)
from stipend.plans.steps import OUTLIER_BASELINE_TABLE
from stipend.reports.audits import filter_outliers
from stipend.schema import PAYMENT_VALUE_COLUMNS
from stipend.sources.warehouse import Transaction, Warehouse
from stipend.streaming.sink import start_stream

MONTHLY_TOTALS_TABLE = "monthly_totals"
OUTLIER_ALERTS_TABLE = "outlier_alerts"


def stream_monthly_totals(
    warehouse: Warehouse,
    payments: DataFrame,
    *,
    cutoff: Decimal = defaults.HIGH_PAYMENT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update `monthly_totals` for each state and reference month.

    Payments in arrears can update arbitrarily old months, so no month is ever finalized.
    """
    metrics = {
        "payments": F.count("*"),
        "total_amount": total(),
        "high_payments": F.count_if(F.col("amount") > cutoff),
        "arrears_amount": total(F.when(months_late() > 0, F.col("amount"))),
    }
    merge_aggs = [
        (total if name.endswith("amount") else F.sum)(name).alias(name)
        for name in metrics
    ]

    def merge_batch_totals(txn: Transaction, batch_df: DataFrame) -> None:
        batch_totals_df = (
            join_municipalities(batch_df, txn.read("municipalities"))
            .groupBy("state", month_start("reference_month").alias("month"))
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
        )
        combined_df = txn.read_or_empty(
            MONTHLY_TOTALS_TABLE, batch_totals_df.schema
        ).union(batch_totals_df)
        txn.replace(
            MONTHLY_TOTALS_TABLE, combined_df.groupBy("state", "month").agg(*merge_aggs)
        )

    return start_stream(
        payments, warehouse, MONTHLY_TOTALS_TABLE, merge_batch_totals, interval
    )


def stream_outlier_alerts(
    warehouse: Warehouse,
    payments: DataFrame,
    *,
    year: int = defaults.YEAR,
    factor: Decimal = defaults.OUTLIER_FACTOR,
    interval: str | None = None,
) -> StreamingQuery:
    """Append incoming payments above `factor` times their municipality's mean to `outlier_alerts`.

    The baseline means are computed from the stored payments on the first run and persisted, so
    that a restart neither rescans the history nor changes which rows raise an alert.
    """
    baseline_table = f"{OUTLIER_BASELINE_TABLE}_{year}"
    if baseline_table not in warehouse.tables:
        history_df = filter_reference_year(warehouse.read("payments"), year)
        warehouse.replace(baseline_table, municipality_totals(history_df))

    def append_alerts(txn: Transaction, batch_df: DataFrame) -> None:
        alerts_df = filter_outliers(batch_df, txn.read(baseline_table), factor)
        txn.append(
            OUTLIER_ALERTS_TABLE,
            alerts_df.select(*PAYMENT_VALUE_COLUMNS, "municipality_avg"),
        )

    return start_stream(
        filter_reference_year(payments, year),
        warehouse,
        OUTLIER_ALERTS_TABLE,
        append_alerts,
        interval,
    )
