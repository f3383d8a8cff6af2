"""Forecasts of each municipality's beneficiary count on the next payroll."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stipend.functions.periods import month_index
from stipend.sources.scratch import materialize, materialize_with_metrics

FEATURES = ["own_trend", "state_trend", "last_change"]


def payroll_counts(
    payments: DataFrame, municipalities: DataFrame, month: date
) -> DataFrame:
    """Count distinct `persons` per municipality and payroll up to `month`, filling gaps with 0.

    `payroll` is 0 for `month`, -1 for the payroll before it, and so on back to the first.
    """
    counts = materialize(
        payments.filter(F.col("payroll_month") <= F.last_day(F.lit(month)))
        .withColumn("payroll", month_index("payroll_month") - month_index(F.lit(month)))
        .groupBy("municipality_id", "payroll")
        .agg(F.count_distinct("person_id").alias("persons"))
    )
    first_payroll = counts.agg(F.least(F.min("payroll"), F.lit(-1))).first()[0]
    payrolls = F.explode(F.sequence(F.lit(first_payroll), F.lit(0))).alias("payroll")
    return (
        municipalities.select("municipality_id", "state", payrolls)
        .join(counts, ["municipality_id", "payroll"], "left")
        .fillna(0, ["persons"])
    )


def _build_examples(counts: DataFrame) -> DataFrame:
    """Build `FEATURES` per municipality and past payroll, labelled with the next count change."""
    window = Window.partitionBy("municipality_id").orderBy("payroll")
    persons = F.col("persons")
    state_total = F.col("in_state")

    def mean_change(count: Column) -> Column:
        return F.try_divide(
            count - F.first(count).over(window), F.row_number().over(window) - 1
        )

    return (
        counts.filter(F.col("payroll") < 0)
        .withColumn(
            "in_state", F.sum(persons).over(Window.partitionBy("state", "payroll"))
        )
        .select(
            "municipality_id",
            "payroll",
            "persons",
            mean_change(persons).alias("own_trend"),
            F.try_divide(mean_change(state_total) * persons, state_total).alias(
                "state_trend"
            ),
            (persons - F.lag(persons).over(window)).alias("last_change"),
            (F.lead(persons).over(window) - persons).alias("label"),
            # Inverse-variance weighting: the variance of a count's change grows with the count.
            (1 / (persons + 1)).alias("weight"),
        )
        .fillna(0, FEATURES)
    )


def forecast_persons(counts: DataFrame) -> DataFrame:
    """Forecast payroll 0 of `payroll_counts` using only earlier payrolls.

    A weighted regression, pooled over all municipalities and months, predicts the next change from
    a municipality's own trend, its state's trend and its latest change. Returns `last_persons`,
    `actual_persons` and `forecast_persons` per municipality.
    """
    has_label = F.col("label").isNotNull()
    has_signal = (F.col("own_trend") != 0) & (F.col("label") != 0)
    examples, metrics = materialize_with_metrics(
        _build_examples(counts), telling=F.count_if(has_signal)
    )
    examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        examples
    )
    latest = examples.filter(F.col("payroll") == -1)
    if metrics["telling"]:
        regression = LinearRegression(
            weightCol="weight", fitIntercept=False, solver="normal"
        )
        latest = regression.fit(examples.filter(has_label)).transform(latest)
    else:
        latest = latest.withColumn("prediction", F.col("own_trend"))
    actual = counts.filter(F.col("payroll") == 0).select(
        "municipality_id", F.col("persons").alias("actual_persons")
    )
    return latest.join(actual, "municipality_id").select(
        "municipality_id",
        F.col("persons").alias("last_persons"),
        "actual_persons",
        F.greatest(F.col("persons") + F.col("prediction"), F.lit(0.0)).alias(
            "forecast_persons"
        ),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row comparing the forecast's total absolute error with a last-payroll baseline."""

    def abs_error(prediction_col: str) -> Column:
        return F.sum(F.abs(F.col(prediction_col) - F.col("actual_persons"))).cast(
            "double"
        )

    return forecasts.agg(
        abs_error("forecast_persons").alias("forecast_error"),
        abs_error("last_persons").alias("repeat_error"),
        F.try_divide(abs_error("forecast_persons"), abs_error("last_persons")).alias(
            "error_ratio"
        ),
    )
