"""Exit (churn) prediction: which beneficiaries on one payroll will be missing from the next."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stipend.functions.money import total
from stipend.functions.periods import month_index, months_late, in_payroll_month
from stipend.operators.joins import lookup_join, keys_with_flag
from stipend.operators.skew import repartition_unless_skewed
from stipend.sources.scratch import materialize

# All features have low cardinality, so the number of distinct combinations is bounded.
FEATURES = ["amount_band", "amount_trend", "record", "timing", "moved", "state"]

# L2 regularization keeps the coefficients of rare feature values finite.
RIDGE_PENALTY = 0.01


def _amount_band(amount: Column) -> Column:
    """Bucket the amount into four bands per doubling, plus one for non-positive amounts."""
    return F.when(amount > 0, F.floor(F.log2(amount) * 4).cast("string")).otherwise(
        "none"
    )


def _aggregate_by_payroll(payments: DataFrame) -> DataFrame:
    return payments.groupBy("person_id", "payroll").agg(
        total().alias("amount"),
        F.bool_or(months_late() > 0).alias("late"),
        F.bool_or(months_late() == 0).alias("on_time"),
        F.bool_or(months_late() < 0).alias("early"),
        F.min("municipality_id").alias("municipality_id"),
    )


def payroll_histories(
    payments: DataFrame, municipalities: DataFrame, month: date
) -> DataFrame:
    """Return one row per person and payroll before `month`, with `FEATURES` as of that payroll.

    `payroll` is the month offset, with -1 for the payroll just before `month`. `exited` flags
    whether the person missed the next payroll. It is null at offset -1, because data from `month`
    onwards is not read.
    """
    first_day = F.lit(month.replace(day=1))
    prior_payments = payments.filter(F.col("payroll_month") < first_day).withColumn(
        "payroll", month_index("payroll_month") - month_index(first_day)
    )
    monthly = repartition_unless_skewed(
        prior_payments, "person_id", _aggregate_by_payroll
    )
    window = Window.partitionBy("person_id").orderBy("payroll")
    payroll = F.col("payroll")
    municipality = F.col("municipality_id")
    is_continuous = (
        payroll - F.first(payroll).over(window) == F.row_number().over(window) - 1
    )
    continuity = (
        F.when(is_continuous, "unbroken")
        .when(F.lag(payroll).over(window) == payroll - 1, "paused before")
        .otherwise("just back")
    )
    timing = F.concat_ws(
        " ", *(F.when(F.col(flag), flag) for flag in ("late", "on_time", "early"))
    )
    is_retained = F.lead(payroll).over(window).eqNullSafe(payroll + 1)
    return lookup_join(monthly, municipalities, "municipality_id", "left").select(
        "person_id",
        "payroll",
        "state",
        _amount_band(F.col("amount")).alias("amount_band"),
        F.signum(F.col("amount") - F.lag("amount").over(window)).alias("amount_trend"),
        continuity.alias("record"),
        timing.alias("timing"),
        F.coalesce(
            F.lag(municipality).over(window) != municipality, F.lit(False)
        ).alias("moved"),
        F.when(payroll < -1, ~is_retained).alias("exited"),
    )


def train_exit_model(histories: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the labelled rows of `payroll_histories`.

    Rows with identical features and label are aggregated into one weighted row. This yields the
    same model as fitting every row, but reads the payments once instead of once per iteration.
    """
    observed = (
        histories.filter(F.col("exited").isNotNull())
        .groupBy(*FEATURES, F.col("exited").cast("long").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    # One pseudo-observation per class keeps the odds finite when only one class is observed.
    pseudo_rows = histories.sparkSession.range(2, numPartitions=1).toDF("label")
    examples = observed.unionByName(
        pseudo_rows.withColumn("weight", F.lit(1)), allowMissingColumns=True
    )
    encoder = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
        numFeatures=2**14,
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-5
    )
    # A fixed summation order makes the fit deterministic.
    sorted_examples = materialize(examples.sortWithinPartitions(*FEATURES, "label"))
    return Pipeline(stages=[encoder, regression]).fit(sorted_examples)


def score_exits(model: PipelineModel, histories: DataFrame) -> DataFrame:
    """Predict `exit_probability` for each person on the last payroll of `payroll_histories`."""
    scored = model.transform(histories.filter(F.col("payroll") == -1))
    return scored.select(
        "person_id", vector_to_array("probability")[1].alias("exit_probability")
    )


def with_actual_exits(scores: DataFrame, payments: DataFrame, month: date) -> DataFrame:
    """Add `exited`: whether the person has no payment on the payroll of `month`."""
    paid = keys_with_flag(
        payments.filter(in_payroll_month(month)), "person_id", "paid"
    ).distinct()
    return scores.join(paid, "person_id", "left").select(
        "person_id", F.isnull("paid").alias("exited"), "exit_probability"
    )


def exit_quality(outcomes: DataFrame) -> DataFrame:
    """Compute actual and predicted exit rates, Brier score and ROC AUC from `with_actual_exits`.

    Returns a single row. Persons with the same `FEATURES` have the same probability, so the number
    of distinct scores ranked for the AUC is bounded regardless of the number of persons.
    """
    probability = F.col("exit_probability")
    exited = F.col("exited")
    by_score = outcomes.groupBy(probability.alias("level")).agg(
        F.count_if(exited).alias("exits"),
        F.count_if(~exited).cast("double").alias("stays"),
        F.sum(probability).alias("expected"),
        F.sum((probability - exited.cast("double")) ** 2).alias("squared_error"),
    )
    positives = F.col("exits")
    negatives = F.col("stays")
    negatives_below = F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    person_count = F.sum(positives + negatives)
    return by_score.withColumn("wins", positives * negatives_below).agg(
        person_count.cast("long").alias("persons"),
        (F.sum(positives) / person_count).alias("exit_share"),
        (F.sum("expected") / person_count).alias("mean_probability"),
        (F.sum("squared_error") / person_count).alias("brier_score"),
        F.try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)).alias(
            "roc_area"
        ),
    )
