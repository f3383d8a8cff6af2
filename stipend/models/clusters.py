"""K-means clustering of municipalities by their payment patterns."""

from decimal import Decimal

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipend import defaults
from stipend.functions.money import ratio, total
from stipend.functions.periods import months_late
from stipend.operators.selection import filter_reference_year
from stipend.reports.histories import continuous_persons
from stipend.sources.scratch import materialize

FEATURES = ["avg_amount", "high_share", "late_share", "continuous_share"]
ATTEMPTS = 10
ITERATIONS = 500


def municipality_features(
    payments: DataFrame,
    *,
    year: int = defaults.YEAR,
    cutoff: Decimal = defaults.HIGH_PAYMENT_THRESHOLD,
    months: int = defaults.CONTINUOUS_MONTHS,
) -> DataFrame:
    """Compute `FEATURES` for each municipality with payments for the reference year `year`.

    The features are the mean payment, the shares of high and late payments, and the share of
    persons paid for exactly `months` months.
    """
    year_payments = filter_reference_year(payments, year)
    payment_features = year_payments.groupBy("municipality_id").agg(
        ratio(total(), F.count("*")).alias("avg_amount"),
        ratio(F.count_if(F.col("amount") > cutoff), F.count("*")).alias("high_share"),
        ratio(F.count_if(months_late() > 0), F.count("*")).alias("late_share"),
    )
    person_features = continuous_persons(
        year_payments, months, "municipality_id"
    ).select(
        "municipality_id",
        ratio("continuous_persons", "total_persons").alias("continuous_share"),
    )
    return payment_features.join(person_features, "municipality_id")


def cluster_municipalities(features: DataFrame, *, clusters: int = 4) -> DataFrame:
    """Add a k-means `cluster` to `municipality_features`, fitted on standardized features.

    The fit runs until assignments converge. It is retried with a new seed if it does not converge,
    or leaves a cluster empty despite having enough distinct points. Raises `RuntimeError` if all
    `ATTEMPTS` fail.
    """
    features = materialize(features.sortWithinPartitions("municipality_id"))
    summary = features.agg(
        F.count_distinct(*FEATURES).alias("points"),
        *(_scaling_params(name) for name in FEATURES),
    ).first()
    k = min(clusters, summary.points)
    if k < 2:
        return features.withColumn("cluster", F.lit(0))
    standardized = [
        (F.col(name) - summary[name].mean) * summary[name].scale for name in FEATURES
    ]
    points = features.withColumn("features", array_to_vector(F.array(*standardized)))
    for seed in range(ATTEMPTS):
        kmeans = KMeans(
            k=k, seed=seed, initSteps=2 + seed, maxIter=ITERATIONS, tol=1e-9
        )
        model = kmeans.setPredictionCol("cluster").fit(points)
        if all(model.summary.clusterSizes) and model.summary.numIter < ITERATIONS:
            return model.transform(points).drop("features")
    raise RuntimeError(f"k-means did not settle on {k} clusters in {ATTEMPTS} attempts")


def _scaling_params(name: str) -> Column:
    """Return a feature's mean and unit-variance scale factor, which is 0 for a constant feature."""
    scale = F.when(F.min(name) < F.max(name), 1 / F.stddev_pop(name)).otherwise(0.0)
    return F.struct(F.mean(name).alias("mean"), scale.alias("scale")).alias(name)


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return the municipality count and feature means for each cluster."""
    means = [F.mean(name).alias(name) for name in FEATURES]
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("municipalities"), *means
    )
