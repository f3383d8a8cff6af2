"""Cluster scalability tests: balanced partitions, pruned scans and safe task retries."""

from contextlib import redirect_stdout
from io import StringIO

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from stipend.operators.inserts import assign_payment_ids
from stipend.operators.joins import is_broadcastable, lookup_join
from stipend.operators.ordering import exact_percentile, add_row_numbers, rank_histogram
from stipend.operators.skew import repartition_unless_skewed
from stipend.plans import loads, steps
from stipend.plans.publishing import ReportParameters, standard_reports
from stipend.queries import reporting
from stipend.reports import amounts, profiles
from stipend.session import BROADCAST_SETTING, DEFAULT_BROADCAST_ROWS
from stipend.sources.tables import read_table
from stipend.sources.warehouse import open_tables
from tests.support import make_df, offered, rows

NUM_ROWS = 24_000


def explain_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_partition_share(df) -> float:
    partition_ids = [row[0] for row in df.select(F.spark_partition_id(), "*").collect()]
    return np.bincount(partition_ids).max() / len(partition_ids)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where half the rows have key 7, with AQE partition coalescing disabled."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 99 > 0, F.col("id"))
    yield spark.range(NUM_ROWS, numPartitions=32).select(key.alias("key"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_broadcast_row_limit_is_exact(spark):
    assert is_broadcastable(spark.range(DEFAULT_BROADCAST_ROWS))
    assert not is_broadcastable(spark.range(DEFAULT_BROADCAST_ROWS + 1))
    assert not is_broadcastable(spark.range(10**15))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_and_avoids_skew(
    spark, skewed, nothing_is_small, how
):
    lookup_df = spark.range(NUM_ROWS - 3000).select(
        F.col("id").cast("int").alias("key"), "id"
    )
    joined = lookup_join(skewed, lookup_df, "key", how)
    assert rows(joined) == rows(skewed.join(lookup_df, "key", how))
    assert (
        max_partition_share(joined)
        < 0.35
        < max_partition_share(skewed.join(lookup_df, "key"))
    )


def test_table_over_row_limit_is_not_auto_broadcast(spark, nothing_is_small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1g")
    assert "Broadcast" not in explain_plan(
        lookup_join(spark.range(NUM_ROWS), spark.range(NUM_ROWS), "id")
    )


def test_small_input_prefilters_large_lookup_with_broadcast_semi_join(
    spark, nothing_is_small
):
    spark.conf.set(BROADCAST_SETTING, "10")
    lookup_df = spark.range(100).withColumn("held", F.lit(1))
    joined = lookup_join(spark.range(98, 102), lookup_df, "id", "left")
    assert rows(joined) == [(98, 1), (99, 1), (100, None), (101, None)]
    assert "BroadcastHashJoin LeftSemi" in explain_plan(joined)


def test_aggregations_share_one_shuffle_unless_key_is_skewed(spark, skewed):
    uniform_df = spark.range(NUM_ROWS).select(
        F.col("id").alias("key"), (F.col("id") % 3).alias("month")
    )
    aggregated = (
        repartition_unless_skewed(uniform_df, "key")
        .groupBy("key", "month")
        .count()
        .groupBy("key")
        .max("count")
    )
    assert explain_plan(aggregated).count("hashpartitioning") == 1
    assert repartition_unless_skewed(skewed, "key") is skewed


def test_row_numbering_spreads_duplicate_rows_across_partitions(skewed):
    result = add_row_numbers(skewed, ["key"], "number", start=5)
    assert rows(result) == [
        (number, *row) for number, row in enumerate(rows(skewed), start=5)
    ]
    assert max_partition_share(result) < 0.25


def test_payment_ids_are_independent_of_input_partitioning(spark, awkward):
    payments = read_table(spark, awkward, "new_payments")
    assert rows(assign_payment_ids(payments)) == rows(
        assign_payment_ids(payments.repartition(7))
    )


def test_histogram_percentiles_match_numpy(spark):
    values = spark.range(5000).select((F.xxhash64("id") % 90_000 / 100).alias("value"))
    histogram = values.groupBy(
        F.lit(None).cast("string").alias("area"), "value"
    ).count()
    ranked = rank_histogram(histogram.withColumnRenamed("count", "copies"), "area")
    percentiles = [0, 1, 25, 50, 99, 100]
    actual = ranked.agg(*map(exact_percentile, percentiles)).first()
    assert list(actual) == pytest.approx(np.percentile(rows(values), percentiles))


def test_payment_ids_are_unique_after_task_retries(spark, country):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    payments = make_df(spark, "new_payments", [offered(1, 10)] * 100)
    with country.change() as txn:
        steps.append_payments(txn, payments.mapInArrow(fail_once, payments.schema))
    ids = rows(country.read("payments"), "payment_id")
    assert len(ids) == len(set(ids)) == 115
    assert ids[-1] == (steps.last_payment_id(country),)


def test_report_plans_avoid_python_udfs_and_cross_joins(spark, sample_tables):
    for report in standard_reports(
        open_tables(spark, sample_tables), ReportParameters()
    ).values():
        plan = explain_plan(report())
        assert not any(node in plan for node in ("Python", "Cartesian", "NestedLoop"))


@pytest.mark.parametrize(
    "query", [reporting.continuous_dependency, reporting.municipality_profile]
)
def test_municipality_and_year_filters_are_pushed_down(spark, sample_tables, query):
    pushed_filters = [
        line
        for line in explain_plan(query(spark, sample_tables)).splitlines()
        if "Pushed" in line
    ]
    assert any(
        "EqualTo(municipality_id,5403)" in line
        and "GreaterThanOrEqual(reference_month,2024-01-01)" in line
        for line in pushed_filters
    )


def test_warehouse_scans_prune_year_partitions(spark, country):
    loads.compact(country, "payments")
    tables = country.read("payments"), country.read("municipalities")
    profiles.register_profile_function(*tables, name="pruned")
    for report in (
        amounts.value_band_split(*tables),
        spark.sql("SELECT * FROM pruned(10, 2024)"),
    ):
        partition_filters = [
            line
            for line in explain_plan(report).splitlines()
            if "PartitionFilters" in line
        ]
        assert "2024" in partition_filters[0]
    assert "person_id" not in explain_plan(amounts.value_band_split(*tables))
