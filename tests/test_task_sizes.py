"""Tests that task count scales with input size while task size stays bounded, on synthetic data."""

import re

import pytest
from pyspark.sql import functions as F

from stipend import schema
from stipend.models.exits import payroll_histories
from stipend.operators.joins import lookup_join
from stipend.operators.skew import repartition_unless_skewed
from stipend.plans.exports import export_extract_files
from stipend.reports.flows import municipality_moves
from stipend.reports.histories import receipt_spells
from stipend.session import TASK_ROWS_SETTING
from tests.small_country import MUNICIPALITIES
from tests.support import make_df, collect_in_order, month, rows, make_warehouse

TASK_ROWS = 600
NUM_PERSONS = 3000

# Hash partitioning is not perfectly even, so a partition may be somewhat larger than average.
MAX_PARTITION_ROWS = TASK_ROWS * 1.5


@pytest.fixture(autouse=True)
def small_tasks(spark):
    spark.conf.set(TASK_ROWS_SETTING, str(TASK_ROWS))
    yield
    spark.conf.unset(TASK_ROWS_SETTING)


def make_four_month_payments(spark, num_persons=NUM_PERSONS, repeats=0):
    """Build four payments per person, plus `repeats` extra payments for person 0.

    Months 1 and 2 are paid in municipality 10, and months 4 and 5 in municipality 11.
    """
    row_id = F.col("id")
    month_start = F.get(
        F.array(*(F.lit(month(m)) for m in (1, 2, 4, 5))), (row_id % 4).cast("int")
    )
    payments = spark.range(4 * num_persons + repeats, numPartitions=4).select(
        row_id.alias("payment_id"),
        month_start.alias("payroll_month"),
        month_start.alias("reference_month"),
        (10 + F.floor(row_id % 4 / 2)).alias("municipality_id"),
        F.when(row_id < 4 * num_persons, F.floor(row_id / 4))
        .otherwise(0)
        .alias("person_id"),
        F.lit(600).cast("decimal(10,2)").alias("amount"),
    )
    return payments.select(schema.PAYMENTS.names)


@pytest.fixture(params=[0, 4000], ids=["even", "hot"])
def payments(spark, request):
    return make_four_month_payments(spark, repeats=request.param)


def max_partition_rows(df) -> int:
    partition_ids = [row[0] for row in df.select(F.spark_partition_id(), "*").collect()]
    return max(map(partition_ids.count, set(partition_ids)))


@pytest.mark.parametrize("persons", [NUM_PERSONS, 4 * NUM_PERSONS])
def test_repartition_bounds_partition_size_as_input_grows(spark, persons):
    assert (
        max_partition_rows(
            repartition_unless_skewed(
                make_four_month_payments(spark, persons), "person_id"
            )
        )
        < MAX_PARTITION_ROWS
    )


def test_payroll_histories_have_bounded_partition_size(spark, payments):
    municipalities = make_df(spark, "municipalities", MUNICIPALITIES)
    histories = payroll_histories(payments, municipalities, month(6))
    assert max_partition_rows(histories) < MAX_PARTITION_ROWS
    outcomes = [(-5, False), (-4, True), (-2, False), (-1, None)]
    assert rows(histories, "payroll", "exited") == sorted(outcomes * NUM_PERSONS)


def test_receipt_spells_have_bounded_partition_size(payments):
    spells = receipt_spells(payments)
    assert 2 * max_partition_rows(spells) < MAX_PARTITION_ROWS
    first_spell = (month(1), 2, None)
    second_spell = (month(4), 2, 1)
    actual = rows(spells, "start_month", "months", "gap_before")
    assert actual == [first_spell] * NUM_PERSONS + [second_spell] * NUM_PERSONS


def test_municipality_moves_have_bounded_partition_size(payments, capsys):
    moves = municipality_moves(payments)
    moves.explain()
    shuffle_pattern = r"hashpartitioning\(person_id#\w+, (\d+)\), REPARTITION_BY_NUM"
    (num_partitions,) = re.findall(shuffle_pattern, capsys.readouterr().out)
    assert int(num_partitions) * TASK_ROWS >= 4 * NUM_PERSONS
    assert rows(moves) == [(10, 11, NUM_PERSONS, NUM_PERSONS)]


def test_export_files_have_bounded_row_count(spark, tmp_path, nothing_is_small):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        municipalities=MUNICIPALITIES,
        persons=[
            (person_id, f"P{person_id}", None) for person_id in range(NUM_PERSONS)
        ],
        payments=collect_in_order(
            make_four_month_payments(spark).filter(F.col("payroll_month") == month(1))
        ),
    )
    export_extract_files(warehouse, str(tmp_path / "out"))
    row_counts = [
        len(file.read_text().splitlines()) - 1 for file in tmp_path.glob("out/**/*.csv")
    ]
    assert sum(row_counts) == NUM_PERSONS
    assert max(row_counts) < MAX_PARTITION_ROWS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_short_rows_lookup_matches_plain_join(spark, payments, nothing_is_small, how):
    left_df = payments.withColumn("person_id", F.nullif("person_id", F.lit(5)))
    lookup_df = spark.range(NUM_PERSONS // 2).select(
        F.col("id").alias("person_id"), "id"
    )
    joined = lookup_join(left_df, lookup_df, "person_id", how, short_rows=True)
    assert rows(joined) == rows(left_df.join(lookup_df, "person_id", how))


def test_short_rows_lookup_avoids_excess_partitions(spark, nothing_is_small):
    setting = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, "2000")
    try:
        ids = spark.range(8 * NUM_PERSONS).toDF("person_id")
        joined = lookup_join(
            ids, ids.withColumn("held", F.lit(1)), "person_id", short_rows=True
        )
        min_partitions = 8 * NUM_PERSONS / TASK_ROWS
        assert (
            0
            <= joined.rdd.getNumPartitions() - min_partitions
            < spark.sparkContext.defaultParallelism
        )
    finally:
        spark.conf.set(setting, original_value)
