"""Queries that add, increment, read and repair the beneficiary counter."""

from pyspark.sql import DataFrame, SparkSession

from stipend import defaults
from stipend.operators.counters import COUNTER_COLUMN
from stipend.plans import counter_upkeep as upkeep
from stipend.queries import create_temp_warehouse
from stipend.reports import headcounts
from stipend.schema import STAR_TABLES
from stipend.sources.tables import read_table, read_tables
from stipend.sources.warehouse import Warehouse


def _create_warehouse_with_counter(
    spark: SparkSession, data_dir: str, **options: bool
) -> Warehouse:
    warehouse = create_temp_warehouse(spark, data_dir, *STAR_TABLES)
    upkeep.add_counter(warehouse, **options)
    return warehouse


def _read_incoming_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "new_persons", "new_payments")


def add_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipalities table with a counter backfilled from existing payments."""
    return _create_warehouse_with_counter(spark, data_dir).read("municipalities")


def counter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the default city's beneficiary count from the stored counter."""
    return headcounts.counter_lookup(add_counter(spark, data_dir), defaults.CITY_ID)


def median_from_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's median beneficiary count per municipality from the stored counter."""
    return headcounts.median_from_counter(add_counter(spark, data_dir))


def median_counter_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's counter-based median with a full recount and explain the difference."""
    payments = read_table(spark, data_dir, "payments")
    return headcounts.median_counter_gap(payments, add_counter(spark, data_dir))


def count_new_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each new person in the municipality of their first payment, starting from zero."""
    warehouse = _create_warehouse_with_counter(spark, data_dir, backfill=False)
    upkeep.count_new_persons(warehouse, *_read_incoming_tables(spark, data_dir))
    return warehouse.read("municipalities").select("municipality_id", COUNTER_COLUMN)


def count_first_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's counter before and after adding its first-time beneficiaries."""
    warehouse = _create_warehouse_with_counter(spark, data_dir, keep_current=True)
    return upkeep.count_first_payments(
        warehouse, read_table(spark, data_dir, "new_payments")
    )


def counter_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment the counter for new persons only, then repair it and report the undercounts."""
    warehouse = _create_warehouse_with_counter(spark, data_dir)
    new_persons, new_payments = _read_incoming_tables(spark, data_dir)
    upkeep.count_new_persons(warehouse, new_persons, new_payments)
    payments = warehouse.read("payments").unionByName(
        new_payments, allowMissingColumns=True
    )
    return upkeep.repair_counter(warehouse, payments)


def counter_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new payments in weekly batches, reading the counter before and after each batch."""
    warehouse = _create_warehouse_with_counter(spark, data_dir, keep_current=True)
    return upkeep.insert_weekly(warehouse, *_read_incoming_tables(spark, data_dir))
