"""Queries that validate and load the staged extract, and export the tables in denormalized form."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from stipend.operators import integrity, reconciliation, staging
from stipend.plans import exports, loads, steps
from stipend.queries import create_temp_warehouse
from stipend.reports import load_summaries
from stipend.schema import STAR_TABLES
from stipend.sources.scratch import make_temp_path
from stipend.sources.tables import read_table
from stipend.sources.warehouse import Warehouse, open_tables


def _read_staging_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_payments")


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every extract value that a load would reject, with the rule it violates."""
    return integrity.domain_violations(
        _read_staging_payments(spark, data_dir), staging.staging_rules()
    )


def extract_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations per monthly extract and rule, as feedback for the data publisher."""
    return reconciliation.extract_quality(_read_staging_payments(spark, data_dir))


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting names, states or tax ids in the extract."""
    return reconciliation.attribute_conflicts(_read_staging_payments(spark, data_dir))


def reconcile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the extract with existing payments, reporting matches and gaps on either side."""
    payments = read_table(spark, data_dir, "payments")
    return reconciliation.reconcile_extract(
        _read_staging_payments(spark, data_dir), payments
    )


def extract_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per municipality in the extract."""
    return staging.extract_municipalities(_read_staging_payments(spark, data_dir))


def extract_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person in the extract."""
    return staging.extract_persons(_read_staging_payments(spark, data_dir))


def build_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the extract to typed payments, quarantining rows that have a person but fail to cast."""
    with create_temp_warehouse(spark).change() as draft:
        converted = draft.append(
            "converted",
            staging.convert_payments(_read_staging_payments(spark, data_dir)),
        )
        steps.quarantine(
            draft, "unconvertible_payments", staging.unconvertible_payments(converted)
        )
    return converted.drop("unconvertible").dropna()


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract into an empty star schema and return the denormalized payments."""
    warehouse = create_temp_warehouse(spark)
    loads.load_star(warehouse, _read_staging_payments(spark, data_dir))
    return load_summaries.denormalize_payments(warehouse)


def load_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the extract to the existing tables and summarize the changes per municipality."""
    warehouse = create_temp_warehouse(spark, data_dir, *STAR_TABLES)
    inserted = loads.load_increment(warehouse, _read_staging_payments(spark, data_dir))
    return load_summaries.increment_summary(warehouse, inserted)


def merge_republished_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract, replacing the payments it republishes, and return all payments."""
    warehouse = create_temp_warehouse(spark, data_dir, *STAR_TABLES)
    return loads.merge_republished_extract(
        warehouse, _read_staging_payments(spark, data_dir)
    )


def load_months_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the payroll months with no invalid rows, and report on each month."""
    return loads.load_months_strict(
        create_temp_warehouse(spark), _read_staging_payments(spark, data_dir)
    )


def load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from an interrupted monthly load, and summarize each loaded payroll.

    The load is interrupted with its third month written but not committed, resumed using only
    the state in the warehouse directory, and rerun after completion.
    """

    def interrupt_on_third_month(progress: loads.MonthProgress) -> None:
        if progress.position == min(3, progress.pending):
            raise InterruptedError(f"stopped while writing {progress.month}")

    warehouse = create_temp_warehouse(spark)
    extract = _read_staging_payments(spark, data_dir)
    load_name = "staged"
    with suppress(InterruptedError):
        loads.load_by_month(
            warehouse, extract, load_name, before_publishing=interrupt_on_third_month
        )
    reopened_warehouse = Warehouse(spark, warehouse.root)
    loads.load_by_month(reopened_warehouse, extract, load_name)
    loads.load_by_month(reopened_warehouse, extract, load_name)
    return load_summaries.payroll_summary(reopened_warehouse.read("payments"))


def export_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables as monthly extract files and return the exported lines."""
    export_dir = exports.export_extract_files(
        open_tables(spark, data_dir), make_temp_path(spark, "export")
    )
    return exports.read_exported_lines(spark, export_dir)
