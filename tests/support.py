"""Helpers to build test tables and compare results. All persons, ids and tax ids are synthetic."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stipend import schema
from stipend.sources.warehouse import Warehouse

VALID_STAGING_ROW = {
    "payroll_month": "2024-01-01",
    "reference_month": "2024-01-01",
    "state": "MG",
    "municipality_id": "10",
    "municipality_name": "ALFA",
    "tax_id": None,
    "person_id": "1",
    "person_name": "P1",
    "amount": "600,00",
}


def month(number: int, year: int = 2024) -> date:
    return date(year, number, 1)


def make_staging_row(**changes: str | None) -> tuple:
    """Build a staging row from valid defaults and the given overrides."""
    return tuple({**VALID_STAGING_ROW, **changes}.values())


def make_payment(
    person, municipality_id, reference_month=1, amount="600", payroll=None
) -> tuple:
    """Build a five-field payment tuple. Months may be dates or month numbers in 2024."""
    reference_month, payroll = (
        month(m) if isinstance(m, int) else m
        for m in (reference_month, payroll or reference_month)
    )
    return (
        payroll,
        reference_month,
        municipality_id,
        person,
        amount and Decimal(amount),
    )


def offered(*values, at=None, **named) -> tuple:
    """Build a row for the new_payments table."""
    return (*make_payment(*values, **named), at)


def with_payment_ids(payments: Iterable[tuple]) -> list[tuple]:
    return [
        (payment_id, *values) for payment_id, values in enumerate(payments, start=1)
    ]


def make_arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(schema.TABLES[table])
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, table: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), schema.TABLES[table])


def write_file(path: Path, table: str, rows: Iterable[Sequence]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table as Parquet and return the folder path. Omitted tables are empty."""
    for table in schema.TABLES:
        write_file(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_warehouse(
    spark: SparkSession, folder: Path, **tables: Iterable[Sequence]
) -> Warehouse:
    input_dir = write_tables(folder / "plain", **tables)
    return Warehouse(spark, str(folder / "warehouse")).attach(
        input_dir, *schema.STAR_TABLES
    )


def _sort_key(row: tuple) -> list:
    values = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(1,) if value is None else (0, value) for value in values]


def collect_in_order(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sorted(collect_in_order(df, *columns), key=_sort_key)


def assert_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in order. The tolerance applies only to floats."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert all(
            values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def get_input_files(tables: Warehouse, table: str) -> set[str]:
    return set(tables.read(table).inputFiles())


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group_id, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def run_sql(folder: str, statement: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in schema.TABLES:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection.sql(statement)


def assert_matches_sql(
    df: DataFrame, folder: str, sql: str, ordered: bool = False
) -> None:
    expected = run_sql(folder, sql)
    assert df.columns == expected.columns, (df.columns, expected.columns)
    if ordered:
        assert_rows(collect_in_order(df), expected.fetchall())
    else:
        assert_rows(rows(df), sorted(expected.fetchall(), key=_sort_key))
