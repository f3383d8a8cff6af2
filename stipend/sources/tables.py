"""Batch and streaming readers for tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stipend import schema


def table_path(folder: str, table: str) -> str:
    """Return the path of an unversioned table's Parquet file or directory in `folder`."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table declared in `schema.TABLES` from a folder of unversioned Parquet tables."""
    return spark.read.schema(schema.TABLES[table]).parquet(table_path(folder, table))


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read several tables from one folder, in the order given."""
    return [read_table(spark, folder, table) for table in tables]


def read_table_stream(
    spark: SparkSession, inbox: str, table: str, **options: str
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under `inbox`, using `table`'s schema.

    `options` are passed to the file source, for example `maxBytesPerTrigger` to limit batch size.
    """
    reader = spark.readStream.schema(schema.TABLES[table])
    return reader.options(recursiveFileLookup="true", **options).parquet(inbox)


def empty_table(spark: SparkSession, table_schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins against it are eliminated."""
    return spark.range(0).filter("false").select().to(table_schema.toNullable())
