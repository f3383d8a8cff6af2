"""Entry points for every job and report, with the signature `(spark, data_dir) -> DataFrame`.

`data_dir` is a directory of plain tables (see `schema.TABLES`), and parameters come from
`defaults`. The directory is never modified: queries that write use a temporary warehouse under
`spark.checkpoint.dir`, so these calls are a safe way to try out any change.

`sql/` contains equivalent DuckDB queries, written for readability rather than scale.
"""

from importlib.resources import files
from string import Template

from pyspark.sql import SparkSession

from stipend.sources.scratch import make_temp_path
from stipend.sources.warehouse import Warehouse


def create_temp_warehouse(
    spark: SparkSession, data_dir: str = "", *tables: str
) -> Warehouse:
    """Create a warehouse in the shared temp directory, attaching any `tables` from `data_dir`."""
    warehouse = Warehouse(spark, make_temp_path(spark, "warehouse"))
    return warehouse.attach(data_dir, *tables) if tables else warehouse


def duckdb_sql(name: str) -> str:
    """Load and expand `sql/<name>.sql`. The query expects views named after the tables."""
    return expand_sql(
        (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql(statement: str) -> str:
    """Replace each `$name` placeholder with the named statement as a subquery."""
    template = Template(statement)
    subqueries = {name: f"({duckdb_sql(name)})" for name in template.get_identifiers()}
    return template.substitute(subqueries)
