"""Export the warehouse tables back to flat extract files."""

from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stipend.functions.money import total
from stipend.operators.integrity import IntegrityError
from stipend.operators.joins import lookup_join
from stipend.operators.selection import join_municipalities
from stipend.operators.staging import build_payments
from stipend.sources.extract_files import read_extract_files, write_extract_files
from stipend.sources.warehouse import Snapshot, Warehouse

DELIVERY = "delivery"


def export_extract_files(snapshot: Snapshot, output: str) -> str:
    """Write one line per payment, with its person and municipality, and return the export folder.

    The files are read back for reconciliation. They replace the previous export as the
    `latest_export_path` under `output` only if the payment count and total amount match.
    """
    spark = snapshot.spark
    write_metrics = Observation()
    enriched = join_municipalities(
        snapshot.read("payments"), snapshot.read("municipalities")
    )
    # The last join's tasks also sort their lines by month, so size its partitions by row count.
    denormalized = lookup_join(
        enriched, snapshot.read("persons"), "person_id", short_rows=True
    )
    control_totals = F.count("*").alias("payments"), total().alias("total_amount")
    with Warehouse(spark, output).change() as txn:
        txn.marks[DELIVERY] = f"{DELIVERY}-{uuid4().hex}"
        folder = f"{txn.root}/{txn.marks[DELIVERY]}"
        write_extract_files(
            denormalized.observe(write_metrics, *control_totals), folder
        )
        read_metrics = (
            build_payments(read_extract_files(spark, folder))
            .agg(*control_totals)
            .first()
            .asDict()
        )
        if read_metrics != write_metrics.get:
            raise IntegrityError(
                f"wrote {write_metrics.get}, but the files import as {read_metrics}"
            )
    return folder


def latest_export_path(spark: SparkSession, output: str) -> str:
    """Return the folder of the latest export under `output` that passed reconciliation."""
    exports = Warehouse(spark, output)
    return f"{exports.root}/{exports.marks[DELIVERY]}"


def read_exported_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each exported payment's `month` and `line_text`. Data lines start with a date."""
    lines = spark.read.schema("value STRING, month DATE").text(folder)
    return lines.select("month", F.col("value").alias("line_text")).filter(
        ~F.col("line_text").startswith('"payroll_month"')
    )
