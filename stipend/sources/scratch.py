"""Store intermediate results in the shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stipend.session import is_single_machine
from stipend.sources.folder import TemporaryFolder


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not is_single_machine(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="stipend-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/stipend-{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute `rows` once and truncate the lineage with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the named aggregates in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metrics)), observation.get


@contextmanager
def scratch_table(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Yield `rows` as a temporary Parquet table that is deleted on exit.

    For wide rows with several readers, this is more efficient than a checkpoint because each
    reader benefits from column and partition pruning.
    """
    spark = rows.sparkSession
    with TemporaryFolder(spark, shared_folder(spark)) as folder:
        path = f"{folder.path}/rows"
        rows.write.partitionBy(*partition_by).parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
