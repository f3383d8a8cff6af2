"""Temporary storage for an operator run's intermediate tables, shared by all executors."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stipend.sources.folder import TemporaryFolder
from stipend.sources.scratch import shared_folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends, without waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


class Workspace(TemporaryFolder):
    """Temporary tables that survive executor loss and are scoped to a `with` block.

    Results needed after the block must be checkpointed before it exits.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, shared_folder(spark))

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, computing it once and truncating its lineage."""
        spark = df.sparkSession
        path = f"{self.path}/{uuid4().hex}"
        with _eager_shuffle_cleanup(spark):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
