"""Spark session creation, configuration access and concurrent execution of independent jobs."""

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Broadcast rows hold keys plus a few numbers or one length-limited name, so a row limit also
# bounds their size in bytes. The default amounts to tens of megabytes.
BROADCAST_SETTING = "spark.stipend.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

# Spark sizes tasks by compressed bytes. A payment takes about ten bytes in a shuffle but hundreds
# in a task's hash tables and sorts, so shuffles with a known row count are sized by rows instead.
TASK_ROWS_SETTING = "spark.stipend.taskRows"
DEFAULT_TASK_ROWS = 500_000

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Long-running streams would otherwise accumulate checkpoints from completed batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch runs the same plans. These settings let Spark reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("stipend").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that the library will broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the limit on average rows per task for shuffles with a known row count."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs use cores left idle by large ones.

    Results are returned in the order of `jobs`. If one fails, its error is raised after all finish.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
