"""Key skew detection, used to choose a join or partitioning strategy.

Spark's own skew handling covers only joins and relies on compressed sizes, so it misses large
numbers of identical rows. This module counts rows instead, in a pass over only the key columns.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipend.session import get_shuffle_partitions, get_max_task_rows
from stipend.sources.scratch import materialize_with_metrics

# Keys are counted in this many hash buckets per shuffle task. A bucket is skewed if it exceeds
# the split size, which is half the rows of an average task.
BUCKETS_PER_TASK = 16
SPLITS_PER_TASK = 2


@dataclass(frozen=True)
class KeyDistribution:
    """Row counts per hash bucket of a key. The number of buckets does not grow with the data."""

    bucket: Column
    sizes: DataFrame
    rows: int
    largest: int
    piece: int

    @property
    def is_even(self) -> bool:
        return self.largest <= self.piece

    def salted(self, df: DataFrame, *, copied: bool) -> DataFrame:
        """Add a `_salt` column, which splits skewed buckets, to one side of a join.

        The measured side is salted by input partition id, which unlike a random salt is stable
        across task retries. The other side (`copied=True`) is replicated for every salt value and
        grows by at most 25%.
        """
        num_salts = F.ceil(F.col("_rows") / self.piece)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        salt = all_salts if copied else F.spark_partition_id() % num_salts
        bucketed = df.withColumn("_bucket", self.bucket).join(
            F.broadcast(self.sizes), "_bucket"
        )
        return bucketed.select(*df.columns, salt.alias("_salt"))


def measure_key_distribution(df: DataFrame, keys: Sequence[str]) -> KeyDistribution:
    """Count the rows of `df` per hash bucket of `keys`."""
    tasks = get_shuffle_partitions(df.sparkSession)
    # Cast so that the other side of a join hashes identically even if its key type is narrower.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    bucket = F.pmod(key_hash, F.lit(tasks * BUCKETS_PER_TASK))
    sizes, metrics = materialize_with_metrics(
        df.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("_rows")),
        total=F.sum("_rows"),
        largest=F.max("_rows"),
    )
    total = metrics["total"] or 0
    largest = metrics["largest"] or 0
    return KeyDistribution(
        bucket, sizes, total, largest, max(total // (tasks * SPLITS_PER_TASK), 1)
    )


def repartition_by_size(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition up to `size` rows by `keys`, averaging at most `get_max_task_rows` per task.

    Larger inputs get more tasks rather than larger ones, rounded up to a multiple of the core
    count. Spark never coalesces an explicit partition count, so the count is left unset when the
    data fits in one task.
    """
    spark = df.sparkSession
    tasks = ceil(size / get_max_task_rows(spark))
    cores = spark.sparkContext.defaultParallelism
    if tasks <= 1:
        return df.repartition(*keys)
    return df.repartition(ceil(tasks / cores) * cores, *keys)


def repartition_unless_skewed(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Repartition `df` by `key` into partitions of bounded size, unless the key is skewed.

    A chain of aggregations, windows and joins that all include the key then needs one shuffle
    instead of one each. With skew, each step keeps its own shuffle and partial aggregation.

    `aggregate` is the chain's first aggregation, if that leaves few rows per key. When given, its
    result is returned, and is partitioned by `key` even if the input is skewed.
    """
    key_stats = measure_key_distribution(df, [key])
    if not key_stats.is_even:
        return (
            repartition_by_size(aggregate(df), key_stats.rows, key) if aggregate else df
        )
    partitioned = repartition_by_size(df, key_stats.rows, key)
    return aggregate(partitioned) if aggregate else partitioned
