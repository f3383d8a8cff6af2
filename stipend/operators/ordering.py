"""Deduplication, row numbering and exact ranking without sorting a whole group in one task."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stipend.session import get_shuffle_partitions
from stipend.sources.scratch import materialize

# Amounts have two decimal places, so a band holds at most 10,000 distinct values.
BAND_WIDTH = 100


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on `key`, keeping the first row by `order_by` and then by the other columns.

    Nulls sort last. Uses `min` rather than a window, so a hot key is reduced before the shuffle.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name != key and name not in order_by),
    ]
    sort_fields = [
        field
        for name in sort_cols
        for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]
    first_rows = df.groupBy(key).agg(F.min(F.struct(*sort_fields)).alias("first"))
    return first_rows.select(key, "first.*").select(*df.columns)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start` as column `name`, sorted by `order_by`, nulls last.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of
    the preceding partitions. The input partition id breaks ties, so heavily duplicated rows spread
    over many partitions. The checkpoint fixes the range boundaries, which come from sampling.
    """
    sort_keys = [F.asc_nulls_last(column) for column in (*order_by, "_split")]
    indexed = materialize(
        df.withColumn("_split", F.spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), *sort_keys)
        .sortWithinPartitions(sort_keys)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_slot"),
        )
    )
    stats = indexed.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_slot").alias("first")
    )
    rows_before = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    offsets = F.broadcast(
        stats.select("_range", (rows_before - F.col("first")).alias("_shift"))
    )
    row_number = F.col("_slot") + F.col("_shift") + start
    return indexed.join(offsets, "_range").select(row_number.alias(name), *df.columns)


def rank_histogram(histogram: DataFrame, group: str) -> DataFrame:
    """Rank each amount of a histogram (`group`, `value`, `copies`) within its group.

    Adds `below`, the number of rows with a lower value, and `size`, the group's row count. The
    cumulative count is computed in two stages, within each band of amounts and across bands, so no
    window partition holds all the values of a group. Null is treated as its own group.
    """
    by_band = Window.partitionBy(group, "band")
    banded = histogram.withColumn("band", F.floor(F.col("value") / BAND_WIDTH))
    banded = materialize(
        banded.withColumn(
            "below", F.sum("copies").over(by_band.orderBy("value")) - F.col("copies")
        )
    )
    by_group = Window.partitionBy(group)
    band_offsets = (
        banded.groupBy(group, "band")
        .agg(F.sum("copies").alias("rows"))
        .select(
            F.struct(group, "band").alias("place"),
            (F.sum("rows").over(by_group.orderBy("band")) - F.col("rows")).alias(
                "below_band"
            ),
            F.sum("rows").over(by_group).alias("size"),
        )
    )
    rows_below = (F.col("below_band") + F.col("below")).alias("below")
    joined = banded.withColumn("place", F.struct(group, "band")).join(
        band_offsets, "place"
    )
    return joined.select(group, "value", "copies", rows_below, "size")


def exact_percentile(percent: int) -> Column:
    """Aggregate one group of `rank_histogram` into a linearly interpolated percentile."""
    position = (F.col("size") - 1) * F.lit(Decimal(percent) / 100)
    lower_rank = F.floor(position)

    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("below") <= rank, F.col("value")))

    delta = value_at(lower_rank + 1) - value_at(lower_rank)
    return (value_at(lower_rank) + delta * F.max(position - lower_rank)).cast("double")
