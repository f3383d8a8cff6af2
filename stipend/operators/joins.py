"""Skew-tolerant joins that decide whether to broadcast from measured row counts."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipend.operators.skew import measure_key_distribution, repartition_by_size
from stipend.session import get_max_broadcast_rows
from stipend.sources.scratch import materialize_with_metrics


def is_broadcastable(df: DataFrame, size: int | None = None) -> bool:
    """Return whether `df` is within the broadcast row limit.

    `size` is a known upper bound on the row count. Without it, `df` is scanned with no columns
    selected until the limit is exceeded.
    """
    limit = get_max_broadcast_rows(df.sparkSession)
    return df.select().offset(limit).first() is None if size is None else size <= limit


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    size: int | None = None,
    *,
    short_rows: bool = False,
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup `table` that has one row per join key.

    A small table (see `is_broadcastable`) is broadcast. Otherwise hot keys are salted. Both inputs
    may be read more than once, so materialize expensive ones. `how` must be inner or a left join.

    Set `short_rows` for narrow rows, such as payments, which compress so well that Spark would put
    millions in one task. They are repartitioned by row count instead, so each task can hash its
    partition of the table and avoid a sort.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(table, size):
        return df.join(F.broadcast(table), keys, how)
    key_stats = measure_key_distribution(df, keys)
    if is_broadcastable(df, key_stats.rows):
        return df.join(
            prefilter_by_keys(table, df, *keys, size=key_stats.rows), keys, how
        )
    left, right = df, table
    if not key_stats.is_even:
        left = key_stats.salted(df, copied=False)
        right = key_stats.salted(table, copied=True)
        keys.append("_salt")
    if short_rows:
        max_rows = max(key_stats.rows, table.count() if size is None else size)
        return _hash_join(left, right, keys, how, max_rows).drop("_salt")
    # Force a sort-merge join: Spark's size estimate can be far too low and trigger a broadcast.
    return left.join(right.hint("merge"), keys, how).drop("_salt")


def _hash_join(
    df: DataFrame, table: DataFrame, keys: list[str], how: str, size: int
) -> DataFrame:
    """Run a shuffle hash join on two inputs of up to `size` rows each, with bounded task sizes."""
    # A join directly after both shuffles raises their partition count to the session's setting, so
    # a write would produce many small files. Renaming the keys in between preserves the count.
    aliases = {key: f"_key_{key}" for key in keys}
    build_side = repartition_by_size(
        table.withColumnsRenamed(aliases), size, *aliases.values()
    )
    build_side = build_side.toDF(*table.columns).hint("shuffle_hash")
    return repartition_by_size(df, size, *keys).join(build_side, keys, how)


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, *keys: str, size: int | None = None
) -> DataFrame:
    """Return a superset of the rows of `table` that match `batch` on `keys`.

    A small batch is broadcast to filter the table during the scan, which avoids shuffling a large
    table for a few keys. For a large batch the table is returned unfiltered, so the next step must
    still match on `keys`. Use `semi_join` for an exact result.
    """
    if is_broadcastable(batch, size):
        return table.join(F.broadcast(batch.select(*keys)), list(keys), "left_semi")
    return table


def semi_join(table: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Return exactly the rows of `table` that match `batch` on `keys`, for any batch size."""
    if is_broadcastable(batch):
        return prefilter_by_keys(table, batch, *keys, size=0)
    key_df, metrics = materialize_with_metrics(
        batch.select(*keys).distinct(), size=F.count("*")
    )
    return lookup_join(
        table, key_df, keys, "left_semi", metrics["size"], short_rows=True
    )


def keys_with_flag(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Select `key` and a constant true `flag` that marks matched rows after a left join."""
    return df.select(key, F.lit(True).alias(flag))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def count_by_key(*keys: str, **dfs: DataFrame) -> DataFrame:
    """Return one row per key in any input, with a row count column named after each input.

    This replaces an outer join of the inputs with a single aggregation, so partial aggregation
    reduces a hot key to one row per task before the shuffle.
    """
    tagged = union_all(
        df.select(*keys, F.lit(side).alias("side"))
        for side, df in enumerate(dfs.values())
    )
    counts = [
        F.count_if(F.col("side") == side).alias(name) for side, name in enumerate(dfs)
    ]
    return tagged.groupBy(*keys).agg(*counts)
