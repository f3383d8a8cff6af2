"""Exact top-k inner product search over vectors bucketed by norm.

Implements Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product" (2015). An inner product is two norms times a cosine, so a query's current k-th best score
implies a minimum cosine for each bucket. If that threshold exceeds 1, the bucket is pruned. A high
threshold restricts the candidates' coordinates to narrow intervals, and a low one still bounds
their norm. The remaining candidates are verified by their exact inner product.

The vectors with the largest norms give each query an initial lower bound. Each block of queries is
then routed only to the shards of the norm classes that can still meet that bound.
"""

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stipend.llm.arrays import concat_ranges, find_runs
from stipend.llm.batches import Batches, flatten_list_array
from stipend.llm.corpus import deduplicate_by_id

# Minimum ratio of the smallest to the largest norm within a norm class. The range of doubles spans
# about 14,000 such classes, which bounds the size of the class table.
BUCKET_NORM_RATIO = 0.9

SEEDS = 1024
BUCKET_SIZE = 512
QUERY_BATCH_SIZE = 1024

# Minimum cosine at which testing a query's largest coordinates prunes enough to justify the cost.
COORDINATE_PRUNING_COSINE = 0.85
FOCUS_COORDINATES = 3

# Bounds are relaxed by this much so that rounding error never prunes a true result.
TOLERANCE = 1e-6

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    shard_size: int = 16_384,
    block_size: int = 16_384,
) -> DataFrame:
    """Find the top `k` vectors by inner product for each query, excluding the query's own id.

    Both inputs have `vec_id` and `embedding`. Returns `query_id`, `rank` (1-based), `vec_id` and
    `score`; ties go to the lower id. Scores are exact longs if both inputs hold integers, otherwise
    doubles. Each task compares about `block_size` queries with `shard_size` vectors at a time.

    A vector is excluded if it is null, has a null or non-finite component, or has a squared norm
    that overflows the score type. Vectors with fewer dimensions are zero-padded. Null and duplicate
    ids are handled as in `deduplicate_by_id`. Other columns are ignored, and empty input produces
    empty output.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    ]
    kind = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    vectors, queries = _with_norms(vectors, kind), _with_norms(queries, kind)
    norm_class = F.floor(
        F.log(F.greatest("length", F.lit(1e-300))) / -log(BUCKET_NORM_RATIO)
    )
    vectors = vectors.withColumn("class", norm_class)
    classes = vectors.groupBy("class").agg(
        F.max("length").alias("longest"),
        F.ceil(F.count("*") / shard_size).alias("shards"),
    )
    seeds = vectors.orderBy(F.desc("length"), "vec_id").limit(SEEDS + k).toArrow()
    classes = classes.toArrow()
    spark = vectors.sparkSession
    broadcast_tables = spark.sparkContext.broadcast((seeds, classes))
    n_blocks = max(ceil(queries.count() / block_size), 1)

    def route_batches(batches: Batches) -> Batches:
        for batch in batches:
            for query_batch in pa.table(batch).to_batches(QUERY_BATCH_SIZE):
                yield from _route_queries(query_batch, *broadcast_tables.value, k)

    def search_tile(asked: pa.Table, shard: pa.Table) -> pa.Table:
        results = []
        for start in range(0, max(len(asked), 1), QUERY_BATCH_SIZE):
            batch = asked.slice(start, QUERY_BATCH_SIZE)
            query_indices, vec_ids, scores = search_shard(
                batch, shard, batch["bound"].to_numpy(), k
            )
            query_ids = batch["vec_id"].take(query_indices)
            results.append(
                pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})
            )
        return pa.concat_tables(results)

    def hash_partition(name: str, n_partitions: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), n_partitions).alias(name)

    def replicate(name: str, n_partitions: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), n_partitions - 1)).alias(
            name
        )

    routed = queries.mapInArrow(
        route_batches,
        f"{queries.schema.toDDL()}, bound double, class long, shards long",
    )
    tiled_queries = routed.select(
        "*",
        hash_partition("block", F.lit(n_blocks)),
        replicate("shard", F.col("shards")),
    )
    tiled_vectors = vectors.join(
        F.broadcast(spark.createDataFrame(classes)), "class"
    ).select(
        *vectors.columns,
        hash_partition("shard", F.col("shards")),
        replicate("block", F.lit(n_blocks)),
    )
    tile_keys = ["class", "shard", "block"]
    tiles = tiled_queries.groupBy(tile_keys).cogroup(tiled_vectors.groupBy(tile_keys))
    hits = tiles.applyInArrow(search_tile, f"query_id long, vec_id long, score {kind}")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _with_norms(df: DataFrame, kind: str) -> DataFrame:
    """Deduplicate vectors by id, drop invalid ones and add the L2 norm as `length`."""
    df = deduplicate_by_id(df.select("vec_id", "embedding"), "vec_id", "embedding")
    doubles = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(doubles, F.lit(0.0), lambda acc, x: acc + x * x))
    norm_limit = 2.0**31.5 * (1 - TOLERANCE) if kind == "long" else float("inf")
    embedding = F.col("embedding").cast(f"array<{kind}>")
    return df.select("vec_id", embedding, norm.alias("length")).where(
        F.col("length") < norm_limit
    )


def _route_queries(
    queries: pa.RecordBatch, seeds: pa.Table, classes: pa.Table, k: int
) -> Batches:
    """Emit each query with its initial lower `bound`, once per norm class that could meet it."""
    bounds = np.full(len(queries), -np.inf)
    _tighten_bounds(bounds, search_shard(pa.table(queries), seeds, bounds, k), k)
    with_bounds = queries.append_column("bound", pa.array(bounds))
    for norm_class in classes.to_pylist():
        upper_bounds = queries["length"].to_numpy() * norm_class.pop("longest")
        routed = with_bounds.filter(upper_bounds * (1 + TOLERANCE) >= bounds)
        for name, value in norm_class.items():
            routed = routed.append_column(name, pa.repeat(value, len(routed)))
        yield routed


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table to a matrix with one embedding per row, zero-padded to a common width."""
    flattened = [
        flatten_list_array(table["embedding"].combine_chunks()) for table in tables
    ]
    columns = [concat_ranges(0, np.bincount(row)) for row, _ in flattened]
    width = 1 + max(column.max(initial=0) for column in columns)
    matrices = []
    for table, (row, values), column in zip(tables, flattened, columns):
        matrices.append(np.zeros((len(table), width), values.type.to_pandas_dtype()))
        matrices[-1][row, column] = values.to_numpy()
    return matrices


def _top_k_hits(hits: Hits, k: int) -> Hits:
    """Return the top `k` (query index, vector id, score) hits per query, in rank order."""
    query_indices, vec_ids, scores = hits
    order = np.lexsort((vec_ids, -scores, query_indices))
    order = order[concat_ranges(0, find_runs(query_indices[order])[1]) < k]
    return query_indices[order], vec_ids[order], scores[order]


def _tighten_bounds(bounds: np.ndarray, top_hits: Hits, k: int) -> None:
    run_starts, counts = find_runs(top_hits[0])
    kth_indices = run_starts[counts == k] + k - 1
    np.maximum.at(bounds, top_hits[0][kth_indices], top_hits[2][kth_indices])


def coordinate_candidates(
    asked: np.ndarray, stored: np.ndarray, min_cosines: np.ndarray
) -> np.ndarray:
    """Return a mask of the `stored` vectors that may meet each `asked` query's minimum cosine.

    Both inputs must be unit vectors. Pruning uses the triangle inequality: two vectors' angles to
    an axis differ by no more than the angle between them.
    """
    max_angle = np.arccos(np.clip(min_cosines - TOLERANCE, -1, 1))[:, None]
    is_candidate = np.ones((len(asked), len(stored)), bool)
    for axis in np.argsort(-np.abs(asked), axis=1)[:, :FOCUS_COORDINATES].T:
        angle = np.arccos(
            np.clip(np.take_along_axis(asked, axis[:, None], axis=1), -1, 1)
        )
        coordinates = stored.T[axis]
        is_candidate &= (
            coordinates >= np.cos(np.minimum(angle + max_angle, np.pi)) - TOLERANCE
        )
        is_candidate &= (
            coordinates <= np.cos(np.maximum(angle - max_angle, 0)) + TOLERANCE
        )
    return is_candidate


def search_shard(
    queries: pa.Table, shard: pa.Table, bounds: np.ndarray, k: int
) -> Hits:
    """Return each query's top `k` hits in a shard, pruning scores below its lower bound."""
    shard, bounds = shard.sort_by([("length", "descending")]), bounds.copy()
    query_matrix, shard_matrix = _to_padded_matrices(queries, shard)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    query_norms, vec_norms = (
        np.maximum(table["length"].to_numpy(), 1e-150) for table in (queries, shard)
    )
    top_hits = (
        np.zeros(0, np.int64),
        np.zeros(0, np.int64),
        np.zeros(0, query_matrix.dtype),
    )
    for start in range(0, len(vec_ids), BUCKET_SIZE):
        bucket = np.arange(start, min(start + BUCKET_SIZE, len(vec_ids)))
        min_cosines = bounds / (query_norms * vec_norms[start])
        active = np.flatnonzero(min_cosines <= 1 + TOLERANCE)
        if not len(active):
            break
        is_candidate = (
            np.outer(query_norms[active], vec_norms[bucket]) * (1 + TOLERANCE)
            >= bounds[active, None]
        )
        is_candidate &= query_ids[active, None] != vec_ids[bucket]
        is_selective = min_cosines[active] >= COORDINATE_PRUNING_COSINE
        is_candidate[is_selective] &= coordinate_candidates(
            query_matrix[active[is_selective]]
            / query_norms[active[is_selective], None],
            shard_matrix[bucket] / vec_norms[bucket, None],
            min_cosines[active[is_selective]],
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        active = active[row_mask]
        bucket = bucket[column_mask]
        is_candidate = is_candidate[row_mask][:, column_mask]
        # One floating-point matrix product shortlists the few pairs that need an exact score.
        approx_scores = query_matrix[active].astype(float) @ shard_matrix[
            bucket
        ].T.astype(float)
        approx_scores[~is_candidate] = -np.inf
        min_scores = bounds[active]
        if len(bucket) > k:
            min_scores = np.maximum(
                min_scores, np.partition(approx_scores, -k, axis=1)[:, -k]
            )
        min_scores = min_scores - TOLERANCE * query_norms[active] * vec_norms[start]
        row, column = np.nonzero(is_candidate & (approx_scores >= min_scores[:, None]))
        hits = (
            active[row],
            vec_ids[bucket[column]],
            _paired_inner_products(
                query_matrix, active[row], shard_matrix, bucket[column]
            ),
        )
        top_hits = _top_k_hits(tuple(map(np.append, top_hits, hits)), k)
        _tighten_bounds(bounds, top_hits, k)
    return top_hits


def _paired_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute each row pair's inner product, in bounded chunks since ties can yield many pairs."""
    n_chunks = len(left_rows) * left.shape[1] // 2**20 + 1
    chunks = zip(
        np.array_split(left_rows, n_chunks), np.array_split(right_rows, n_chunks)
    )
    return np.concatenate([(left[i] * right[j]).sum(axis=1) for i, j in chunks])
