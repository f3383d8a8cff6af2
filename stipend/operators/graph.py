"""Pointer jumping and connected components in a logarithmic number of joins.

Every iteration is checkpointed, so query plans stay small and losing an executor costs at most
one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipend.operators.joins import lookup_join, union_all
from stipend.sources.scratch import materialize_with_metrics


def _jump(paths: DataFrame, known: DataFrame, nodes: int) -> DataFrame:
    """Extend each path with the known path starting at its end, or mark it ended if none exists."""
    next_paths = known.select(F.col("node").alias("end"), F.struct("*").alias("onward"))
    return lookup_join(paths, next_paths, "end", "left", size=nodes).select(
        "node",
        F.coalesce("onward.end", "end").alias("end"),
        (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
        F.coalesce("onward.ended", F.lit(True)).alias("ended"),
    )


def follow_links(links: DataFrame) -> DataFrame:
    """Follow (`node`, `next`) links, one row per node, to a terminal node with no outgoing link.

    Returns `node`, `end`, `hops` and `ended`. For nodes on or leading into a cycle, `ended` is
    false and `end` and `hops` are undefined. Each iteration doubles the length of the active paths.
    If any of them can terminate, the shortest one does, so only cycles remain once an iteration
    terminates none.
    """
    initial_paths = links.select(
        "node",
        F.col("next").alias("end"),
        F.lit(1).cast("long").alias("hops"),
        F.lit(False).alias("ended"),
    )
    active_paths, metrics = materialize_with_metrics(initial_paths, nodes=F.count("*"))
    ended, completed = F.col("ended"), []
    while True:
        extended = _jump(
            active_paths, union_all([active_paths, *completed]), metrics["nodes"]
        )
        paths, counts = materialize_with_metrics(
            extended, ended=F.count_if(ended), open=F.count_if(~ended)
        )
        if not counts["ended"] or not counts["open"]:
            return union_all([paths, *completed])
        completed.append(paths.filter(ended))
        active_paths = paths.filter(~ended)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from `high` to `low`, dropping self-loops and duplicates."""
    src, dst = map(F.col, edges.columns)
    endpoints = [F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")]
    return edges.filter(src != dst).select(endpoints).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the lowest node in its `component`.

    The lowest node of each component is omitted. Each iteration links every node to its lowest
    neighbour, contracts the resulting trees into their roots, and keeps only edges between
    different roots. Every two iterations at least halve the number of nodes that have an edge.
    """
    remaining, metrics = materialize_with_metrics(
        _canonicalize_edges(edges), edges=F.count("*")
    )
    merges = [remaining.filter(F.lit(False)).toDF("node", "end")]
    while metrics["edges"]:
        lowest_neighbours = (
            remaining.groupBy("high").agg(F.min("low")).toDF("node", "next")
        )
        roots = follow_links(lowest_neighbours).select("node", "end")
        merges.append(roots)
        for side in ("high", "low"):
            remaining = (
                lookup_join(
                    remaining,
                    roots.toDF(side, "root"),
                    side,
                    "left",
                    size=metrics["edges"],
                )
                .withColumn(side, F.coalesce("root", side))
                .drop("root")
            )
        remaining, metrics = materialize_with_metrics(
            _canonicalize_edges(remaining), edges=F.count("*")
        )
    merged = follow_links(union_all(merges).toDF("node", "next"))
    return merged.select("node", F.col("end").alias("component"))
