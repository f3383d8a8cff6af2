"""Connected components of a similarity join, without verifying all pairs in a component.

A cluster of near-duplicates has quadratically many edges, but a few per node are enough to
connect it. Each node is therefore compared with hub nodes first, and later candidate pairs are
generated only between nodes that are not yet connected. No edge between different components is
skipped, so the components are exactly those of the full join.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipend.llm.batches import Batches
from stipend.llm.workspace import Workspace
from stipend.operators.graph import connected_components
from stipend.operators.joins import is_broadcastable, lookup_join
from stipend.sources.scratch import materialize

SMALL_PARTNER_LIMIT = 4
PROGRESS_RATIO = 0.7

PAIRS_PER_CALL = 500
POSTINGS_PER_TILE = 2000
EDGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SimilarityJoin:
    """A filter-and-verify self-join of `nodes` (`node`, `group`, `payload`).

    Nodes in a group share their `postings`: `bucket`, `group`, `rank`, `traits` and the group's
    `previous` bucket in a global ordering. Two nodes are candidates if their traits pass the
    `plausible` filter in the first bucket their groups share, and form an edge if their payloads
    also `match`. The posting with the lowest rank in a bucket is its hub.

    A cell is the set of nodes with the same group and component, identified by its minimum node id.
    """

    space: Workspace
    nodes: DataFrame
    postings: DataFrame
    plausible: Callable[[Column, Column], Column]
    match: Callable[[Any, Any], bool]

    def components(self) -> DataFrame:
        """Return each `node` that has an edge, with the minimum node id of its `component`."""
        nodes = self.nodes.select("node", "group")
        node_count = nodes.count()
        labels = _compute_components(self.verified(self._spokes(nodes, node_count)))
        previous_cost = float("inf")
        while True:
            members = _with_component_labels(nodes, labels, node_count)
            postings = self._unsettled(members, node_count)
            posting_count, cost = postings.agg(F.count("*"), F.sum("partners")).first()
            if not posting_count:
                return labels
            # Switch from hubs to all pairs once few pairs remain or an iteration removes too few.
            if (
                cost <= SMALL_PARTNER_LIMIT * posting_count
                or cost > previous_cost * PROGRESS_RATIO
            ):
                pairs = self._all_pairs(postings, members, posting_count)
                return _compute_components(labels.union(self.verified(pairs)))
            labels = _compute_components(
                labels.union(self.verified(self._hub_pairs(postings, posting_count)))
            )
            previous_cost = cost

    def candidates(self) -> DataFrame:
        """Return all pairs `a` < `b` that pass the filter, for callers that need every edge."""
        members = self.nodes.select("node", "group", F.col("node").alias("component"))
        postings = self._unsettled(members, members.count())
        pairs = self._all_pairs(postings, members, postings.count())
        return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()

    def verified(
        self, pairs: DataFrame, **metrics: Callable[[Any, Any], float]
    ) -> DataFrame:
        """Return the pairs (`a`, `b`) whose payloads match, with a column for each of `metrics`.

        Pairs are hashed evenly into batches, and each payload is sent to the batches that need it.
        """
        pairs = self.space.save(pairs.select("a", "b"))
        pair_count, match = pairs.count(), self.match
        if not pair_count:
            return pairs.select("*", *(F.lit(0.0).alias(name) for name in metrics))
        batch_id = F.pmod(
            F.xxhash64("a", "b"), F.lit(ceil(pair_count / PAIRS_PER_CALL))
        ).alias("lot")
        node_batches = pairs.select(
            F.explode(F.array("a", "b")).alias("node"), batch_id
        )
        node_batches = node_batches.groupBy("node").agg(
            F.collect_set("lot").alias("lots")
        )
        node_batches = node_batches.hint(
            "broadcast" if is_broadcastable(node_batches, 2 * pair_count) else "merge"
        )
        batch_payloads = self.nodes.join(node_batches, "node").select(
            F.explode("lots").alias("lot"), "node", "payload"
        )

        def verify_batch(batch: pa.Table, payloads: pa.Table) -> pa.Table:
            payload_by_node = dict(
                zip(payloads["node"].to_pylist(), payloads["payload"].to_pylist())
            )

            def compare_pairs(
                table: pa.Table, compare: Callable[[Any, Any], Any]
            ) -> list:
                endpoints = zip(table["a"].to_pylist(), table["b"].to_pylist())
                return [
                    compare(payload_by_node[a], payload_by_node[b])
                    for a, b in endpoints
                ]

            edges = batch.select(["a", "b"]).filter(compare_pairs(batch, match))
            for name, metric in metrics.items():
                edges = edges.append_column(
                    name, pa.array(compare_pairs(edges, metric), pa.float64())
                )
            return edges

        cogrouped = (
            pairs.select(batch_id, "a", "b")
            .groupBy("lot")
            .cogroup(batch_payloads.groupBy("lot"))
        )
        schema = ", ".join(["a long, b long", *(f"{name} double" for name in metrics)])
        return self.space.save(cogrouped.applyInArrow(verify_batch, schema))

    def _spokes(self, nodes: DataFrame, size: int) -> DataFrame:
        """Pair each node with its group's leader, and each leader with its largest bucket's hub."""
        leaders = nodes.groupBy("group").agg(F.min("node").alias("cell"))
        postings = lookup_join(self.postings, leaders, "group", size=size)
        hubs = postings.groupBy("bucket").agg(
            F.count("*").alias("crowd"), _min_rank_posting().alias("hub")
        )
        hub_pairs = (
            lookup_join(postings, self.space.save(hubs.filter("crowd > 1")), "bucket")
            .filter(F.col("cell") != F.col("hub.cell"))
            .filter(self.plausible(F.col("traits"), F.col("hub.traits")))
            .groupBy("cell")
            .agg(F.max_by("hub.cell", "crowd"))
        )
        leader_pairs = lookup_join(nodes, leaders, "group", size=size).filter(
            "node != cell"
        )
        return hub_pairs.union(leader_pairs.select("node", "cell")).toDF("a", "b")

    def _unsettled(self, members: DataFrame, size: int) -> DataFrame:
        """Return per-cell postings for the buckets that span multiple components.

        `partners` is the number of postings to compare against. It is 0 for postings in the
        bucket's largest component.
        """
        cells = members.groupBy("group", "component").agg(
            F.min("node").alias("cell"), F.count("*").alias("members")
        )
        postings = lookup_join(self.postings, cells, "group", size=size)
        mixed_buckets = self.space.save(
            postings.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(
                F.max_by("component", "count").alias("largest"),
                F.sum("count").alias("crowd"),
                F.count("*").alias("components"),
            )
            .filter("components > 1")
        )
        partner_count = F.when(
            F.col("component") != F.col("largest"), F.col("crowd")
        ).otherwise(0)
        return self.space.save(
            lookup_join(postings, mixed_buckets, "bucket").withColumn(
                "partners", partner_count
            )
        )

    def _hub_pairs(self, postings: DataFrame, size: int) -> DataFrame:
        """Pair each cell with its buckets' hubs: one for the largest component, one for the rest."""
        hubs = postings.groupBy("bucket", F.col("partners") > 0).agg(
            _min_rank_posting("component").alias("hub")
        )
        return (
            lookup_join(postings, hubs.select("bucket", "hub"), "bucket", size=size)
            .filter(F.col("component") != F.col("hub.component"))
            .filter(self.plausible(F.col("traits"), F.col("hub.traits")))
            .select(
                F.greatest("cell", "hub.cell").alias("a"),
                F.least("cell", "hub.cell").alias("b"),
            )
            .distinct()
        )

    def _all_pairs(
        self, postings: DataFrame, members: DataFrame, posting_count: int
    ) -> DataFrame:
        """Return all candidate pairs between different components.

        The filter runs on equivalence classes of postings (`kind`), of which even a very large
        cluster has few. Only the classes that pass are expanded to their member nodes.
        """
        is_probe = (F.col("partners") > 0).alias("probing")
        postings = postings.withColumn(
            "kind", F.struct("bucket", "traits", "previous", is_probe)
        )
        pairs = self.space.save(self._plausible_kinds(postings))
        max_pairs = pairs.agg(F.sum("pairs")).first()[0] or 0
        cell_keys = ["group", "component"]
        node_kinds = lookup_join(
            members, postings.select(*cell_keys, "kind"), cell_keys, size=posting_count
        )
        for side in "ab":
            side_nodes = node_kinds.selectExpr(
                f"node AS {side}", f"component AS {side}_in", f"kind AS {side}_kind"
            )
            pairs = lookup_join(side_nodes, pairs, f"{side}_kind", size=max_pairs)
        return (
            pairs.filter("NOT b_kind.probing OR b_in < a_in")
            .select("a", "b")
            .distinct()
        )

    def _plausible_kinds(self, postings: DataFrame) -> DataFrame:
        """Return the `kind` pairs that pass the filter, with an upper bound on their node `pairs`.

        Large buckets are salted into tiles to limit join skew.
        """
        kinds = postings.groupBy("kind").agg(
            F.sum("members").alias("members"),
            F.min("component").alias("lowest"),
            F.max("component").alias("highest"),
            F.ceil(F.max("crowd") / POSTINGS_PER_TILE).alias("tiles"),
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
        salt = F.pmod(F.xxhash64("kind"), F.col("tiles")).alias("tile")
        probes = kinds.filter("kind.probing").select(
            "kind.bucket", all_salts, F.struct("*").alias("a")
        )
        salted_kinds = kinds.select("kind.bucket", salt, F.struct("*").alias("b"))
        return (
            probes.join(salted_kinds.hint("merge"), ["bucket", "tile"])
            .filter("NOT b.kind.probing OR b.lowest < a.highest")
            .filter(
                "a.kind.previous IS NULL OR a.kind.previous IS DISTINCT FROM b.kind.previous"
            )
            .filter(self.plausible(F.col("a.kind.traits"), F.col("b.kind.traits")))
            .selectExpr(
                "a.kind AS a_kind", "b.kind AS b_kind", "a.members * b.members AS pairs"
            )
        )


def _min_rank_posting(*extra_columns: str) -> Column:
    """Return an aggregate expression that selects the posting with the lowest rank."""
    return F.min(F.struct("rank", "cell", "traits", *extra_columns))


def _with_component_labels(nodes: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Add each node's `component`. An isolated node is labelled with its own id."""
    joined = lookup_join(nodes, labels, "node", "left", size=size)
    return joined.withColumn("component", F.coalesce("component", "node"))


def _contract_edges(batches: Batches) -> Batches:
    """Contract a partition's edges to one per node, pointing to its local component's minimum id."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    nodes, endpoints = np.unique(
        np.hstack([np.zeros((2, 0), np.int64), *edges]), return_inverse=True
    )
    root = np.arange(len(nodes))
    while (
        endpoints := root[endpoints][:, root[endpoints[0]] != root[endpoints[1]]]
    ).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})


def _compute_components(edges: DataFrame) -> DataFrame:
    """Compute each `node`'s `component` within partitions, then merge the results with joins."""
    num_partitions = max(ceil(edges.count() / EDGES_PER_TASK), 1)
    local_labels = materialize(
        edges.repartition(num_partitions).mapInArrow(
            _contract_edges, "node long, component long"
        )
    )
    if num_partitions == 1:
        return local_labels
    labels = connected_components(local_labels)
    return materialize(labels.union(labels.select("component", "component").distinct()))
