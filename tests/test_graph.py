"""Compare chain resolution and connected components with naive reference implementations."""

from itertools import pairwise
from random import Random

from stipend.operators import graph
from tests.support import make_df, rows


def make_edges_df(spark, pairs):
    return make_df(spark, "person_id_changes", pairs).toDF("node", "next")


def test_follow_links_resolves_chains_and_detects_cycles(spark):
    rng = Random(3)
    links = {node: rng.randrange(320) for node in range(300)}
    links |= dict(pairwise([*range(1000, 1040), 1020])) | {2000: 2000}

    def resolve_chain(node):
        current, hops = node, 0
        while current in links and hops <= len(links):
            current, hops = links[current], hops + 1
        return None if current in links else (current, hops)

    actual = rows(graph.follow_links(make_edges_df(spark, links.items())))
    assert [
        (node, (end, hops) if resolved else None)
        for node, end, hops, resolved in actual
    ] == [(node, resolve_chain(node)) for node in sorted(links)]


def test_long_chain_resolves_in_logarithmic_iterations(spark, monkeypatch):
    calls, original_jump = [], graph._jump
    monkeypatch.setattr(
        graph, "_jump", lambda *args: calls.append(1) or original_jump(*args)
    )
    paths = graph.follow_links(make_edges_df(spark, pairwise(range(1001))))
    assert rows(paths) == [(node, 1000, 1000 - node, True) for node in range(1000)]
    assert len(calls) <= 10


def test_connected_components_match_naive_union_find(spark):
    rng = Random(4)
    edges = [
        *((rng.randrange(400), rng.randrange(400)) for _ in range(220)),
        *pairwise(rng.sample(range(1000, 2000), 150)),
        *((3000, leaf) for leaf in range(2000, 2100)),
        (5000, 5000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )
    assert (
        rows(graph.connected_components(make_edges_df(spark, [*edges, (1, None)])))
        == expected
    )
