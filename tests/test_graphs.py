"""Tests for the graph operators against a pure Python breadth-first search (BFS)."""

import random
from collections import defaultdict

import pytest

from daymark.operators import graphs
from daymark.operators.graphs import (
    connected_components,
    find_nearest_sources,
    build_star_edges,
)
from daymark.session import settings
from daymark.sinks.results import stage
from tests.tables import make_df, sorted_rows

# A small graph fits in one task. These configs split it up to simulate a large graph.
EDGE_PARTITION_CONFIGS = {
    "many tasks": {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    "many batches": {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"},
}


def build_adjacency_list(memberships):
    nodes_by_key = defaultdict(set)
    neighbours = defaultdict(set)
    for node, key in memberships:
        nodes_by_key[key].add(node)
    for node, key in memberships:
        neighbours[node] |= nodes_by_key[key] - {node}
    return neighbours


def compute_hop_distances(start, neighbours):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def generate_skewed_memberships(seed):
    """Generate many small groups, some duplicate rows and a hot key on a third of the nodes."""
    rng = random.Random(seed)
    nodes = rng.sample(range(-(2**61), 2**61), 240)
    rows = [(rng.choice(nodes), f"k{rng.randrange(260)}") for _ in range(330)]
    return rows + rows[:20] + [(node, "hot") for node in nodes[:80]]


@pytest.fixture(params=EDGE_PARTITION_CONFIGS)
def edge_layout(spark, request):
    with settings(spark, EDGE_PARTITION_CONFIGS[request.param]):
        yield


@pytest.fixture
def staged(monkeypatch):
    """Record the purpose of each staging table the operators write, in call order."""
    purposes = []
    monkeypatch.setattr(
        graphs,
        "stage",
        lambda df, purpose: purposes.append(purpose) or stage(df, purpose),
    )
    return purposes


@pytest.mark.parametrize("edges_per_task", [10, 1000])
def test_connected_components_match_bfs(spark, edge_layout, edges_per_task):
    memberships = generate_skewed_memberships(seed=1)
    neighbours = build_adjacency_list(memberships)
    reachable_by_node = {
        node: compute_hop_distances(node, neighbours)
        for node in neighbours
        if neighbours[node]
    }
    edges_df = build_star_edges(make_df(spark, "node long, key string", memberships))
    assert sorted_rows(connected_components(edges_df, edges_per_task)) == sorted(
        (node, min(reachable), len(reachable))
        for node, reachable in reachable_by_node.items()
    )


def test_star_edge_count_is_linear_for_hot_key(spark):
    memberships_df = spark.range(1000).selectExpr("id AS node", "'hot' AS key")
    assert build_star_edges(memberships_df).count() == 999


def test_connected_components_converge_quickly_on_long_chain(
    spark, edge_layout, staged
):
    chain_df = spark.range(2000).selectExpr("id + 1 AS a", "id AS b")
    components_df = connected_components(chain_df, edges_per_task=100)
    assert sorted_rows(components_df) == [(node, 0, 2001) for node in range(2001)]
    assert 2 < len(staged) < 20


@pytest.mark.parametrize(
    ("source_count", "rows_per_task"), [(0, 1000), (12, 1000), (12, 20)]
)
def test_nearest_sources_match_bfs(spark, source_count, rows_per_task):
    memberships = generate_skewed_memberships(seed=2)
    neighbours = build_adjacency_list(memberships)
    sources = random.Random(5).sample(sorted(neighbours), source_count)
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in compute_hop_distances(source, neighbours).items():
            candidates_by_node[node].append((hops, source))
    rows = [(node, key, node if node in sources else None) for node, key in memberships]
    nearest_df = find_nearest_sources(
        make_df(spark, "node long, key string, source long", rows), rows_per_task
    )
    assert sorted_rows(nearest_df) == sorted(
        (node, *min(candidates))
        for node, candidates in candidates_by_node.items()
        if node not in sources
    )


def test_nearest_sources_converge_quickly_on_large_core_with_long_chain(spark, staged):
    core = [
        (node, "core", node if node in (-1, -2) else None) for node in range(-6000, 1)
    ]
    chain = [
        (node + offset, f"link {node}", None)
        for node in range(2000)
        for offset in (0, 1)
    ]
    unreachable = [(node, "elsewhere", None) for node in range(10_000, 20_000)]
    memberships_df = make_df(
        spark, "node long, key string, source long", core + chain + unreachable
    )
    nearest_df = find_nearest_sources(memberships_df, rows_per_task=5000).where(
        "node >= -3"
    )
    assert sorted_rows(nearest_df) == [
        (-3, 1, -2),
        *((node, node + 1, -2) for node in range(2001)),
    ]
    assert len(staged) < 15
