"""Connected components and nearest-source search for nodes linked by shared keys.

Both operate on ``(node, key)`` membership rows and never generate all node pairs for a key, so cost
stays linear in the row count even for heavily skewed keys. Each step is checkpointed to the shared
work folder, which truncates lineage and tolerates executor loss.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.operators.joins import lookup_join
from daymark.sinks.results import stage

# Approximate number of edges that a task holds in memory at a time.
EDGES_PER_TASK = 500_000


def compute_key_hubs(memberships: DataFrame) -> DataFrame:
    """Return each key's smallest node as ``hub`` and its row count as ``members``."""
    return memberships.groupBy("key").agg(
        F.min("node").alias("hub"), F.count("*").alias("members")
    )


def build_star_edges(
    memberships: DataFrame, hubs: DataFrame | None = None
) -> DataFrame:
    """Build edges ``(a, b)`` from every node to the hub of each key that it shares.

    Pass ``hubs`` to reuse an existing result of ``compute_key_hubs``.
    """
    shared_keys = (compute_key_hubs(memberships) if hubs is None else hubs).where(
        "members > 1"
    )
    spokes = lookup_join(memberships, shared_keys, "key").where("node != hub")
    return spokes.selectExpr("node AS a", "hub AS b")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node``, ``component`` (minimum node) and ``size`` for each node in edges ``(a, b)``.

    Implements distributed union-find. Each iteration merges every node with its minimum-rank
    neighbour and contracts the resulting groups into a smaller graph. Ranking by node id contracts
    every star in one iteration. If an iteration fails to halve the edge count, the next ranks by a
    reseeded hash, which shrinks any graph by a constant factor (Bögeholz, Brand and Todor, 2020).
    Even a chain therefore takes only a logarithmic number of iterations. Once at most
    ``edges_per_task`` edges remain, a single task processes them. Nodes are 64-bit integers.
    """
    edges = stage(edges, "edges")
    label_mappings = []
    n_edges = edges.count()
    seed = None
    while n_edges > edges_per_task:
        label_mappings.append(stage(_label_by_min_neighbour(edges, seed), "groups"))
        local_components = _local_components(
            _contract_edges(edges, label_mappings[-1]), edges_per_task
        )
        edges = stage(
            local_components.where("node != component").drop("size").toDF("a", "b"),
            "edges",
        )
        prev_n_edges, n_edges = n_edges, edges.count()
        seed = len(label_mappings) if 2 * n_edges > prev_n_edges else None
    final_components = stage(
        _local_components(edges.coalesce(1), edges_per_task), "components"
    )
    if not label_mappings:
        return final_components
    labels = final_components.selectExpr("node", "component AS label")
    for mapping in reversed(label_mappings):
        parent_labels = labels.toDF("label", "later_label")
        labels = lookup_join(mapping, parent_labels, "label", "left").selectExpr(
            "node", "coalesce(later_label, label) AS label"
        )
    labels = stage(labels, "labels")
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "label").drop("label")


def find_nearest_sources(
    memberships: DataFrame, rows_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node``, ``hops`` and the nearest ``source`` for each reachable non-source node.

    ``memberships`` has a third column ``source``, which equals ``node`` for source nodes and is
    null otherwise. Ties are broken by the smallest source. Search depth is unlimited.

    Components without a source are dropped. Those with at most ``rows_per_task`` memberships are
    searched within one task, regardless of diameter. Larger ones use a join-based BFS that
    materializes only the frontier. A few hops exhaust a component's dense core, so the remainder is
    split into components again, which lets the remaining chains run in single tasks too.
    """
    results, hops = [], 0
    for phase in count(2):
        component_rows = _with_components(stage(memberships, "memberships"))
        is_small = F.col("rows") <= rows_per_task
        n_small_rows, n_large_rows = component_rows.agg(
            F.count_if(is_small), F.count_if(~is_small)
        ).first()
        results.append(
            _run_partitioned_bfs(
                component_rows.where(is_small), n_small_rows // rows_per_task + 1, hops
            )
        )
        if not n_large_rows:
            break
        remaining = component_rows.where(~is_small).select("node", "key", "source")
        frontiers = [
            remaining.where("source IS NOT NULL").select("node", "source").distinct()
        ]
        while len(frontiers) <= 2 ** phase and not frontiers[-1].isEmpty():
            hops += 1
            frontiers.append(
                stage(
                    _next_frontier(remaining.drop("source"), frontiers[-2:]), "frontier"
                )
            )
            results.append(
                frontiers[-1].select("node", F.lit(hops).alias("hops"), "source")
            )
        expanded = reduce(DataFrame.union, frontiers[:-1])
        unexpanded = lookup_join(remaining.drop("source"), expanded, "node", "anti")
        memberships = lookup_join(unexpanded, frontiers[-1], "node", "left")
    return reduce(DataFrame.union, results)


def _label_by_min_neighbour(edges: DataFrame, seed: int | None) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours, ranked by hash if seeded."""

    def rank_sql(node_col: str) -> str:
        return node_col if seed is None else f"xxhash64('seed {seed}', {node_col})"

    min_endpoint = f"if({rank_sql('a')} < {rank_sql('b')}, a, b)"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", f"{min_endpoint} AS candidate")
        .groupBy("node")
        .agg(F.expr(f"min_by(candidate, {rank_sql('candidate')}) AS label"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return edges between labels, deduplicating before the join on hub column ``b`` to cut skew."""
    relabelled_edges = (
        lookup_join(edges, labels.toDF("a", "label_a"), "a").drop("a").distinct()
    )
    return (
        lookup_join(relabelled_edges, labels.toDF("b", "label_b"), "b")
        .where("label_a != label_b")
        .selectExpr("greatest(label_a, label_b) AS a", "least(label_a, label_b) AS b")
        .distinct()
    )


def _local_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Find components within each partition, in chunks of about ``edges_per_task`` edges.

    A task resolves chains of any length locally, which avoids many small iterations at the end.
    """

    def union_find(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([table["a"], table["b"]]), return_inverse=True
        )
        root, (a, b) = np.arange(len(nodes)), endpoints.reshape(2, -1)
        while (a != b).any():
            # Link each root to its smallest adjacent root, then apply path compression.
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]
        columns = [nodes, nodes[root], np.bincount(root)[root]]
        return pa.record_batch(columns, names=["node", "component", "size"])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            n_edges += len(batch)
            if n_edges >= edges_per_task:
                yield union_find(chunk)
                chunk, n_edges = [], 0
        if n_edges:
            yield union_find(chunk)

    return edges.mapInArrow(
        process_partition, "node bigint, component bigint, size bigint"
    )


def _with_components(memberships: DataFrame) -> DataFrame:
    """Add ``component`` and its ``rows`` count, keeping those with both sources and non-sources.

    Nodes are identified by hash. A collision only causes two components to be searched together.
    """
    hashed = memberships.withColumn("hash", F.xxhash64("node"))
    components = connected_components(
        build_star_edges(hashed.selectExpr("hash AS node", "key"))
    )
    component_rows = lookup_join(
        hashed, components.selectExpr("node AS hash", "component"), "hash"
    )
    needs_search = F.expr("count(source) BETWEEN 1 AND count(*) - 1 AS is_open")
    sizes = (
        component_rows.groupBy("component")
        .agg(F.count("*").alias("rows"), needs_search)
        .where("is_open")
    )
    return stage(
        lookup_join(component_rows, sizes, "component").drop("hash", "is_open"),
        "placed",
    )


def _run_partitioned_bfs(
    component_rows: DataFrame, n_buckets: int, initial_hops: int
) -> DataFrame:
    """Partition rows by component into ``n_buckets`` buckets and run a multi-source BFS in each."""

    def run_bfs(bucket: pa.Table) -> pa.Table:
        keys_by_node = defaultdict(list)
        nodes_by_key = defaultdict(list)
        initial_frontier = set()
        columns = (bucket[name].to_pylist() for name in ("node", "key", "source"))
        for node, key, source in zip(*columns):
            keys_by_node[node].append(key)
            nodes_by_key[key].append(node)
            if source is not None:
                initial_frontier.add((source, node))
        # Sorting the initial frontier keeps every BFS level ordered by source.
        queue = [
            (node, initial_hops, source) for source, node in sorted(initial_frontier)
        ]
        visited = {node for _, node in initial_frontier}
        for node, hops, source in queue:
            neighbours = {
                neighbour
                for key in keys_by_node[node]
                for neighbour in nodes_by_key.pop(key, ())
            } - visited
            queue += [(neighbour, hops + 1, source) for neighbour in neighbours]
            visited |= neighbours
        node_type = bucket["node"].type
        row_type = pa.struct(
            {"node": node_type, "hops": pa.int32(), "source": node_type}
        )
        return pa.Table.from_struct_array(
            pa.array(queue[len(initial_frontier) :], row_type)
        )

    node_type = component_rows.schema["node"].dataType.simpleString()
    bucketed = component_rows.selectExpr(
        "node", "key", "source", f"pmod(component, {n_buckets}) AS share"
    )
    return bucketed.groupBy("share").applyInArrow(
        run_bfs, f"node {node_type}, hops int, source {node_type}"
    )


def _next_frontier(
    memberships: DataFrame, recent_frontiers: list[DataFrame]
) -> DataFrame:
    """Return the next BFS frontier. Visited neighbours can only be in the last two frontiers."""
    min_source = F.min("source").alias("source")
    keys = (
        lookup_join(memberships, recent_frontiers[-1], "node")
        .groupBy("key")
        .agg(min_source)
    )
    neighbours = lookup_join(memberships, keys, "key").groupBy("node").agg(min_source)
    return neighbours.join(
        reduce(DataFrame.union, recent_frontiers).select("node"), "node", "anti"
    )
