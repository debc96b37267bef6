"""Compute connected components by iterative graph contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, min_by, xxhash64

from termwise.sources.workspace import materialize
from termwise.tasks import Batches, map_batches

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame,
    edges_per_chunk: int = EDGES_PER_CHUNK,
    edge_count: int | None = None,
) -> DataFrame:
    """Return `node` and `component` for every bigint node ID in the two columns of `edges`.

    Each component is labeled with one of its node IDs. Each iteration processes chunks of edges
    independently, mapping every node to a local root. A node with different roots in different
    chunks links those roots, and these links form the next, smaller graph. A chunk emits one row
    per node regardless of degree, so high-degree nodes cause no skew. Roots are chosen by a hash
    reseeded on each iteration, so a chain shrinks by a steady fraction even with sequential IDs.
    If `edge_count` is given, the first iteration is coalesced to about one task per chunk, as
    later iterations are.
    """
    labels_by_iteration = []
    while True:
        node_roots = _chunk_roots(
            edges, len(labels_by_iteration), edges_per_chunk, edge_count
        )
        best_root = min_by("root", _hash_priority("root", len(labels_by_iteration)))
        node_roots = node_roots.withColumn(
            "component", best_root.over(Window.partitionBy("node"))
        )
        node_roots = materialize(node_roots.distinct(), "components", edge_count)
        labels_by_iteration.append(
            node_roots.where("root = component").select("node", "component")
        )
        edges = node_roots.where("root != component").select("root", "component")
        if not (edge_count := edges.count()):
            break

    labels = labels_by_iteration.pop()
    for previous_labels in reversed(labels_by_iteration):
        merged = previous_labels.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = merged.selectExpr(
            "node", "coalesce(merged_into, component) as component"
        )
        labels = materialize(labels, "components")
    return labels


def min_reachable_nodes(node_count: int, edges: np.ndarray) -> np.ndarray:
    """Return the lowest node reachable from each zero-indexed node, given a 2 x N edge array."""
    root = np.arange(node_count)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        edges = root[edges]
    return root


def _hash_priority(node: str, seed: int) -> Column:
    """Return a pseudorandom sort key. The hash is one-to-one on a bigint, so nodes never tie."""
    return xxhash64(lit(seed), node)


def _chunk_roots(
    edges: DataFrame, seed: int, edges_per_chunk: int, edge_count: int | None
) -> DataFrame:
    """Return `node` and `root` for the local components within each chunk of edges."""

    def find_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, priority_a, priority_b = map(
            np.asarray, pa.Table.from_batches(batches).columns
        )
        # Nodes are indexed in order of priority, so the lowest index of a component is its root.
        _, first_seen, index = np.unique(
            np.concatenate([priority_a, priority_b]),
            return_index=True,
            return_inverse=True,
        )
        nodes = np.concatenate([a, b])[first_seen]
        edge_index = index.reshape(2, -1)
        return pa.record_batch(
            {"node": nodes, "root": nodes[min_reachable_nodes(len(nodes), edge_index)]}
        )

    def process_partition(batches: Batches) -> Batches:
        chunk, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), edges_per_chunk):
                chunk.append(batch.slice(start, edges_per_chunk))
                size += len(chunk[-1])
                if size >= edges_per_chunk:
                    yield find_roots(chunk)
                    chunk, size = [], 0
        if chunk:
            yield find_roots(chunk)

    distinct_edges = edges.toDF("a", "b").distinct()
    if edge_count is not None:
        distinct_edges = distinct_edges.coalesce(edge_count // edges_per_chunk + 1)
    # Sort so that chunks, and therefore roots, are deterministic across task retries.
    sorted_edges = distinct_edges.sortWithinPartitions("b", "a")
    prioritized = sorted_edges.select(
        "a", "b", _hash_priority("a", seed), _hash_priority("b", seed)
    )
    return map_batches(prioritized, process_partition, "node bigint, root bigint")
