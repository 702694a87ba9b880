"""Compute connected components and reduce edge lists to spanning forests."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidevault.operators.graph import SmallGraphSolver, connected_components

# Edges that one task holds in memory at a time: about 100 MB of working arrays.
MAX_TASK_EDGES = 1_000_000

Edges = tuple[np.ndarray, np.ndarray]


def find_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each ``node`` in ``edges`` with a representative node of its ``component``.

    Node ids must be longs. Spark contracts the graph with joins until at most ``max_task_edges``
    edges remain, then a single task solves the rest without further passes.
    """

    def solve_in_single_task(remaining_edges: DataFrame) -> DataFrame:
        return remaining_edges.coalesce(1).mapInArrow(
            _label_nodes, "node long, component long"
        )

    return connected_components(
        edges, SmallGraphSolver(max_task_edges, solve_in_single_task)
    )


def build_spanning_forest(edge_batches: Iterable[Edges]) -> Iterator[pa.RecordBatch]:
    """Yield ``src`` and ``dst`` batches that preserve the connectivity of the input edges.

    Each batch has one edge per non-root node.
    """
    buffer, num_edges = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        num_edges += len(edges[0])
        if num_edges >= MAX_TASK_EDGES:
            yield _to_star_edges(buffer)
            buffer, num_edges = [], 0
    if num_edges:
        yield _to_star_edges(buffer)


def _to_star_edges(edges: list[Edges]) -> pa.RecordBatch:
    nodes, roots = _union_find(edges)
    return pa.record_batch({"src": roots, "dst": nodes}).filter(nodes != roots)


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [(batch["src"].to_numpy(), batch["dst"].to_numpy()) for batch in batches]
    if edges:
        yield pa.record_batch(list(_union_find(edges)), ["node", "component"])


def _union_find(edges: list[Edges]) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorized union-find: attach higher-id roots to lower-id ones, then compress paths."""
    sources, targets = zip(*edges, strict=True)
    nodes, endpoints = np.unique(
        np.concatenate([*sources, *targets]), return_inverse=True
    )
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return nodes, nodes[parent]
