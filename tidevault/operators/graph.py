"""Graph algorithms implemented as iterative joins. Edges have the columns ``src`` and ``dst``.

Each algorithm runs to convergence, with no depth limit. Every iteration is materialized to shared
storage, so query plans stay small and losing an executor recomputes only part of one iteration.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from tidevault.operators.frames import materialize, materialize_with_count, union_all
from tidevault.operators.joins import lookup_join

# Leaf pruning stops once an iteration removes less than this fraction of the edges.
_MIN_PRUNED_FRACTION = 0.1


@dataclass(frozen=True)
class SmallGraphSolver:
    """A single-step connected components solver for graphs with at most ``max_edges`` edges."""

    max_edges: int = 0
    label: Callable[[DataFrame], DataFrame] = lambda empty_edges: empty_edges.toDF(
        "node", "component"
    )


def connected_components(
    edges: DataFrame, solver: SmallGraphSolver = SmallGraphSolver()
) -> DataFrame:
    """Label each non-isolated ``node`` with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the one
    with the lowest hash among itself and its neighbours. The graph shrinks by a constant factor per
    iteration regardless of topology, so the total cost is a small multiple of the first iteration.
    """
    mappings = []
    edges, edge_count = materialize_with_count(_simplify_edges(edges))
    while edge_count > solver.max_edges:
        seed, endpoints = lit(len(mappings)), map(col, edges.columns)
        hashed_endpoints = [
            struct(xxhash64(seed, node), node.alias("node")) for node in endpoints
        ]
        mapping = materialize(
            _symmetrize_edges(edges)
            .groupBy(col("src").alias("node"))
            .agg(F.min(least(*hashed_endpoints))["node"].alias("component"))
        )
        mappings.append(mapping)
        contracted_edges = _relabel(_relabel(edges, "src", mapping), "dst", mapping)
        edges, edge_count = materialize_with_count(_simplify_edges(contracted_edges))

    labels = mappings.pop() if mappings and not edge_count else solver.label(edges)
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` for each reachable ``node``.

    Ties go to the smallest source. Edges are undirected and have a positive integer ``length``.
    ``sources`` has the columns ``node`` and ``source``.

    Each iteration relaxes the edges of nodes whose labels improved in the previous one, and writes
    only the labels that improve. It also adds shortcut edges, twice as long as the previous ones,
    across nodes that have degree two after leaf pruning. Shortcuts have the lengths of real paths,
    so they do not affect the result, but they let a label traverse a chain in a logarithmic number
    of iterations. Graphs whose paths keep branching and rejoining, such as grids, still need one
    iteration per hop.
    """
    direct_edges, edge_count = materialize_with_count(_symmetrize_shortest_edges(edges))
    shortcuts, shortcut_count = _prune_leaves(direct_edges, edge_count)
    initial_label = struct(lit(0).cast("long").alias("distance"), "source")
    updates, update_count = materialize_with_count(
        sources.groupBy("node").agg(F.min(initial_label).alias("label"))
    )
    edge_dfs, label_dfs = [direct_edges], [updates]
    # A simple path cannot have more edges than the graph, so longer shortcuts only follow cycles.
    max_doublings = shortcut_count.bit_length()
    while update_count:
        if shortcut_count and len(edge_dfs) <= max_doublings:
            shortcuts, shortcut_count = materialize_with_count(
                _shortcut_edges(shortcuts)
            )
            edge_dfs.append(shortcuts)
        frontier = updates.select(col("node").alias("src"), "label.*")
        candidate_label = struct(
            (col("distance") + col("length")).alias("distance"), "source"
        )
        candidates = materialize(
            lookup_join(union_all(edge_dfs), frontier, "src", "inner")
            .groupBy(col("dst").alias("node"))
            .agg(F.min(candidate_label).alias("offer"))
        )
        current_labels = lookup_join(
            union_all(label_dfs), candidates.select("node"), "node", "left_semi"
        )
        updates, update_count = materialize_with_count(
            union_all([current_labels, candidates])
            .groupBy("node")
            .agg(F.min("label").alias("held"), F.min("offer").alias("label"))
            .filter(isnull("held") | (col("label") < col("held")))
            .drop("held")
        )
        label_dfs.append(updates)
    best_labels = (
        union_all(label_dfs).groupBy("node").agg(F.min("label").alias("label"))
    )
    return best_labels.select("node", "label.*")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` along directed edges from each ``src`` to each reachable ``dst``.

    Paths from a node to itself are excluded. Uses path doubling: any shortest path longer than the
    current depth, and at most twice as long, has a prefix of exactly that depth. Each iteration
    therefore extends only those prefixes, joining them to all known paths.
    """
    is_not_self_loop = col("src") != col("dst")
    direct_edges = edges.select("src", "dst").filter(is_not_self_loop).distinct()
    paths, frontier_count = materialize_with_count(
        direct_edges.withColumn("hops", lit(1))
    )
    depth = 1
    while frontier_count:
        frontier = paths.filter(col("hops") == depth).select(
            "src", col("dst").alias("via")
        )
        extended_paths = (
            lookup_join(frontier, paths.withColumnRenamed("src", "via"), "via", "inner")
            .filter(is_not_self_loop)
            .select("src", "dst", (col("hops") + depth).alias("hops"))
        )
        depth *= 2
        paths, frontier_count = materialize_with_count(
            paths.unionByName(extended_paths)
            .groupBy("src", "dst")
            .agg(F.min("hops").alias("hops")),
            where=col("hops") == depth,
        )
    return paths


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Return undirected edges with self-loops and duplicates removed."""
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    attribute_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        inline(array(struct("src", "dst"), reversed_edge)), *attribute_columns
    )


def _symmetrize_shortest_edges(edges: DataFrame) -> DataFrame:
    directed_edges = _symmetrize_edges(edges.filter(col("src") != col("dst")))
    return directed_edges.groupBy("src", "dst").agg(
        F.min("length").cast("long").alias("length")
    )


def _prune_leaves(edges: DataFrame, count: int) -> tuple[DataFrame, int]:
    """Iteratively remove leaf nodes so that chains with side branches reduce to simple chains."""
    while count:
        internal_nodes = edges.groupBy("src").count().filter("count > 1").select("src")
        core_edges = lookup_join(edges, internal_nodes, "src", "left_semi")
        core_edges = lookup_join(
            core_edges, internal_nodes.toDF("dst"), "dst", "left_semi"
        )
        previous_count, (edges, count) = count, materialize_with_count(core_edges)
        if count > (1 - _MIN_PRUNED_FRACTION) * previous_count:
            break
    return edges, count


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Return a shortcut edge between the two neighbours of each degree-two node."""
    neighbour_stats = edges.groupBy(col("src").alias("node")).agg(
        F.min("dst").alias("src"),
        F.max("dst").alias("dst"),
        F.sum("length").alias("length"),
        F.count("*").alias("degree"),
    )
    return _symmetrize_shortest_edges(
        neighbour_stats.filter(col("degree") == 2).select("src", "dst", "length")
    )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unlabelled nodes unchanged."""
    lookup_df = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    labelled_df = lookup_join(rows, lookup_df, column)
    return labelled_df.withColumn(column, coalesce("_label", column)).drop("_label")
