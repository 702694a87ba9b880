"""Test the graph operators against a breadth-first search reference implementation."""

import random
from collections import defaultdict, deque

from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tidevault.operators import graph
from tidevault.operators.frames import materialize
from tidevault.operators.graph import (
    connected_components,
    nearest_sources,
    shortest_paths,
)

CHAIN = [(node, node + 1) for node in range(150)]
STAR = [(200, node) for node in range(201, 260)]
RING = [(300 + step, 300 + (step + 1) % 9) for step in range(9)]
RANDOM_EDGES = [
    tuple(random.Random(seed).sample(range(400, 440), 2)) for seed in range(45)
]
EDGES = [*CHAIN, *STAR, *RING, *RANDOM_EDGES, (500, 500), (0, 1)]
BIDIRECTIONAL_EDGES = [*EDGES, *[(dst, src) for src, dst in EDGES]]


def compute_shortest_distances(
    start: int, edges: list[tuple[int, int]]
) -> dict[int, int]:
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for src, dst in edges:
            if src == node and dst not in distances:
                distances[dst] = distances[node] + 1
                queue.append(dst)
    return distances


def test_connected_components_match_reachable_node_sets(spark):
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, "src int, dst int", EDGES))
    ):
        nodes_by_component[component].add(node)
    assert all(
        nodes == set(compute_shortest_distances(min(nodes), BIDIRECTIONAL_EDGES))
        for nodes in nodes_by_component.values()
    )
    assert sum(map(len, nodes_by_component.values())) == len(
        {src for src, dst in BIDIRECTIONAL_EDGES if src != dst}
    )


def test_nearest_sources_picks_closest_and_breaks_ties_by_lowest_id(spark):
    sources = [0, 10, 230, 231, 303, 405, 420, 999]
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, distance in compute_shortest_distances(
            source, BIDIRECTIONAL_EDGES
        ).items():
            candidates_by_node[node].append((distance, source))
    actual_df = nearest_sources(
        make_df(spark, "src int, dst int, length int", [(*edge, 1) for edge in EDGES]),
        make_df(
            spark, "node int, source int", [(source, source) for source in sources]
        ),
    )
    assert_same_rows(
        actual_df,
        [(node, *min(candidates)) for node, candidates in candidates_by_node.items()],
    )


def test_nearest_sources_needs_few_materializations_on_long_branched_chain(
    spark, monkeypatch
):
    materialize_calls = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialize_calls.append(1) or materialize(df)
    )
    branches = [
        (node + offset, node + offset + 1_000)
        for node in range(151)
        for offset in (0, 1_000)
    ]
    edges_df = make_df(
        spark, "src int, dst int, length int", [(*edge, 1) for edge in CHAIN + branches]
    )
    actual = collect_sorted_rows(
        nearest_sources(edges_df, make_df(spark, "node int, source int", [(0, 0)]))
    )
    assert all(distance == sum(divmod(node, 1_000)) for node, distance, _ in actual)
    assert len(actual) == 3 * 151
    assert len(materialize_calls) <= 16


def test_shortest_paths_respect_edge_direction_and_handle_cycles(spark):
    expected = [
        (src, dst, hops)
        for src in {src for src, _ in EDGES}
        for dst, hops in compute_shortest_distances(src, EDGES).items()
        if hops
    ]
    assert_same_rows(
        shortest_paths(make_df(spark, "src int, dst int", EDGES)), expected
    )
