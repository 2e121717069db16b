"""Test graph algorithms that iterate to convergence against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fourfold.operators.graph import components, traversal
from fourfold.operators.graph.core import graph_from_edges
from fourfold.operators.graph.pagerank import pagerank
from fourfold.queries import graph
from tests.support.checks import assert_same_rows, read_stored_rows, collect_tuples

SCHEMA = "src long, dst long"
SMALL_GRAPH = [(1, 2), (1, 2), (1, 3), (2, 3), (2, 4), (2, 1), (3, 3), (5, 1)]


def _sparse_random_graph():
    randrange = random.Random(3).randrange
    return [(randrange(300), randrange(300)) for _ in range(420)]


GRAPH_TOPOLOGIES = {
    "long ring": [(k, (k + 1) % 700) for k in range(700)],
    "long chain": [(k, k + 1) for k in range(400)],
    "two-way chain": [edge for k in range(400) for edge in ((k, k + 1), (k + 1, k))],
    "chain of rings": [(k, k + 1) for k in range(120)]
    + [(k + 2, k) for k in range(0, 119, 3)],
    "sparse random": _sparse_random_graph(),
}


def test_pagerank_matches_hand_computed_values(spark):
    edges = spark.createDataFrame(SMALL_GRAPH, SCHEMA)
    expected = [
        (1, 0.480556, 3),
        (2, 0.877222, 3),
        (3, 2.048333, 1),
        (4, 0.353056, 0),
        (5, 0.15, 1),
    ]
    assert_same_rows(collect_tuples(pagerank(edges, 2)), expected, tiny=1e-6)
    assert {row.pagerank for row in pagerank(edges, 0).collect()} == {1.0}


def test_pagerank_converged(spark, data_dir):
    edges = _read_stored_edges(data_dir)
    ids = sorted({vertex for edge in edges for vertex in edge})
    vertex_index = {v: k for k, v in enumerate(ids)}
    out_degrees = Counter(src for src, _ in edges)
    coefficients = np.eye(len(ids))
    for src, dst in edges:
        coefficients[vertex_index[dst], vertex_index[src]] -= 0.85 / out_degrees[src]
    ranks = np.linalg.solve(coefficients, np.full(len(ids), 0.15))
    expected = zip(
        ids, ranks.tolist(), (ranks / (ranks.sum() or 1)).tolist(), strict=True
    )
    assert_same_rows(
        collect_tuples(graph.pagerank_converged(spark, data_dir)),
        expected,
        rel=1e-3,
        tiny=0,
    )


def test_connected_components(spark, data_dir):
    vertex_ids = [
        row["vertex_id"] for row in read_stored_rows(data_dir, "graph_vertices")
    ]
    expected = _reference_connected_components(_read_stored_edges(data_dir), vertex_ids)
    assert_same_rows(
        collect_tuples(graph.connected_components(spark, data_dir)), expected
    )


def test_strong_components(spark, data_dir):
    expected = _reference_strong_components(_read_stored_edges(data_dir))
    assert_same_rows(collect_tuples(graph.strong_components(spark, data_dir)), expected)


def test_hops_from_top_vertex(spark, data_dir):
    edges = _read_stored_edges(data_dir)
    out_degrees = Counter(src for src, _ in edges)
    start = max(out_degrees, key=lambda v: (out_degrees[v], v), default=None)
    assert_same_rows(
        collect_tuples(graph.hops_from_top_vertex(spark, data_dir)),
        _reference_shortest_paths(edges, start),
    )


@pytest.mark.parametrize("shape", GRAPH_TOPOLOGIES)
def test_components_of_high_diameter_graphs(spark, shape):
    edges = spark.createDataFrame(GRAPH_TOPOLOGIES[shape], SCHEMA)
    connected = components.connected_components(graph_from_edges(edges))
    assert_same_rows(
        collect_tuples(connected),
        _reference_connected_components(GRAPH_TOPOLOGIES[shape]),
    )
    assert_same_rows(
        collect_tuples(components.strong_components(edges)),
        _reference_strong_components(GRAPH_TOPOLOGIES[shape]),
    )


@pytest.mark.parametrize("shape", ["long ring", "chain of rings", "sparse random"])
def test_shortest_hops_has_no_depth_limit(spark, shape):
    edges = GRAPH_TOPOLOGIES[shape]
    actual = traversal.shortest_hops(
        spark.createDataFrame(edges, SCHEMA), start=edges[0][0]
    )
    assert_same_rows(
        collect_tuples(actual), _reference_shortest_paths(edges, edges[0][0])
    )


def test_shortest_hops_with_long_chains_and_shortcuts(spark, no_broadcasts):
    chain = [(k, k + 1) for k in range(10, 19)]
    branches = [(0, 10), (12, 3), (0, 1), (1, 2), (2, 1), (2, 3)]
    shortcut = [(19, 4), (3, 4), (4, 5)]
    unreachable_cycle = [(30, 31), (31, 32), (32, 30), (32, 33), (33, 4)]
    edges = [
        *chain,
        *branches,
        *shortcut,
        *unreachable_cycle,
        (19, 6),
        (33, 6),
        (15, 15),
        (14, 15),
        (5, 0),
    ]
    assert_same_rows(
        collect_tuples(
            traversal.shortest_hops(spark.createDataFrame(edges, SCHEMA), 0)
        ),
        _reference_shortest_paths(edges, 0),
    )


def _read_stored_edges(data_dir):
    pairs = [
        (row["src"], row["dst"]) for row in read_stored_rows(data_dir, "graph_edges")
    ]
    return [pair for pair in pairs if None not in pair]


def _build_adjacency(edges):
    adjacency = {vertex: set() for edge in edges for vertex in edge}
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def _distances(adjacency, start):
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = (
            set().union(*(adjacency.get(v, ()) for v in frontier)) - distances.keys()
        )
        depth += 1
    return distances


def _reference_strong_components(edges):
    forward = _build_adjacency(edges)
    backward = _build_adjacency([edge[::-1] for edge in edges])
    rows = {}
    for vertex in sorted(forward):
        if vertex not in rows:
            reachable = _distances(forward, vertex).keys()
            component = reachable & _distances(backward, vertex).keys()
            is_trap = bool(forward[vertex]) and len(reachable) == len(component)
            rows |= {v: (v, vertex, len(component), is_trap) for v in component}
    return rows.values()


def _reference_connected_components(edges, vertex_ids=()):
    undirected = [
        *edges,
        *(edge[::-1] for edge in edges),
        *((v, v) for v in vertex_ids),
    ]
    return [row[:3] for row in _reference_strong_components(undirected)]


def _reference_shortest_paths(edges, start):
    hops = _distances(_build_adjacency(edges), start)
    predecessors = defaultdict(list)
    for src, dst in edges:
        if src in hops and hops[dst] == hops[src] + 1:
            predecessors[dst].append(src)
    return [
        (v, hops.get(v), min(predecessors[v], default=None))
        for v in _build_adjacency(edges)
    ]
