"""Test neighborhood aggregations against pure-Python references and check their shuffle volume."""

import random
from collections import Counter, defaultdict

import pytest

from fourfold.operators.graph.core import Graph
from fourfold.operators.graph.structure import triangle_counts
from fourfold.operators.graph.words import neighborhood_top_word
from fourfold.plans.lineage import materialize
from tests.support.checks import assert_same_rows, settings, collect_tuples
from tests.support.traffic import traffic

EDGES_SCHEMA = "src long, dst long"
N_VERTICES = 5000
N_LINKS = 100_000


def _make_irregular_edges(hub_end):
    """Generate random edges with duplicates, self-loops and null endpoints, skewing `hub_end` to vertex 7 if set."""
    rng = random.Random(0)
    edges = [(src, rng.randrange(400)) for src in range(400) for _ in range(8)]
    hub_edges = [(rng.randrange(400), 7) for _ in range(900)]
    edges += {"src": [edge[::-1] for edge in hub_edges], "dst": hub_edges, None: []}[
        hub_end
    ]
    return (
        edges
        + edges[::9]
        + [(3, 3), (500, 500), (None, 1), (501, None), (None, None), (-(1 << 63), 2)]
    )


def _make_large_edges_df(spark, dst_expr=f"pmod(xxhash64(id), {N_VERTICES})"):
    return materialize(
        spark.range(N_LINKS).selectExpr(
            f"id % {N_VERTICES} AS src", f"{dst_expr} AS dst"
        )
    )


def _make_large_vertices_df(spark, n_vertices):
    words_expr = (
        "transform(sequence(1, 10), k -> hex(pmod(xxhash64(id, k), 4000))) AS words"
    )
    return materialize(
        spark.range(n_vertices).selectExpr("id AS vertex_id", words_expr)
    )


@pytest.mark.parametrize("hub_end", [None, "src", "dst"])
def test_top_words_match_reference(spark, no_broadcasts, hub_end):
    # The vocabulary is synthetic, including the invalid UTF-8 bytes.
    vocabulary = [
        None,
        b"",
        b",",
        b"a,b",
        b"a,",
        b" ",
        b"\xff",
        b"\xfe",
        *(word.encode() for word in "aAbcdefghé\ufffd"),
    ]
    rng = random.Random(1)
    word_lists = {
        k: rng.choices(vocabulary, k=rng.randrange(6)) if k % 20 else None
        for k in range(380)
    }
    edges = _make_irregular_edges(hub_end)
    word_sets = defaultdict(
        set, {k: set(words or ()) - {None, b""} for k, words in word_lists.items()}
    )
    word_counts = defaultdict(Counter)
    for src, dst in set(edges):
        if dst not in (None, src) and word_sets[src]:
            word_counts[dst].update(word_sets[src])
    top_words = {
        dst: min((-n, word) for word, n in counts.items())
        for dst, counts in word_counts.items()
    }

    binary_df = spark.createDataFrame(
        list(word_lists.items()), "vertex_id long, words array<binary>"
    )
    vertices_df = binary_df.withColumn("words", binary_df.words.cast("array<string>"))
    result_df = neighborhood_top_word(
        Graph(vertices_df, spark.createDataFrame(edges, EDGES_SCHEMA))
    )
    actual = sorted(
        map(
            tuple, result_df.withColumn("word", result_df.word.cast("binary")).collect()
        )
    )
    assert actual == sorted(
        (dst, word, -n, word in word_sets[dst]) for dst, (n, word) in top_words.items()
    )


def test_hub_top_word_uses_counts_from_all_sources(spark, no_broadcasts):
    vertices_df = spark.range(1, 2002).selectExpr(
        "id AS vertex_id", "array(string(999 - (id - 1) % 1000)) AS words"
    )
    edges_df = vertices_df.selectExpr("vertex_id AS src", "0L AS dst")
    assert neighborhood_top_word(Graph(vertices_df, edges_df)).collect() == [
        (0, "999", 3, False)
    ]
    assert (
        neighborhood_top_word(Graph(vertices_df, edges_df.filter("false"))).collect()
        == []
    )


def test_top_words_avoid_shuffling_one_row_per_edge_word_pair(spark, no_broadcasts):
    graph = Graph(
        _make_large_vertices_df(spark, N_VERTICES), _make_large_edges_df(spark)
    )
    with traffic(spark) as metrics:
        materialize(neighborhood_top_word(graph))
    assert metrics.shuffled < 100 * N_LINKS


def test_top_words_avoid_shuffle_skew_on_hub_vertex(spark, no_broadcasts):
    graph = Graph(
        _make_large_vertices_df(spark, N_LINKS),
        spark.range(N_LINKS).selectExpr("id AS src", "0L AS dst"),
    )
    with traffic(spark) as metrics:
        materialize(neighborhood_top_word(graph))
    assert metrics.largest_read < metrics.shuffled / 5


@pytest.mark.parametrize(
    ("kind", "threshold"), [(int, "-1"), (int, "10m"), (str, "-1")]
)
def test_triangle_counts_match_reference(spark, kind, threshold):
    clique = [(src, dst) for src in range(600, 612) for dst in range(600, 612)]
    edges = [
        tuple(v if v is None else kind(v) for v in edge)
        for edge in _make_irregular_edges("dst") + clique
    ]
    adjacency = defaultdict(set)
    for edge in edges:
        endpoints = set(edge) - {None} or {None}
        for endpoint in endpoints:
            adjacency[endpoint] |= endpoints - {endpoint}
    expected = []
    for vertex, neighbors in adjacency.items():
        adjacent_pairs = sum(
            len(neighbors & adjacency[neighbor]) for neighbor in neighbors
        )
        expected.append(
            (
                vertex,
                len(neighbors),
                adjacent_pairs // 2,
                adjacent_pairs / max(1, len(neighbors) * (len(neighbors) - 1)),
            )
        )

    edges_df = spark.createDataFrame(edges, ["src", "dst"])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_same_rows(collect_tuples(triangle_counts(edges_df)), expected)
        assert triangle_counts(edges_df.filter("false")).collect() == []


def test_triangle_counts_shuffle_only_adjacency_list_suffixes(spark, no_broadcasts):
    edges_df = _make_large_edges_df(spark)
    # With few shuffle partitions, copies of an adjacency list would be contiguous and compression would hide their cost.
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}), traffic(
        spark
    ) as metrics:
        materialize(triangle_counts(edges_df))
    assert metrics.shuffled < 130 * N_LINKS
