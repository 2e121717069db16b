"""The property graph, and the join and aggregation primitives used by graph queries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from fourfold.plans.joins import lookup_join_each
from fourfold.plans.lineage import Snapshot


@dataclass(frozen=True)
class Graph:
    """A graph of vertices (unique `vertex_id`) and edges (`src`, `dst`), each with optional attributes.

    Duplicate edges and self-loops count. An edge may reference an id with no vertex row, in which case that
    endpoint's attributes are null. `raw_edges`, if set, holds the rows that `edges` was aggregated from.
    """

    vertices: DataFrame
    edges: DataFrame
    raw_edges: DataFrame | None = None

    def with_attributes(self, **attributes: Column) -> "Graph":
        """Return the graph with only the given vertex attributes, so joins carry no extra data."""
        aliased_cols = [value.alias(name) for name, value in attributes.items()]
        return replace(self, vertices=self.vertices.select("vertex_id", *aliased_cols))

    def collapsed(self) -> "Graph":
        """Return the graph with one edge row per distinct (src, dst) and its count in `n_edges`."""
        return Graph(self.vertices, count_links(self.edges), raw_edges=self.edges)

    def simple(self) -> "Graph":
        """Return the graph without duplicate edges or self-loops."""
        non_loop_edges = self.edges.filter("src != dst").select("src", "dst")
        return Graph(self.vertices, non_loop_edges.distinct(), raw_edges=non_loop_edges)


def drop_incomplete_edges(edges: DataFrame) -> DataFrame:
    """Return (src, dst) for the rows where both endpoints are non-null."""
    return edges.filter("src IS NOT NULL AND dst IS NOT NULL").select("src", "dst")


def count_links(edges: DataFrame) -> DataFrame:
    """Return one row per distinct (src, dst), with its edge count in `n_edges`."""
    return edges.groupBy("src", "dst").agg(count("*").alias("n_edges"))


def graph_from_edges(edges: DataFrame) -> Graph:
    """Build a graph whose vertices are the distinct edge endpoints."""
    return Graph(
        edges.selectExpr("explode(array(src, dst)) AS vertex_id").distinct(), edges
    )


def distinct_vertices(vertex_rows: DataFrame) -> DataFrame:
    """Deduplicate by `vertex_id`, keeping the maximum attribute tuple and the original row count in `n_rows`."""
    attributes = [name for name in vertex_rows.columns if name != "vertex_id"]
    deduplicated = vertex_rows.groupBy("vertex_id").agg(
        count("*").alias("n_rows"), F.max(struct(*attributes)).alias("kept")
    )
    return deduplicated.select("vertex_id", "n_rows", "kept.*")


def property_graph(vertex_rows: DataFrame, edges: DataFrame) -> Graph:
    """Build a graph with exactly one vertex per id in either input. Ids found only in `edges` have `n_rows` 0."""
    endpoints = graph_from_edges(edges).vertices
    vertices = distinct_vertices(vertex_rows).join(endpoints, "vertex_id", "full")
    return Graph(vertices.fillna(0, "n_rows"), edges)


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return (vertex_id, out_degree) for vertices with at least one outgoing edge."""
    return edges.groupBy(col("src").alias("vertex_id")).agg(
        count("*").alias("out_degree")
    )


def outer_join_vertices(
    graph: Graph, table: DataFrame, defaults: Mapping[str, Any]
) -> Graph:
    """Left join the vertices to a table with one row per `vertex_id`, filling nulls from `defaults`."""
    filled_cols = {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    return Graph(
        graph.vertices.join(table, "vertex_id", "left").withColumns(filled_cols),
        graph.edges,
    )


def triplets(
    graph: Graph, ends: Sequence[str] = ("src", "dst"), n_vertices: int | None = None
) -> DataFrame:
    """Join each edge to the attributes of the endpoints in `ends`, as `src_<attribute>` and `dst_<attribute>`.

    If the vertex columns are all numeric, passing `n_vertices` allows a larger vertex table to be broadcast.
    """
    columns = graph.vertices.columns
    lookups = {
        endpoint: graph.vertices.toDF(
            *(
                endpoint if name == "vertex_id" else f"{endpoint}_{name}"
                for name in columns
            )
        )
        for endpoint in ends
    }
    joined = lookup_join_each(
        graph.edges, lookups, "left", rows=n_vertices, keys_from=graph.raw_edges
    )
    attributes = [name for name in joined.columns if name not in graph.edges.columns]
    return joined.select(*graph.edges.columns, *attributes)


def with_endpoint_state(edges: DataFrame, state: Snapshot, *columns: str) -> DataFrame:
    """Return `triplets` containing only (src, dst) and the given columns of a vertex state snapshot."""
    graph = Graph(state.frame.select("vertex_id", *columns), edges.select("src", "dst"))
    return triplets(graph, n_vertices=state.rows)


def aggregate_messages(
    graph: Graph, *aggregates: Column, ends: Sequence[str] = ("src",)
) -> DataFrame:
    """Aggregate each vertex's incoming `triplets`, omitting vertices that have none.

    `ends` only needs to list the endpoints whose attributes the aggregates read.
    """
    return triplets(graph, ends).groupBy(col("dst").alias("vertex_id")).agg(*aggregates)
