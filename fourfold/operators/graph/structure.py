"""Structural graph metrics: degrees, data quality, reciprocal links and triangles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, expr

from fourfold.operators.graph.core import (
    Graph,
    count_links,
    triplets,
    with_endpoint_state,
)
from fourfold.plans.lineage import Snapshot, checkpoint, materialize
from fourfold.plans.ordering import number_rows
from fourfold.plans.sizing import partitions_for

MIN_LINKS_PER_TASK = 25_000


def degrees(edges: DataFrame) -> DataFrame:
    """Return (vertex_id, out_degree, in_degree) for every edge endpoint. Supports batch and streaming input."""
    endpoints = edges.selectExpr(
        "stack(2, src, true, dst, false) AS (vertex_id, leaves)"
    )
    return endpoints.groupBy("vertex_id").agg(
        expr("count_if(leaves) AS out_degree"),
        expr("count_if(NOT leaves) AS in_degree"),
    )


def degrees_and_partners(edges: DataFrame) -> DataFrame:
    """Return `degrees` plus the distinct out- and in-neighbor counts, `n_targets` and `n_sources`."""
    endpoints = count_links(edges).selectExpr(
        "stack(2, src, n_edges, 0L, dst, 0L, n_edges) AS (vertex_id, n_out, n_in)"
    )
    return endpoints.groupBy("vertex_id").agg(
        expr("sum(n_out) AS out_degree"),
        expr("sum(n_in) AS in_degree"),
        expr("count_if(n_out > 0) AS n_targets"),
        expr("count_if(n_in > 0) AS n_sources"),
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return the vertex count for each in- and out-degree, and the fraction with at least that degree.

    E edges allow at most sqrt(2E) + 1 distinct degrees, so the window functions run on only a small histogram.
    """
    histogram = (
        degrees(edges)
        .selectExpr(
            "stack(2, 'out', out_degree, 'in', in_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(count("*").alias("n_vertices"))
    )
    window = Window.partitionBy("direction")
    cumulative_count = F.sum("n_vertices").over(window.orderBy(desc("degree")))
    return histogram.withColumn(
        "share_at_least", cumulative_count / F.sum("n_vertices").over(window)
    )


def health_report(vertices: DataFrame, edge_rows: DataFrame) -> DataFrame:
    """Return one row of data quality counts for a stored graph, scanning each table once.

    `edge_rows` may have null endpoints. Such rows are grouped under a null vertex and count only in `n_broken_rows`.
    """
    links = count_links(
        edge_rows.selectExpr(
            "nvl2(dst, src, NULL) AS src", "nvl2(src, dst, NULL) AS dst"
        )
    )
    endpoints = links.selectExpr(
        """stack(2, src, n_edges, if(src = dst, n_edges, 0L), 0L, dst, 0L, 0L, n_edges)
        AS (vertex_id, n_out, n_loops, n_in)""",
        "false AS is_listed",
    )
    listed_vertices = vertices.selectExpr(
        "vertex_id", "0L AS n_out", "0L AS n_loops", "0L AS n_in", "true AS is_listed"
    )
    vertex_stats = (
        endpoints.unionByName(listed_vertices)
        .groupBy("vertex_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_out", "n_loops", "n_in")),
            expr("count_if(n_out > 0) AS n_targets"),
            expr("bool_or(is_listed) AS is_listed"),
        )
        .selectExpr("*", "vertex_id IS NOT NULL AND n_out + n_in > 0 AS is_linked")
    )
    return vertex_stats.selectExpr(
        "coalesce(sum(n_out) FILTER (WHERE vertex_id IS NULL), 0) AS n_broken_rows",
        "coalesce(sum(n_out) FILTER (WHERE is_linked), 0) AS n_edges",
        "coalesce(sum(n_out - n_targets) FILTER (WHERE is_linked), 0) AS n_repeats",
        "coalesce(sum(n_loops), 0) AS n_self_loops",
        "count_if(is_linked) AS n_linked",
        "count_if(is_linked AND NOT is_listed) AS n_unlisted",
        "count_if(is_linked AND n_out = 0) AS n_no_out",
        "count_if(is_linked AND n_in = 0) AS n_no_in",
        "count_if(is_listed AND NOT is_linked) AS n_isolated",
    )


def mutual_links(edges: DataFrame) -> DataFrame:
    """Count each vertex's closed walks of length two and its reciprocal neighbors.

    Grouping by the unordered endpoint pair matches opposite edges without a join.
    """
    pairs = edges.groupBy(
        expr("least(src, dst) AS low"), expr("greatest(src, dst) AS high")
    )
    round_trips = pairs.agg(
        expr("count_if(src <= dst) * count_if(src >= dst) AS n_trips")
    )
    endpoints = round_trips.withColumn(
        "vertex_id", expr("explode(array_distinct(array(low, high)))")
    )
    return endpoints.groupBy("vertex_id").agg(
        expr("sum(n_trips) AS n_round_trips"),
        expr("count_if(n_trips > 0 AND low != high) AS n_mutual"),
    )


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return each vertex's `n_neighbors`, `n_triangles` and clustering coefficient, ignoring edge direction.

    Vertices are ranked by ascending degree, and each link is oriented toward its higher-ranked endpoint.
    This bounds every out-degree by sqrt(2E), even for hubs. Each triangle is found once, at its middle
    vertex, which needs only the higher-ranked suffix of the lowest vertex's adjacency list.
    """
    pairs = checkpoint(
        edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()
    )
    vertices = checkpoint(
        pairs.frame.selectExpr(
            "explode(array(src, dst)) AS vertex_id", "src != dst AS is_proper"
        )
        .groupBy("vertex_id")
        .agg(count_if("is_proper").alias("n_neighbors"))
    )
    ranked = Snapshot(
        number_rows(vertices.frame, ["n_neighbors", "vertex_id"]).all(), vertices.rows
    )
    oriented_edges = with_endpoint_state(
        pairs.frame.filter("src != dst"), ranked, "position"
    ).selectExpr(
        "least(src_position, dst_position) AS src",
        "greatest(src_position, dst_position) AS dst",
    )
    n_partitions = partitions_for(edges.sparkSession, pairs.rows, MIN_LINKS_PER_TASK)
    adjacency = materialize(
        oriented_edges.repartition(n_partitions, "src")
        .groupBy(expr("src AS vertex_id"))
        .agg(expr("sort_array(collect_list(dst)) AS higher"))
    )
    candidates = (
        adjacency.selectExpr(
            "vertex_id AS src", "higher", "posexplode(higher) AS (k, dst)"
        )
        .filter("k + 1 < size(higher)")
        .selectExpr("src", "dst", "slice(higher, k + 2, size(higher)) AS above")
    )
    triangle_vertices = (
        triplets(Graph(adjacency, candidates), ends=("dst",))
        .selectExpr("src", "dst", "explode(array_intersect(dst_higher, above)) AS apex")
        .selectExpr("explode(array(src, dst, apex)) AS position")
    )
    counts = triangle_vertices.groupBy("position").agg(count("*").alias("n_triangles"))
    vertex_stats = (
        ranked.frame.join(counts, "position", "left")
        .drop("position")
        .fillna(0, "n_triangles")
    )
    clustering_sql = (
        "if(n_neighbors < 2, 0D, n_triangles / (n_neighbors * (n_neighbors - 1D) / 2))"
    )
    return vertex_stats.withColumn("clustering", expr(clustering_sql))
