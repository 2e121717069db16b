"""Graph queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from fourfold.jobs import graph_loading, graph_reports, ranking
from fourfold.operators.graph import (
    components,
    core,
    pagerank,
    sketches,
    structure,
    traversal,
    words,
)
from fourfold.plans.actions import run_concurrently
from fourfold.plans.lineage import scratch_path
from fourfold.queries.inputs import (
    scratch_output,
    scratch_store,
    stored_edges,
    stored_graph,
    export_text_files,
)
from fourfold.sources.tables import read_table

RANK_ITERATIONS = 10


def load_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an edge list that may contain comments, marking each line as good, skipped or malformed."""
    lines_df = read_table(spark, data_dir, "link_lines")
    parsed_df = graph_loading.load_links(lines_df, scratch_output(spark, "links"))
    return parsed_df.select("line_id", "status", "src", "dst")


def load_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load edge lines delimited by a single space, marking each as good or malformed."""
    lines_df = read_table(spark, data_dir, "edge_lines")
    parsed_df = graph_loading.load_edges(lines_df, scratch_output(spark, "edges"))
    return parsed_df.select("line_id", "status", "src", "dst")


def load_vertex_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vertex lines, marking each as good or malformed."""
    lines_df = read_table(spark, data_dir, "vertex_lines")
    parsed_df = graph_loading.load_vertices(lines_df, scratch_output(spark, "vertices"))
    return words.with_concatenated_words(parsed_df).select(
        "line_id", "status", "vertex_id", "n_words", "words"
    )


def build_property_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a property graph from the vertex and edge lines, and return its vertex table."""
    graph = graph_loading.build_graph(
        read_table(spark, data_dir, "vertex_lines"),
        read_table(spark, data_dir, "edge_lines"),
        scratch_output(spark, "graph"),
    )
    vertices_df = words.with_concatenated_words(graph.vertices)
    return vertices_df.selectExpr(
        "vertex_id", "n_rows AS n_lines", "words", "n_words", "out_degree"
    )


def merge_vertex_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vertex lines into the stored vertices and return each vertex's merge action."""
    store = scratch_store(spark, "vertices")
    graph_loading.store_vertices(read_table(spark, data_dir, "graph_vertices"), store)
    lines_df = read_table(spark, data_dir, "vertex_lines")
    merged_df = graph_loading.merge_vertices(lines_df, store, "new-lines")
    return words.with_concatenated_words(merged_df).select(
        "vertex_id", "action", "n_words", "words"
    )


def larger_source_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the graph files and count edges whose source has strictly more words than their destination."""
    return graph_reports.report_larger_source_edges(
        spark, *_report_paths(spark, data_dir)
    )


def top_out_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the graph files and find the vertex with the highest out-degree."""
    return graph_reports.report_top_out_degree(spark, *_report_paths(spark, data_dir))


def neighbor_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the graph files and average the source word counts over each vertex's incoming edges."""
    return graph_reports.report_neighbor_average(spark, *_report_paths(spark, data_dir))


def pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the link graph from files and run ten PageRank iterations."""
    links_path = export_text_files(spark, data_dir, "link_lines")
    return ranking.rank_edge_list(
        spark, links_path, RANK_ITERATIONS, scratch_path(spark, "ranks")
    )


def pagerank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's PageRank before and after a five-iteration refresh with new edges."""
    store = scratch_store(spark, "ranks")
    old_ranks_df = ranking.store_ranks(
        stored_edges(spark, data_dir), RANK_ITERATIONS, store
    )
    new_ranks_df = ranking.refresh_ranks(
        read_table(spark, data_dir, "edge_lines"), 5, store, "new-edges"
    )
    return old_ranks_df.selectExpr("vertex_id", "pagerank AS old_rank").join(
        new_ranks_df.selectExpr("vertex_id", "pagerank AS new_rank"),
        "vertex_id",
        "right",
    )


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank scores and their shares of the total, within 0.1% of the exact solution."""
    return pagerank.converged_pagerank(stored_edges(spark, data_dir), tolerance=1e-3)


def pagerank_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return convergence metrics for each of twenty PageRank iterations."""
    return pagerank.pagerank_progress(stored_edges(spark, data_dir), iterations=20)


def topic_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank for each of the graph's three most frequent words."""
    return pagerank.topic_pagerank(stored_graph(spark, data_dir), 3, RANK_ITERATIONS)


def top_ranked_vertices_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of the three highest-ranked vertices containing each word."""
    graph = stored_graph(spark, data_dir)
    return words.top_ranked_holders(
        graph.vertices, pagerank.pagerank(graph.edges, RANK_ITERATIONS), 3
    )


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in- and out-degree and distinct neighbor counts of each non-isolated vertex."""
    return structure.degrees_and_partners(stored_edges(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices with each in-degree and out-degree."""
    return structure.degree_distribution(stored_edges(spark, data_dir))


def graph_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored graph's invalid rows, duplicate edges, missing vertices and dangling vertices."""
    vertices_df = read_table(spark, data_dir, "graph_vertices")
    return structure.health_report(
        vertices_df, read_table(spark, data_dir, "graph_edges")
    )


def mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vertex's reciprocal edges."""
    return structure.mutual_links(stored_edges(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's neighbor count, triangle count and clustering coefficient."""
    return structure.triangle_counts(stored_edges(spark, data_dir))


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with the word lists of its source and destination vertices."""
    graph = stored_graph(spark, data_dir)
    formatted_graph = core.Graph(
        words.with_concatenated_words(graph.vertices), graph.edges
    )
    return core.triplets(formatted_graph).selectExpr(
        "src",
        "dst",
        "src_words",
        "dst_words",
        "src_n_words AS n_src_words",
        "dst_n_words AS n_dst_words",
    )


def incoming_message_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics of the source word counts over each vertex's incoming edges."""
    return words.incoming_word_stats(stored_graph(spark, data_dir))


def edge_word_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity between the word sets of each link's endpoints."""
    return words.word_overlap(stored_graph(spark, data_dir))


def neighborhood_top_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent word among each vertex's in-neighbors."""
    return words.neighborhood_top_word(stored_graph(spark, data_dir))


def word_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices containing each word, their incoming edges and the edges between them."""
    return words.word_popularity(stored_graph(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vertex to its weakly connected component."""
    return components.connected_components(stored_graph(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and flag those that are rank sinks."""
    return components.strong_components(stored_edges(spark, data_dir))


def hops_from_top_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths from the vertex with the highest out-degree, breaking ties by highest ID."""
    edges_df = stored_edges(spark, data_dir)
    top_vertex = max_by("vertex_id", struct("out_degree", "vertex_id"))
    return traversal.shortest_hops(
        edges_df, start=core.out_degrees(edges_df).agg(top_vertex).first()[0]
    )


def label_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities with five iterations of label propagation."""
    return traversal.label_communities(stored_edges(spark, data_dir), passes=5)


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices that can reach each vertex within two hops."""
    return sketches.two_hop_reach(stored_edges(spark, data_dir))


def approx_neighborhood_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words among each vertex's in-neighbors."""
    return sketches.neighborhood_vocabulary(stored_graph(spark, data_dir))


def _report_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    vertex_path, edge_path = run_concurrently(
        spark,
        lambda: export_text_files(spark, data_dir, "vertex_lines"),
        lambda: export_text_files(spark, data_dir, "edge_lines"),
    )
    return vertex_path, edge_path, scratch_path(spark, "report")
