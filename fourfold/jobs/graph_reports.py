"""Text reports on a graph read from vertex and edge files.

Each job writes `report` and returns the underlying metrics. Malformed lines are quarantined, or
fail the job in `strict` mode.
"""

from pyspark.sql import DataFrame, SparkSession

from fourfold.jobs.graph_loading import validate_graph_lines
from fourfold.operators.graph import words
from fourfold.operators.graph.core import Graph, distinct_vertices
from fourfold.plans.lineage import checkpoint
from fourfold.sources.lines import read_lines
from fourfold.sources.outputs import OutputPublisher

# Report line formats.
NUMBER_TEMPLATE = "%d"
NEIGHBOR_AVERAGE_TEMPLATE = "Vertex %d has an average of %s words in its neighborhood"


def report_larger_source_edges(
    spark: SparkSession,
    vertex_path: str,
    edge_path: str,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Report the number of edges whose source vertex has more words than their destination."""
    output = OutputPublisher(spark, output_path, strict)
    counts = words.count_larger_source_edges(
        _read_graph(vertex_path, edge_path, output)
    )
    return _write_report(output, counts, NUMBER_TEMPLATE, "n_larger")


def report_top_out_degree(
    spark: SparkSession,
    vertex_path: str,
    edge_path: str,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Report the id of the vertex with the highest out-degree, breaking ties by highest word count."""
    output = OutputPublisher(spark, output_path, strict)
    top_vertex = words.top_out_degree_vertex(
        _read_graph(vertex_path, edge_path, output)
    )
    return _write_report(output, top_vertex, NUMBER_TEMPLATE, "vertex_id")


def report_neighbor_average(
    spark: SparkSession,
    vertex_path: str,
    edge_path: str,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Report each vertex's mean word count over the sources of its incoming edges."""
    output = OutputPublisher(spark, output_path, strict)
    averages = words.neighbor_average(_read_graph(vertex_path, edge_path, output))
    return _write_report(
        output, averages, NEIGHBOR_AVERAGE_TEMPLATE, "vertex_id", "avg_words"
    )


def _read_graph(vertex_path: str, edge_path: str, output: OutputPublisher) -> Graph:
    vertex_lines, edge_lines = (
        read_lines(output.spark, path) for path in (vertex_path, edge_path)
    )
    vertex_rows, edges = validate_graph_lines(vertex_lines, edge_lines, output)
    return Graph(distinct_vertices(vertex_rows), edges)


def _write_report(
    output: OutputPublisher, metrics: DataFrame, template: str, *columns: str
) -> DataFrame:
    checkpointed = checkpoint(metrics).frame
    output.write_report("report", checkpointed, template, *columns)
    return checkpointed
