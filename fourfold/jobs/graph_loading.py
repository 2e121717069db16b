"""Jobs that parse vertex and edge lines into stored tables.

Each takes DataFrames with a `line` column, from `read_lines` or from a table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by

from fourfold.operators.graph.core import (
    Graph,
    out_degrees,
    outer_join_vertices,
    property_graph,
)
from fourfold.plans.actions import run_concurrently
from fourfold.sources.lines import (
    select_valid_rows,
    select_malformed_rows,
    parse_edge_lines,
    parse_link_lines,
    parse_vertex_lines,
    validate_lines,
)
from fourfold.sources.outputs import OutputPublisher
from fourfold.sources.store import Store, Table
from fourfold.sources.tables import LINES_SCHEMA, SCHEMAS

VERTICES = Table("vertices", SCHEMAS["graph_vertices"])
MALFORMED_LINES = Table("quarantine", LINES_SCHEMA)


def load_links(lines: DataFrame, output: OutputPublisher) -> DataFrame:
    """Load an edge list that may contain comments into the `edges` table; return every line with its status."""
    return _load_with_quarantine(parse_link_lines(lines), output, "edges", "src", "dst")


def load_edges(lines: DataFrame, output: OutputPublisher) -> DataFrame:
    """Load single-space-delimited edge lines into the `edges` table; return every line with its status."""
    return _load_with_quarantine(parse_edge_lines(lines), output, "edges", "src", "dst")


def load_vertices(lines: DataFrame, output: OutputPublisher) -> DataFrame:
    """Load vertex lines into the `vertices` table; return every line with its status."""
    return _load_with_quarantine(
        parse_vertex_lines(lines), output, "vertices", "vertex_id", "words"
    )


def validate_graph_lines(
    vertex_lines: DataFrame, edge_lines: DataFrame, output: OutputPublisher
) -> tuple[DataFrame, DataFrame]:
    """Quarantine malformed lines from both inputs; return the valid vertex and edge rows."""
    vertices = parse_vertex_lines(vertex_lines)
    edges = parse_edge_lines(edge_lines)
    vertex_rows, edge_rows = run_concurrently(
        output.spark,
        lambda: validate_lines(vertices, "vertices", output, "vertex_id", "words"),
        lambda: validate_lines(edges, "edges", output, "src", "dst"),
    )
    return vertex_rows, edge_rows


def build_graph(
    vertex_lines: DataFrame, edge_lines: DataFrame, output: OutputPublisher
) -> Graph:
    """Write the `edges` table and the `vertices` table (vertex_id, n_rows, words, out_degree)."""
    vertex_rows, edges = validate_graph_lines(vertex_lines, edge_lines, output)
    edges = output.write_table("edges", edges)
    graph = property_graph(vertex_rows, edges)
    graph = outer_join_vertices(graph, out_degrees(edges), {"out_degree": 0})
    return Graph(output.write_table("vertices", graph.vertices), edges)


def store_vertices(vertices: DataFrame, store: Store) -> None:
    """Initialize the store's vertex table, unless it is already initialized."""
    store.start({VERTICES: vertices})


def merge_vertices(lines: DataFrame, store: Store, batch: str) -> DataFrame:
    """Upsert one batch of vertex lines into the store, keeping the row with the highest `line_id` per vertex.

    Returns the merged (vertex_id, action, words). Rerunning an already committed `batch` is a no-op.
    """
    parsed = parse_vertex_lines(lines.limit(0) if store.has(batch) else lines)
    updates = (
        select_valid_rows(parsed, "vertex_id", "words", "line_id")
        .groupBy("vertex_id")
        .agg(max_by("words", "line_id").alias("new_words"))
    )
    existing = store.read(VERTICES).withColumn("is_stored", lit(True))
    merged = existing.join(updates, "vertex_id", "full").selectExpr(
        "vertex_id",
        """CASE
            WHEN is_stored IS NULL THEN 'inserted'
            WHEN new_words IS NULL THEN 'kept'
            WHEN new_words = words THEN 'unchanged'
            ELSE 'updated'
        END AS action""",
        "coalesce(new_words, words) AS words",
    )
    store.commit(
        batch,
        replace={VERTICES: merged},
        upsert={MALFORMED_LINES: select_malformed_rows(parsed)},
    )
    return merged


def _load_with_quarantine(
    parsed: DataFrame, output: OutputPublisher, table_name: str, *columns: str
) -> DataFrame:
    output.load(
        table_name,
        select_valid_rows(parsed, *columns),
        rejects=select_malformed_rows(parsed),
    )
    return parsed
