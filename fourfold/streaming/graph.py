"""Streaming jobs that maintain graph tables from edges and vertex lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_list, count, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from fourfold.functions.text import word_count
from fourfold.jobs.graph_loading import MALFORMED_LINES
from fourfold.operators.graph.core import Graph, drop_incomplete_edges
from fourfold.operators.graph.structure import degrees
from fourfold.operators.graph.words import incoming_word_totals
from fourfold.plans.joins import prefilter_by_keys
from fourfold.plans.lineage import materialize
from fourfold.sources.lines import (
    select_valid_rows,
    select_malformed_rows,
    parse_link_lines,
    parse_vertex_lines,
)
from fourfold.sources.store import Store, Table
from fourfold.streaming.batches import batch_marker, for_each_batch

DEGREES = Table(
    "degrees",
    "vertex_id bigint, out_degree bigint, in_degree bigint",
    key=("vertex_id",),
    merge=("sum(out_degree) AS out_degree", "sum(in_degree) AS in_degree"),
)
LATEST_VERTICES = Table(
    "vertices",
    "vertex_id bigint, line_id bigint, words array<string>, n_lines bigint",
    key=("vertex_id",),
    merge=(
        "max(line_id) AS line_id",
        "max_by(words, line_id) AS words",
        "sum(n_lines) AS n_lines",
    ),
)
NEIGHBOR_TOTALS = Table(
    "neighbor_totals",
    "vertex_id bigint, n_in bigint, sum_words bigint",
    key=("vertex_id",),
    merge=("sum(n_in) AS n_in", "sum(sum_words) AS sum_words"),
)
DAILY_EDGES = Table(
    "daily_edges",
    "seen_on date, n_edges bigint, n_new_links bigint",
    key=("seen_on",),
    merge=("sum(n_edges) AS n_edges", "sum(n_new_links) AS n_new_links"),
)


def maintain_degrees(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Incrementally update `DEGREES` from a stream of edge-list lines, quarantining malformed lines."""

    def commit_batch(batch_df: DataFrame, target_store: Store, tag: str) -> None:
        parsed = parse_link_lines(batch_df)
        degree_deltas = degrees(select_valid_rows(parsed, "src", "dst"))
        target_store.commit(
            tag,
            upsert={
                DEGREES: degree_deltas,
                MALFORMED_LINES: select_malformed_rows(parsed),
            },
        )

    return for_each_batch(lines, store, commit_batch)


def maintain_vertices(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert into `LATEST_VERTICES` the words from each vertex's highest `line_id`, regardless of arrival order."""

    def commit_batch(batch_df: DataFrame, target_store: Store, tag: str) -> None:
        parsed = parse_vertex_lines(batch_df)
        valid_vertices = select_valid_rows(
            parsed, "vertex_id", "line_id", "words"
        ).withColumn("n_lines", lit(1))
        changes = {
            LATEST_VERTICES: LATEST_VERTICES.fold(valid_vertices),
            MALFORMED_LINES: select_malformed_rows(parsed),
        }
        target_store.commit(tag, upsert=changes)

    return for_each_batch(lines, store, commit_batch)


def maintain_neighbor_totals(
    edge_rows: DataFrame, vertices: DataFrame, store: Store
) -> DataStreamWriter:
    """Incrementally update `NEIGHBOR_TOTALS` from a stream of edges between static `vertices`.

    Word counts are materialized once, sorted by vertex ID, so each micro-batch scans only its range of source IDs.
    """
    word_counts = materialize(
        vertices.select("vertex_id", word_count("words").alias("n_words")).orderBy(
            "vertex_id"
        )
    )

    def commit_batch(batch_df: DataFrame, target_store: Store, tag: str) -> None:
        edges = drop_incomplete_edges(batch_df)
        n_edges, min_src, max_src = edges.agg(
            count("*"), F.min("src"), F.max("src")
        ).first()
        counts_in_range = word_counts.filter(col("vertex_id").between(min_src, max_src))
        src_vertices = prefilter_by_keys(
            counts_in_range,
            edges.selectExpr("src AS vertex_id"),
            ["vertex_id"],
            n_edges,
        )
        target_store.commit(
            tag,
            upsert={NEIGHBOR_TOTALS: incoming_word_totals(Graph(src_vertices, edges))},
        )

    return for_each_batch(edge_rows, store, commit_batch)


def maintain_daily_edges(edge_rows: DataFrame, store: Store) -> DataStreamWriter:
    """Incrementally update `DAILY_EDGES` with the number of edges and first-seen links per date.

    A late edge that predates its link's first-seen date reassigns the link to the earlier date. Spark's
    state store holds the dates of each link, and each micro-batch looks up only the links it contains.
    """
    dated_edges = edge_rows.selectExpr(
        "src", "dst", "date(seen_at) AS seen_on"
    ).dropna()
    distinct_edges = dated_edges.dropDuplicates().withColumn("stamp", batch_marker())
    links = distinct_edges.groupBy("src", "dst").agg(
        collect_list(struct("seen_on", "stamp")).alias("dates")
    )
    prior_dates = F.filter("dates", lambda entry: entry.stamp != batch_marker())
    first_seen = links.select(
        array_min("dates.seen_on").alias("now"),
        array_min(prior_dates.seen_on).alias("before"),
    )
    link_deltas = first_seen.selectExpr(
        "stack(2, now, 0, 1, before, 0, -1) AS (seen_on, n_edges, n_new_links)"
    )
    edge_deltas = dated_edges.selectExpr("seen_on", "1 AS n_edges", "0 AS n_new_links")
    return for_each_batch(
        edge_deltas.union(link_deltas.dropna()), store, _upsert_daily_changes
    )


def _upsert_daily_changes(changes: DataFrame, store: Store, tag: str) -> None:
    store.commit(tag, upsert={DAILY_EDGES: DAILY_EDGES.fold(changes)})
