"""PageRank jobs that rank edge-list files and incrementally refresh stored ranks."""

from pyspark.sql import DataFrame, SparkSession

from fourfold.jobs.graph_loading import MALFORMED_LINES
from fourfold.operators.graph.links import PASSES_PER_CHECKPOINT, laid_out
from fourfold.operators.graph.pagerank import advance, pagerank, initial_ranks
from fourfold.plans.actions import fingerprint
from fourfold.sources.folders import list_files
from fourfold.sources.lines import (
    select_valid_rows,
    select_malformed_rows,
    parse_edge_lines,
    read_edge_list,
)
from fourfold.sources.outputs import OutputPublisher
from fourfold.sources.store import Progress, Store, Table

# Rank report line format: (id,(rank,out_degree)).
RANK_LINE = "(%d,(%s,%d))"

RANKS = Table("ranks", "vertex_id bigint, pagerank double, out_degree bigint")
EDGES = Table("edges", "src bigint, dst bigint")


def rank_edge_list(
    spark: SparkSession,
    edge_path: str,
    iterations: int,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Run PageRank on edge-list files and write one line per vertex to `ranks`.

    Ranks are checkpointed every few iterations. A rerun with the same files and output directory
    resumes from the last checkpoint.
    """
    output = OutputPublisher(spark, output_path, strict)
    edges = read_edge_list(spark, edge_path, quarantine=output)
    run_id = fingerprint([list_files(spark, edge_path)], iterations)
    progress = Progress(spark, output.path(f"progress/{run_id}"))
    completed = progress.steps_done()
    if completed != iterations:
        with laid_out(edges, state_width=2) as links:
            while completed != iterations:
                ranks = (
                    initial_ranks(links) if completed is None else progress.read(RANKS)
                )
                passes = min(PASSES_PER_CHECKPOINT, iterations - (completed or 0))
                completed = (completed or 0) + passes
                progress.save(completed, replace={RANKS: advance(links, ranks, passes)})
    ranks = progress.read(RANKS)
    output.write_report(
        "ranks", ranks, RANK_LINE, "vertex_id", "pagerank", "out_degree"
    )
    return ranks


def store_ranks(edges: DataFrame, iterations: int, store: Store) -> DataFrame:
    """Run the initial PageRank on a graph and store its edges and ranks for later refreshes."""
    if store.is_new():
        store.start({EDGES: edges, RANKS: pagerank(edges, iterations)})
    return store.read(RANKS)


def refresh_ranks(
    edge_lines: DataFrame, iterations: int, store: Store, batch: str
) -> DataFrame:
    """Add a batch of edge lines to the stored graph and warm-start PageRank from the stored ranks.

    New edges and ranks are committed atomically, so rerunning `batch` does not duplicate its edges.
    """
    if not store.has(batch):
        parsed = parse_edge_lines(edge_lines)
        new_edges = select_valid_rows(parsed, "src", "dst")
        ranks = pagerank(
            store.read(EDGES).union(new_edges), iterations, start=store.read(RANKS)
        )
        upserts = {EDGES: new_edges, MALFORMED_LINES: select_malformed_rows(parsed)}
        store.commit(batch, replace={RANKS: ranks}, upsert=upserts)
    return store.read(RANKS)
