"""Shortest paths and community detection by propagating values between vertices."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fourfold.operators.graph.core import graph_from_edges
from fourfold.operators.graph.links import PASSES_PER_CHECKPOINT, Links, laid_out
from fourfold.plans.actions import summary_frame
from fourfold.plans.joins import lookup_join
from fourfold.plans.lineage import Snapshot, checkpoint
from fourfold.plans.sizing import broadcast_if_small, partitions_for

MIN_PATHS_PER_TASK = 100_000

_PATHS_SCHEMA = "vertex_id bigint, hops bigint, via bigint"


def shortest_hops(edges: DataFrame, start: int | None) -> DataFrame:
    """Return (vertex_id, hops, via) for the shortest directed paths from `start`, with nulls if unreachable.

    `via` is the minimum-id predecessor on a shortest path. Each iteration finalizes the nearest
    candidate vertices along with the entire chains reachable only through them, so a directed
    chain or cycle takes one iteration regardless of its length.

    Each iteration joins only its frontier to the links. Whenever most vertices have been visited, the search
    continues on only the links into unvisited vertices, so a long tail of small frontiers does not cost
    a full graph scan per iteration.
    """
    chains = _find_chains(edges, start)
    candidates = Snapshot(
        summary_frame(edges.sparkSession, [(start, 0, None)], _PATHS_SCHEMA),
        1,
        {"nearest": 0},
    )
    path_dfs, remaining_edges = [], edges
    while candidates.rows:
        with laid_out(remaining_edges, state_width=2) as links:
            visited = Snapshot(candidates.frame.limit(0), 0)
            for iteration in count(1):
                frontier = checkpoint(_finalize_nearest_paths(candidates, chains))
                visited = _append_frontier(
                    visited, frontier, save=iteration % PASSES_PER_CHECKPOINT == 0
                )
                pending = next_frontier(links, frontier.frame, visited).union(
                    _filter_unvisited(candidates.frame, visited)
                )
                deduplicated = pending.groupBy("vertex_id", "hops").agg(
                    F.min("via").alias("via")
                )
                candidates = checkpoint(deduplicated, nearest="min(hops)")
                if not candidates.rows or (
                    iteration >= PASSES_PER_CHECKPOINT
                    and 2 * visited.rows > links.n_vertices
                ):
                    break
            path_dfs.append(visited.frame)
            if candidates.rows:
                remaining_edges = _prune_visited_links(links, visited)
    return graph_from_edges(edges).vertices.join(
        reduce(DataFrame.union, path_dfs), "vertex_id", "left"
    )


def next_frontier(links: Links, frontier: DataFrame, visited: Snapshot) -> DataFrame:
    """Extend the paths in `frontier` by one hop, keeping those that end at an unvisited vertex."""
    messages = links.send(frontier.selectExpr("vertex_id", "hops + 1 AS hops"))
    return _filter_unvisited(
        messages.groupBy(expr("dst AS vertex_id"), "hops").agg(
            F.min("src").alias("via")
        ),
        visited,
    )


def _find_chains(edges: DataFrame, start: int | None) -> DataFrame:
    """Return vertices with a single predecessor (`via`), with their chain's `head` and their `depth` from it.

    Each pointer jump doubles the distance covered. Once a jump resolves no new vertex to its head,
    the remaining active vertices are on or downstream of an unreachable cycle.
    """
    in_edges = edges.filter((col("src") != col("dst")) & ~col("dst").eqNullSafe(start))
    parents = in_edges.groupBy(expr("dst AS vertex_id")).agg(
        F.min("src").alias("via"), F.max("src").alias("head")
    )
    chains = checkpoint(parents.filter("via = head").selectExpr("*", "1L AS depth"))
    n_active, prev_n_active = chains.rows, None
    while n_active and n_active != prev_n_active:
        head_lookup = chains.frame.selectExpr(
            "vertex_id AS head", "head AS next_head", "depth AS further"
        )
        updated_chains = lookup_join(
            chains.frame, head_lookup, "head", "left", rows=chains.rows
        ).selectExpr(
            "vertex_id",
            "via",
            "coalesce(next_head, head) AS head",
            "depth + coalesce(further, 0) AS depth",
            "further IS NOT NULL AS has_moved",
        )
        chains = checkpoint(updated_chains, n_moving="count_if(has_moved)")
        n_active, prev_n_active = chains.totals["n_moving"], n_active
    return chains.frame


def _finalize_nearest_paths(candidates: Snapshot, chains: DataFrame) -> DataFrame:
    """Return the minimum-hop candidates, which no later path can improve on, and the chains they head."""
    nearest = candidates.frame.filter(col("hops") == candidates.totals["nearest"])
    descendants = lookup_join(
        chains,
        nearest.selectExpr("vertex_id AS head", "hops"),
        "head",
        rows=candidates.rows,
    )
    return nearest.union(
        descendants.selectExpr("vertex_id", "hops + depth AS hops", "via")
    )


def _filter_unvisited(paths: DataFrame, visited: Snapshot) -> DataFrame:
    return paths.join(
        broadcast_if_small(visited.frame.select("vertex_id"), visited.rows),
        "vertex_id",
        "anti",
    )


def _append_frontier(visited: Snapshot, frontier: Snapshot, save: bool) -> Snapshot:
    paths = visited.frame.union(frontier.frame)
    n_rows = visited.rows + frontier.rows
    if not save:
        return Snapshot(paths, n_rows)
    return checkpoint(
        paths.coalesce(partitions_for(paths.sparkSession, n_rows, MIN_PATHS_PER_TASK))
    )


def _prune_visited_links(links: Links, visited: Snapshot) -> DataFrame:
    visited_targets = visited.frame.selectExpr("vertex_id AS dst", "hops")
    joined = lookup_join(
        links.rows.select("src", "dst"),
        visited_targets,
        "dst",
        "left",
        rows=visited.rows,
    )
    return checkpoint(joined.filter("hops IS NULL").drop("hops")).frame


def label_communities(edges: DataFrame, passes: int) -> DataFrame:
    """Return (vertex_id, community, community_size) using synchronous label propagation.

    In each iteration every vertex adopts its neighbors' most frequent label, ignoring edge direction, with ties
    going to the largest label. Its own label gets no vote and is the fallback only if it has no neighbors.
    """
    with laid_out(edges, state_width=1, both_ways=True) as links:
        labels = links.vertices().selectExpr("vertex_id", "vertex_id AS community")
        for iteration in range(passes):
            if iteration and iteration % PASSES_PER_CHECKPOINT == 0:
                labels = checkpoint(labels).frame
            labels = (
                links.send(labels)
                .groupBy("dst", "community")
                .agg(expr("count_if(src != dst) AS n_votes"))
                .groupBy(expr("dst AS vertex_id"))
                .agg(expr("max(struct(n_votes, community)).community AS community"))
            )
        labels = checkpoint(labels).frame
    community_sizes = labels.groupBy("community").agg(
        F.count("*").alias("community_size")
    )
    joined = lookup_join(labels, community_sizes, "community", rows=links.n_vertices)
    return joined.select("vertex_id", "community", "community_size")
