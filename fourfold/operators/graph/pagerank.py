"""PageRank: rank(v) = reset + (1 - reset) * sum of rank(u) / out_degree(u) over edges u -> v.

Ranks start at 1 and are never normalized. The rank of dangling vertices (no outgoing edges) is not redistributed.
"""

import math
from itertools import batched, repeat

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from fourfold.kernels.ranks import N_METRICS, Step
from fourfold.operators.graph.core import Graph
from fourfold.operators.graph.links import PASSES_PER_CHECKPOINT, Links, laid_out
from fourfold.operators.graph.words import explode_words
from fourfold.plans.actions import summary_frame
from fourfold.plans.lineage import checkpoint

RESET = 0.15

_PLAIN_STEP = {"pagerank": ("pagerank", 1.0)}
_PROGRESS_SCHEMA = (
    "iteration bigint, total_rank double, max_rank double, dead_end_rank double, "
    "total_change double"
)


def initial_ranks(links: Links, previous_ranks: DataFrame | None = None) -> DataFrame:
    """Return (vertex_id, pagerank, out_degree), using `previous_ranks` where available and 1 otherwise."""
    vertices = links.out_degrees(from_rows=False)
    if previous_ranks is None:
        return vertices.selectExpr("vertex_id", "1D AS pagerank", "out_degree")
    joined = vertices.join(
        previous_ranks.select("vertex_id", "pagerank"), "vertex_id", "left"
    )
    return joined.selectExpr(
        "vertex_id", "coalesce(pagerank, 1D) AS pagerank", "out_degree"
    )


def advance(
    links: Links, ranks: DataFrame, iterations: int, reset: float = RESET
) -> DataFrame:
    """Run additional iterations from `ranks`. Materialize the result before `links` is released."""
    return _iterate(links, ranks, iterations, _PLAIN_STEP, reset)


def pagerank(
    edges: DataFrame,
    iterations: int,
    reset: float = RESET,
    start: DataFrame | None = None,
) -> DataFrame:
    """Return (vertex_id, pagerank, out_degree) after exactly `iterations`, warm-starting from `start` if given."""
    with laid_out(edges, state_width=2) as links:
        return checkpoint(
            advance(links, initial_ranks(links, start), iterations, reset)
        ).frame


def converged_pagerank(
    edges: DataFrame, tolerance: float = 1e-3, reset: float = RESET
) -> DataFrame:
    """Return (vertex_id, pagerank, rank_share) with relative error provably within `tolerance`.

    A vertex's `base` is its rank after one batch of iterations starting from all zeros. The exact ranks
    are the sum of the bases propagated indefinitely, and the error is the last batch's delta propagated
    the same way. So if no rank changed by more than e times its base, each rank has relative error at
    most e, and each share at most 2e / (1 - e). Unlike an absolute threshold, this convergence
    criterion does not get stricter as hubs grow.

    After the first batch only the delta is propagated, quantized to about 1e-10 times the
    tolerance, so messages shrink as the ranks converge.
    """
    threshold = tolerance / (2 + tolerance)
    resolution = 2.0 ** math.floor(math.log2(tolerance * 1e-10))
    delta_steps = [{"change": ("change", 0.0)}] * PASSES_PER_CHECKPOINT
    metrics = {
        "change": "coalesce(max(abs(change) / base), 0D)",
        "total": "coalesce(sum(pagerank), 1D)",
    }
    with laid_out(edges, state_width=4) as links:
        start = initial_ranks(links).withColumn("base", lit(0.0))
        first_batch = _iterate(
            links,
            start,
            PASSES_PER_CHECKPOINT,
            _PLAIN_STEP | {"base": ("base", 1.0)},
            reset,
        )
        ranks = checkpoint(
            first_batch.withColumn("change", col("pagerank") - 1), **metrics
        )
        while ranks.totals["change"] > threshold:
            deltas = links.blocks.iterate(
                ranks.frame.drop("pagerank", "base"), delta_steps, reset, resolution
            )
            joined = deltas.join(
                ranks.frame.select("vertex_id", "pagerank", "base").hint("merge"),
                "vertex_id",
            )
            ranks = checkpoint(
                joined.withColumn("pagerank", expr("pagerank + change")), **metrics
            )
    share = col("pagerank") / ranks.totals["total"]
    return ranks.frame.select("vertex_id", "pagerank", share.alias("rank_share"))


def pagerank_progress(
    edges: DataFrame, iterations: int, reset: float = RESET
) -> DataFrame:
    """Return one row per iteration with the total rank, maximum rank, dangling-vertex rank and total change.

    Per-block metrics since the last checkpoint are carried in the state and aggregated as the next is written.
    """
    report = []
    with laid_out(edges, state_width=2) as links:
        ranks = initial_ranks(links)
        while links.n_vertices and len(report) < iterations:
            batch = range(min(PASSES_PER_CHECKPOINT, iterations - len(report)))
            ranks = links.blocks.iterate(
                ranks, [_PLAIN_STEP] * len(batch), reset, traced=True
            )
            snapshot = checkpoint(
                ranks, **{f"after_{k}": _progress_summary_sql(k) for k in batch}
            )
            for k in batch:
                report.append((len(report) + 1, *snapshot.totals[f"after_{k}"]))
            ranks = snapshot.frame.drop("figures")
    return summary_frame(edges.sparkSession, report, _PROGRESS_SCHEMA)


def topic_pagerank(
    graph: Graph, n_topics: int, iterations: int, reset: float = RESET
) -> DataFrame:
    """Return (word, vertex_id, pagerank) for personalized PageRank seeded by the vertices containing each word.

    Ranks start and reset only at those vertices. The topics are the `n_topics` most frequent words
    among vertices that have an edge. All topics are computed together in each iteration.
    """
    with laid_out(graph.edges, state_width=2 * n_topics + 1) as links:
        vertices = checkpoint(
            links.out_degrees(from_rows=False).join(graph.vertices, "vertex_id", "left")
        ).frame
        word_counts = (
            explode_words(vertices)
            .groupBy("word")
            .count()
            .orderBy(desc("count"), "word")
        )
        topics = [row.word for row in word_counts.take(n_topics)]
        if not topics:
            schema = "word string, vertex_id bigint, pagerank double"
            return summary_frame(vertices.sparkSession, [], schema)
        initial_cols, step = {}, {}
        for k, word in enumerate(topics):
            seed_weight = when(array_contains("words", word), 1.0).otherwise(0.0)
            initial_cols[f"holds_{k}"] = initial_cols[f"rank_{k}"] = seed_weight
            step[f"rank_{k}"] = f"rank_{k}", f"holds_{k}"
        ranks = vertices.withColumns(initial_cols).select(
            "vertex_id", "out_degree", *initial_cols
        )
        ranks = _iterate(links, ranks, iterations, step, reset)
        ranks = checkpoint(ranks).frame
    topic_structs = [
        struct(lit(word).alias("word"), "vertex_id", col(f"rank_{k}").alias("pagerank"))
        for k, word in enumerate(topics)
    ]
    return ranks.select(inline(array(*topic_structs)))


def _progress_summary_sql(step_index: int) -> str:
    metric_exprs = (
        f"get(figures, {N_METRICS * step_index + offset})"
        for offset in range(N_METRICS)
    )
    return "struct(sum({}), max({}), sum({}), sum({}))".format(*metric_exprs)


def _iterate(
    links: Links, state: DataFrame, iterations: int, step: Step, reset: float
) -> DataFrame:
    if iterations < 0:
        raise ValueError(f"iterations must not be negative: {iterations}")
    for batch_index, steps in enumerate(
        batched(repeat(step, iterations), PASSES_PER_CHECKPOINT)
    ):
        state = links.blocks.iterate(
            checkpoint(state).frame if batch_index else state, steps, reset
        )
    return state
