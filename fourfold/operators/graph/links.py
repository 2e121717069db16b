"""Deduplicated edges (links), partitioned and cached once for iterative message-passing algorithms."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from fourfold.operators.graph.blocks import LinkBlocks, in_blocks
from fourfold.plans.joins import HotKeys, find_hot_keys
from fourfold.plans.lineage import Snapshot, checkpoint, pinned
from fourfold.plans.sizing import fits_broadcast, partitions_for, shuffle_partitions

# Iterations are chained into one query plan; this interval keeps planning cheap and checkpoints infrequent.
PASSES_PER_CHECKPOINT = 5
MIN_LINKS_PER_TASK = 40_000
# Vertex state is rebroadcast every iteration, which is cheaper than a shuffle only up to this size.
MAX_STATE_BROADCAST_BYTES = 16 << 20


def own(column: str) -> str:
    """Return a SQL aggregate for `Links.gather` that selects the vertex's own value of a state column."""
    return f"max(if(src = dst, {column}, NULL))"


@dataclass(frozen=True)
class Links:
    """Distinct (src, dst) pairs with their `forward` and `backward` edge counts.

    Every vertex also has a self-link, whose counts are zero unless it has real self-loops. The self-link
    keeps vertices without incoming edges in the result and lets an iteration read their previous state
    without a second join, so chained iterations reference each state only once.

    The links are cached as `rows` or as `blocks` on first use and are never shuffled again.
    """

    distinct: Snapshot
    state_width: int
    caches: ExitStack

    @property
    def n_vertices(self) -> int:
        return self.distinct.totals["n_vertices"]

    @cached_property
    def hot_sources(self) -> HotKeys | None:
        """The skewed source keys that are salted in `rows`, or None when the state is broadcast."""
        links = self.distinct.frame
        if fits_broadcast(
            links.sparkSession,
            self.n_vertices * (1 + self.state_width),
            MAX_STATE_BROADCAST_BYTES,
        ):
            return None
        return find_hot_keys(links, "src")["src"]

    @cached_property
    def rows(self) -> DataFrame:
        """One cached row per link, for iterations with arbitrary aggregates.

        If the vertex count is low enough to broadcast the state, links are partitioned by destination and
        an iteration needs no shuffle. A destination has at most one link per vertex, which bounds skew.
        Otherwise links are partitioned and sorted by source, with hot keys salted, and an iteration
        shuffles only partial aggregates.
        """
        links = self.distinct.frame
        hot_keys = self.hot_sources
        spark = links.sparkSession
        if hot_keys is None:
            partitioned = links.repartition(
                partitions_for(spark, self.distinct.rows, MIN_LINKS_PER_TASK), "dst"
            )
        else:
            join_keys = ["src", hot_keys.salt] if hot_keys.slices else ["src"]
            salted = hot_keys.split(links) if hot_keys.slices else links
            partitioned = salted.repartition(
                shuffle_partitions(spark), *join_keys
            ).sortWithinPartitions(*join_keys)
        return self.caches.enter_context(pinned(partitioned))

    @cached_property
    def blocks(self) -> LinkBlocks:
        """The links packed into blocks, for iterations that only sum ranks."""
        return self.caches.enter_context(in_blocks(self.distinct))

    def vertices(self) -> DataFrame:
        return self.rows.filter("src = dst").selectExpr("dst AS vertex_id")

    def out_degrees(self, from_rows: bool = True) -> DataFrame:
        """Return (vertex_id, out_degree) for every vertex, including those with out-degree zero.

        Callers that use `blocks` can pass `from_rows=False` to avoid materializing `rows`.
        """
        if not from_rows:
            id_type = self.distinct.frame.schema["src"].dataType
            return self.blocks.out_degrees().withColumn(
                "vertex_id", col("vertex_id").cast(id_type)
            )
        return self.rows.groupBy(expr("src AS vertex_id")).agg(
            expr("sum(forward) AS out_degree")
        )

    def send(self, state: DataFrame) -> DataFrame:
        """Join each link to its source's row in `state`, which has one row per `vertex_id`."""
        src_state = state.withColumnRenamed("vertex_id", "src")
        if self.hot_sources is None:
            return self.rows.join(broadcast(src_state), "src")
        if not self.hot_sources.slices:
            return self.rows.join(src_state.hint("merge"), "src")
        replicated_state = self.hot_sources.copy(src_state)
        return self.rows.join(
            replicated_state.hint("merge"), ["src", self.hot_sources.salt]
        )

    def gather(self, state: DataFrame, **aggregates: str) -> DataFrame:
        """Compute the next state by applying SQL aggregates to each vertex's incoming messages."""
        agg_exprs = [
            expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
        ]
        return self.send(state).groupBy(expr("dst AS vertex_id")).agg(*agg_exprs)


@contextmanager
def laid_out(
    edges: DataFrame, state_width: int, both_ways: bool = False
) -> Iterator[Links]:
    """Yield `Links` for a state of `state_width` numeric values per vertex, and release their caches on exit."""
    with ExitStack() as caches:
        yield Links(_distinct_links(edges, both_ways), state_width, caches)


def _distinct_links(edges: DataFrame, both_ways: bool) -> Snapshot:
    row_exprs = ["src, dst, 1L, 0L", "src, src, 0L, 0L", "dst, dst, 0L, 0L"]
    if both_ways:
        row_exprs.append("dst, src, 0L, 1L")
    return checkpoint(
        edges.selectExpr(
            f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (src, dst, forward, backward)"
        )
        .groupBy("src", "dst")
        .agg(expr("sum(forward) AS forward"), expr("sum(backward) AS backward")),
        n_vertices="count_if(src = dst)",
    )
