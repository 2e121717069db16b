"""Approximate neighborhood sizes using HyperLogLog sketches propagated along edges.

Even a hub's neighbor set is sketched in at most a few hundred bytes, so the cost scales with the number
of edges rather than the much larger number of paths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from fourfold.operators.graph.core import Graph, aggregate_messages
from fourfold.operators.graph.words import explode_words
from fourfold.plans.lineage import materialize

# 2**10 registers give a standard error near 3%; small sets are counted almost exactly.
SKETCH_BITS = 10


def two_hop_reach(edges: DataFrame) -> DataFrame:
    """Estimate how many vertices can reach each vertex within two hops, including the vertex itself."""
    with_self_loops = edges.selectExpr(
        "stack(3, src, dst, src, src, dst, dst) AS (src, dst)"
    )
    links = materialize(with_self_loops.distinct())
    one_hop_sketches = links.groupBy(col("dst").alias("vertex_id")).agg(_sketch("src"))
    return aggregate_messages(
        Graph(one_hop_sketches, links), _estimate_union_size().alias("approx_reach")
    )


def neighborhood_vocabulary(graph: Graph) -> DataFrame:
    """Return each destination's in-degree (`n_in`) and the approximate distinct word count of its sources."""
    word_sketches = (
        explode_words(graph.vertices).groupBy("vertex_id").agg(_sketch("word"))
    )
    return aggregate_messages(
        Graph(word_sketches, graph.edges).collapsed(),
        F.sum("n_edges").alias("n_in"),
        _estimate_union_size().alias("approx_words"),
    )


def _sketch(column: str) -> Column:
    return hll_sketch_agg(column, SKETCH_BITS).alias("sketch")


def _estimate_union_size() -> Column:
    return hll_sketch_estimate(hll_union_agg("src_sketch", True))
