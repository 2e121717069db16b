"""Connected and strongly connected components by iterative graph contraction.

Each level merges vertices known to be in the same component and continues on the much smaller
contracted graph. Long chains and cycles therefore take a few levels instead of one iteration per link.

Vertices are relabeled with `xxhash64`, which maps 64-bit ids one to one. Increasing ids along a chain
would make the minimum label propagate slowly; hashing randomizes their order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from fourfold.operators.graph.core import Graph, with_endpoint_state
from fourfold.operators.graph.links import PASSES_PER_CHECKPOINT, Links, laid_out, own
from fourfold.operators.graph.structure import degrees
from fourfold.plans.joins import lookup_join, lookup_join_each
from fourfold.plans.lineage import Snapshot, checkpoint

# Broadcasting saves little when joining two vertex tables, and every pointer jump and
# contraction level would send another broadcast through the driver.
MAX_NAME_BROADCAST_BYTES = 1 << 20

# One contraction level: returns each vertex's `merged` label and the unresolved (src, dst) links, if any.
_Level = Callable[[Links, int], tuple[Snapshot, DataFrame | None]]


def connected_components(graph: Graph) -> DataFrame:
    """Return (vertex_id, component, component_size), ignoring direction. A component's id is its minimum vertex id."""
    endpoints = graph.edges.selectExpr("explode(array(src, dst)) AS vertex_id")
    ids = graph.vertices.select("vertex_id").union(endpoints).distinct()
    roots = _contract(ids, graph.edges, xxhash64, _merge_neighbors)
    return lookup_join(
        roots.frame, _summarize_components(roots), "root", rows=roots.rows
    ).drop("root")


def connected_roots(edges: DataFrame) -> Snapshot:
    """Return (vertex_id, root) for each edge endpoint, where `root` is the minimum id in its component.

    Ids are used directly as labels, so they should be randomly ordered, as hashes are.
    """
    return _find_roots(edges, _merge_neighbors)


def strong_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected components as (vertex_id, component, component_size).

    `is_trap` marks components that have an internal edge and no outgoing edges.
    """
    vertices = checkpoint(
        degrees(edges),
        hub="coalesce(max_by(xxhash64(vertex_id), least(in_degree, out_degree)), 0)",
    )

    def relabel(vertex_col: str) -> Column:
        # Give the best-connected vertex the minimum label so the largest component contracts first.
        return xxhash64(vertex_col).bitwiseXOR(vertices.totals["hub"] ^ -(2**63))

    roots = _contract(vertices.frame.select("vertex_id"), edges, relabel, _merge_cycles)
    trap_flags = (
        with_endpoint_state(edges, roots, "root")
        .groupBy(expr("src_root AS root"))
        .agg(expr("bool_and(src_root = dst_root) AS is_trap"))
    )
    components = (
        _summarize_components(roots)
        .join(trap_flags, "root", "left")
        .fillna(False, "is_trap")
    )
    return lookup_join(roots.frame, components, "root", rows=roots.rows).drop("root")


def _contract(
    ids: DataFrame, edges: DataFrame, relabel: Callable[[str], Column], merge_fn: _Level
) -> Snapshot:
    """Return (vertex_id, root) for `ids`, where vertices merged at any level share a root."""
    relabeled = edges.filter("src != dst").select(
        relabel("src").alias("src"), relabel("dst").alias("dst")
    )
    roots = _find_roots(relabeled, merge_fn)
    return checkpoint(
        _propagate_roots(ids.withColumn("merged", relabel("vertex_id")), roots)
    )


def _find_roots(edges: DataFrame, merge_fn: _Level) -> Snapshot:
    """Return (vertex_id, root) per endpoint: contract until no links remain, then propagate roots back by level."""
    levels = []
    while edges is not None:
        with laid_out(edges, state_width=3, both_ways=True) as links:
            merges, remaining = merge_fn(links, len(levels))
            contracted = None if remaining is None else checkpoint(remaining.distinct())
        levels.append(merges)
        edges = contracted.frame if contracted and contracted.rows else None
    last_level = levels.pop()
    roots = Snapshot(
        last_level.frame.selectExpr("vertex_id", "merged AS root"), last_level.rows
    )
    for merges in reversed(levels):
        roots = checkpoint(_propagate_roots(merges.frame, roots))
    return roots


def _propagate_roots(merges: DataFrame, roots: Snapshot) -> DataFrame:
    """Map each vertex to the root of its `merged` label. An unmatched label is its own root."""
    labels = merges.select("vertex_id", "merged")
    lookups = {"merged": roots.frame.toDF("merged", "root")}
    joined = lookup_join_each(
        labels, lookups, "left", rows=roots.rows, limit=MAX_NAME_BROADCAST_BYTES
    )
    return joined.selectExpr("vertex_id", "coalesce(root, merged) AS root")


def _merge_neighbors(links: Links, _depth: int) -> tuple[Snapshot, DataFrame | None]:
    """Merge vertices that share the same minimum label within a few hops."""
    labels = links.vertices().selectExpr("vertex_id", "vertex_id AS merged")
    for _ in range(PASSES_PER_CHECKPOINT):
        labels = links.gather(
            labels, merged="min(merged)", changed=f"min(merged) < {own('merged')}"
        )
    merges = checkpoint(labels, n_changed="count_if(changed)")
    if not merges.totals["n_changed"]:
        return merges, None
    return merges, _contract_edges(with_endpoint_state(links.rows, merges, "merged"))


def _merge_cycles(links: Links, depth: int) -> tuple[Snapshot, DataFrame]:
    """Merge each vertex into its minimum known `ancestor` if that is also its minimum `descendant`.

    Once both labels converge they are constant within a component, so they split the graph into
    independent subgraphs. A level that hits its iteration limit only merges, and the limit triples for the next.
    """
    min_ancestor = "min(if(forward > 0 OR src = dst, ancestor, NULL))"
    min_descendant = "min(if(backward > 0 OR src = dst, descendant, NULL))"
    changed = (
        f"{min_ancestor} < {own('ancestor')} OR {min_descendant} < {own('descendant')}"
    )
    labels = links.vertices().selectExpr(
        "*", "vertex_id AS ancestor", "vertex_id AS descendant"
    )
    edges = links.rows.filter("forward > 0")
    merges = None
    for _ in range(3**depth):
        if merges is not None:
            labels = _pointer_jump(merges)
        for _ in range(PASSES_PER_CHECKPOINT):
            labels = links.gather(
                labels,
                ancestor=min_ancestor,
                descendant=min_descendant,
                changed=changed,
            )
        merges = checkpoint(
            labels.selectExpr(
                "*", "if(ancestor = descendant, ancestor, vertex_id) AS merged"
            ),
            n_changed="count_if(changed)",
        )
        if not merges.totals["n_changed"]:
            labeled_edges = with_endpoint_state(
                edges, merges, "merged", "ancestor", "descendant"
            )
            internal_edges = labeled_edges.filter(
                "src_ancestor = dst_ancestor AND src_descendant = dst_descendant"
            )
            return merges, _contract_edges(internal_edges)
    return merges, _contract_edges(with_endpoint_state(edges, merges, "merged"))


def _pointer_jump(labels: Snapshot) -> DataFrame:
    """Replace each vertex's ancestor with that ancestor's ancestor, and likewise for descendants."""
    label_cols = "ancestor", "descendant"
    lookups = {
        name: labels.frame.selectExpr(f"vertex_id AS {name}", f"{name} AS next_{name}")
        for name in label_cols
    }
    current_labels = labels.frame.select("vertex_id", *label_cols)
    joined = lookup_join_each(
        current_labels, lookups, rows=labels.rows, limit=MAX_NAME_BROADCAST_BYTES
    )
    return joined.selectExpr(
        "vertex_id", "next_ancestor AS ancestor", "next_descendant AS descendant"
    )


def _contract_edges(labeled_edges: DataFrame) -> DataFrame:
    return labeled_edges.filter("src_merged != dst_merged").selectExpr(
        "src_merged AS src", "dst_merged AS dst"
    )


def _summarize_components(roots: Snapshot) -> DataFrame:
    return roots.frame.groupBy("root").agg(
        F.min("vertex_id").alias("component"), count("*").alias("component_size")
    )
