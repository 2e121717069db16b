"""Near-duplicate detection using MinHash LSH with tensored banding and exact Jaccard verification.

Standard banding computes separate minhashes for every hash table. Here each document gets m
half-bands (*halves*) of a few minhashes each, and every pair of half-bands is the key of one table
(Andoni and Indyk, 2006). This yields m(m-1)/2 tables, so the number of minhashes grows only with the
square root of the table count.

Documents with identical shingle sets are first deduplicated into one *node*. Each node is then
compared with every node that is the minimum of two of its half-bands, and hence of their bucket. This
resolves a large near-duplicate cluster with a few comparisons per member. In buckets that still span
multiple connected components, nodes outside the largest component are sampled as *pivots* in rounds
of increasing size and compared with the nodes of other components. Any two nodes that share a bucket
are therefore either compared or already connected, and no bucket is truncated or collected into a
single task.
"""

import math
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fourfold.llm.frames import document_key, select_id_and_text, other_columns
from fourfold.llm.kernels.sketches import (
    PARITY_WORDS,
    count_common_shingles,
    sign_batches,
)
from fourfold.operators.graph.components import connected_roots
from fourfold.plans.joins import lookup_join, lookup_join_each, prefilter_by_keys
from fourfold.plans.lineage import Snapshot, checkpoint, materialize
from fourfold.plans.sizing import broadcast_if_small, partitions_for

TURN_GROWTH = 32
MIN_ROWS_PER_TASK = 1000

_KEY = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"
_SIGNATURES = f"key {_KEY}, n_shingles bigint, digest array<bigint>, halves array<bigint>, parity array<bigint>"
_VALUES_PER_KEYED_NODE = 6
_PARITY = [f"parity{k}" for k in range(PARITY_WORDS)]
_SUMMARY = ["n_shingles", "halves", *_PARITY]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles, after ASCII lowercasing, have
    a Jaccard similarity of at least `min_percent` percent.

    `max_miss` bounds the probability that a pair exactly at the threshold shares no bucket; the false
    negative rate is far lower for more similar pairs. It determines the number of half-bands.
    """

    shingle_words: int = 5
    min_percent: int = 80
    max_miss: float = 1e-5
    hashes_per_half: int = 4

    def __post_init__(self):
        if not (
            0 < self.min_percent <= 100 and self.max_miss > 0 and self.shingle_words > 0
        ):
            raise ValueError(
                "min_percent must be from 1 to 100, and max_miss and shingle_words above 0"
            )

    @property
    def n_halves(self) -> int:
        p_match = (self.min_percent / 100) ** self.hashes_per_half
        return next(
            m
            for m in count(2)
            if (1 - p_match) ** (m - 1) * (1 + (m - 1) * p_match) <= self.max_miss
        )


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the component) and `kept`, which
    flags rows with that id. A text with fewer words than a shingle is treated as one shingle; a text
    with no words matches nothing. Null ids sort last, and duplicate rows get identical results.
    """
    components = _assign_components(docs, config)
    doc_id = col("key.doc_id")
    component_id = col("leader.doc_id")
    return components.select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_classes` component: the one with the minimum id.

    Ties are broken by a hash of the text. The output has the same columns as `docs`.
    """
    canonical_keys = (
        _assign_components(docs, config).filter("key = leader").select("key").distinct()
    )
    keyed_docs = docs.select(
        document_key().alias("key"), struct(*other_columns(docs, ())).alias("row")
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys, "key", "semi")
        .select("row.*")
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (key, n_shingles, leader) for each row, where `leader` is the minimum key in its component."""
    texts = select_id_and_text(docs).select(document_key().alias("key"), "text")
    compute_signatures = partial(
        sign_batches,
        width=config.shingle_words,
        n_halves=config.n_halves,
        hashes_per_half=config.hashes_per_half,
    )
    signatures = materialize(texts.mapInArrow(compute_signatures, _SIGNATURES))
    sketch_aggs = (
        any_value(name).alias(name) for name in ("n_shingles", "halves", "parity")
    )
    distinct_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("key"), *sketch_aggs)
    )
    # The hash is a bijection on 64-bit integers, so node ids stay unique while their order is randomized.
    nodes = materialize(
        distinct_sets.withColumn("node", xxhash64(monotonically_increasing_id()))
    )

    roots = _find_components(_Suspects.among(nodes, texts, config))
    linked = _checkpoint_and_coalesce(
        lookup_join(
            nodes.select("node", "digest", "key"), roots.frame, "node", rows=roots.rows
        )
    ).frame
    canonical_keys = lookup_join(
        linked, linked.groupBy("root").agg(F.min("key").alias("leader")), "root"
    )
    by_digest = nodes.select("digest", col("key").alias("first_copy")).join(
        canonical_keys.select("digest", "leader"), "digest", "left"
    )
    assigned = lookup_join(
        signatures.select("key", "n_shingles", "digest"), by_digest, "digest", "left"
    )
    return assigned.select(
        "key", "n_shingles", coalesce("leader", "first_copy", "key").alias("leader")
    )


@dataclass(frozen=True)
class _Suspects:
    """Candidate nodes that share at least two half-bands with others; only these can share a bucket.

    `shared` has one row per `node` and colliding `half`, with that half-band's minimum node as `pivot`.
    """

    shared: DataFrame
    summaries: Snapshot
    texts: DataFrame
    likeness: SimilarityConfig

    @classmethod
    def among(
        cls, nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
    ) -> "_Suspects":
        half_bands = nodes.select("node", explode("halves").alias("half"))
        half_band_stats = half_bands.groupBy("half").agg(
            F.min("node").alias("pivot"), F.count("*").alias("size")
        )
        collisions = materialize(
            lookup_join(
                half_bands, half_band_stats.filter("size > 1").drop("size"), "half"
            )
        )
        candidate_nodes = nodes.drop("halves").join(
            _collect_half_bands(collisions), "node"
        )
        # As non-nullable scalar columns, the parity words compile to a tight loop in joins.
        parity = (
            coalesce(get("parity", k), lit(0)).alias(name)
            for k, name in enumerate(_PARITY)
        )
        summaries = _checkpoint_and_coalesce(
            candidate_nodes.select("node", "key", "n_shingles", "halves", *parity)
        )
        node_keys = broadcast_if_small(
            summaries.frame.select("key", "node"),
            summaries.rows * _VALUES_PER_KEYED_NODE,
        )
        node_texts = (
            texts.join(node_keys, "key").select("node", "text").dropDuplicates(["node"])
        )
        return cls(collisions, summaries, materialize(node_texts), config)

    def weigh(self, n_rows: int) -> int:
        """Convert `n_rows` summary rows to an equivalent count of scalar-only rows for broadcast sizing."""
        return n_rows * (1 + math.ceil(self.likeness.n_halves / len(_SUMMARY)))

    def described(self, rows: DataFrame, *ends: str) -> DataFrame:
        """Join node summaries on each column in `ends`, adding prefixed columns such as `<end>_n_shingles`."""
        summaries = self.summaries.frame.select("node", *_SUMMARY)
        lookups = {
            end: summaries.toDF(end, *(f"{end}_{name}" for name in _SUMMARY))
            for end in ends
        }
        return lookup_join_each(rows, lookups, rows=self.weigh(self.summaries.rows))

    def candidates(self, pairs: DataFrame, condition: Column) -> DataFrame:
        """Return (pivot, node, n_both, slack) for pairs that could match and satisfy `condition`.

        `pairs` must have the summary columns added by `described`. Each differing parity bit implies a
        shingle in the symmetric difference, which gives a lower bound on its size. `slack` is the margin
        between that bound and the most the threshold allows, so it is never negative for a true match.
        """
        hamming_sql = " + ".join(
            f"bit_count(pivot_{name} ^ node_{name})" for name in _PARITY
        )
        a = col("pivot_n_shingles")
        b = col("node_n_shingles")
        percent = self.likeness.min_percent
        slack = (100 - percent) * (a + b) - (100 + percent) * greatest(
            F.abs(a - b), expr(hamming_sql)
        )
        filtered_pairs = pairs.filter(when(slack >= 0, condition))
        return filtered_pairs.select(
            "pivot", "node", (a + b).alias("n_both"), slack.alias("slack")
        )

    def first_candidates(self) -> DataFrame:
        """Return the `candidates` whose pivot is the minimum node in at least two of the node's half-bands."""
        counts = self.shared.filter("node != pivot").groupBy("pivot", "node").count()
        return self.candidates(
            self.described(counts.filter("count > 1"), "pivot", "node"), lit(True)
        )

    def verified(self, candidates: Snapshot) -> DataFrame:
        """Return (pivot, node) for candidates whose exact Jaccard similarity meets the threshold."""
        width = self.likeness.shingle_words
        percent = self.likeness.min_percent

        @arrow_udf("bigint")
        def count_common_udf(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
            return count_common_shingles(texts, other_texts, width)

        texts = {
            end: prefilter_by_keys(
                self.texts.toDF(end, f"{end}_text"),
                candidates.frame,
                [end],
                candidates.rows,
            )
            for end in ("node", "pivot")
        }
        is_match = (100 + percent) * count_common_udf(
            "pivot_text", "node_text"
        ) >= percent * col("n_both")
        return (
            lookup_join_each(candidates.frame, texts)
            .filter(is_match)
            .select("pivot", "node")
        )


class _PivotCandidateGenerator:
    """Generates candidates in rounds from buckets that span multiple components, until all pairs are covered."""

    def __init__(self, candidate_nodes: _Suspects, roots: Snapshot):
        half_band_status = (
            _with_root(candidate_nodes.shared, roots)
            .groupBy("half")
            .agg(expr("min(root) < max(root) AS is_open"))
        )
        unresolved = lookup_join(
            candidate_nodes.shared, half_band_status.filter("is_open"), "half"
        )
        self.suspects = candidate_nodes
        self.nodes = _checkpoint_and_coalesce(
            candidate_nodes.described(_collect_half_bands(unresolved), "node")
        )
        self.is_done = not self.nodes.rows
        self.unfinished: DataFrame | None = None
        self.earlier_pivots: list[DataFrame] = []

    def next_candidates(self, roots: Snapshot, n_pivots: int) -> DataFrame:
        """Pair new pivots with nodes in other components, emitting each pair only in its first shared bucket."""
        members = _assign_lsh_buckets(_with_root(self.nodes.frame, roots))
        buckets = _find_unresolved_buckets(members, self.unfinished, n_pivots)
        pivots = _choose_pivots(members, buckets, self.earlier_pivots)
        self.is_done = not buckets.totals["n_unfinished"]
        self.unfinished = buckets.frame.filter("chance < 1").select("bucket")
        self.earlier_pivots.append(pivots.frame.select("bucket", "pivot"))

        pivot_summaries = self.suspects.described(pivots.frame, "pivot")
        pairs = lookup_join(
            members, pivot_summaries, "bucket", rows=self.suspects.weigh(pivots.rows)
        )
        is_first_bucket = ~arrays_overlap("earlier_halves", "pivot_halves")
        return self.suspects.candidates(
            pairs.filter("root != pivot_root"), is_first_bucket
        )


def _find_components(candidate_nodes: _Suspects) -> Snapshot:
    """Compute connected components, returning (node, root) for every node with a verified match.

    Each round verifies only the top-ranked candidates per node and defers the rest to the next round,
    which has a larger budget. By then most deferred pairs are in the same component and can be skipped.
    """
    initial_roots = connected_roots(
        candidate_nodes.verified(
            _checkpoint_and_coalesce(candidate_nodes.first_candidates())
        ).toDF("src", "dst")
    )
    roots = _coalesce_snapshot(
        Snapshot(initial_roots.frame.toDF("node", "root"), initial_roots.rows)
    )
    generator = _PivotCandidateGenerator(candidate_nodes, roots)
    deferred = []
    budget = 1
    while deferred or not generator.is_done:
        new_pairs = (
            []
            if generator.is_done
            else [generator.next_candidates(roots, n_pivots=TURN_GROWTH * budget)]
        )
        rank = row_number().over(
            Window.partitionBy("node").orderBy(desc("slack"), "pivot")
        )
        ranked = reduce(DataFrame.unionByName, deferred + new_pairs).withColumn(
            "is_due", rank <= 2 * budget
        )
        candidates = _checkpoint_and_coalesce(ranked, n_due="count_if(is_due)")
        to_verify = Snapshot(
            candidates.frame.filter("is_due"), candidates.totals["n_due"]
        )
        if to_verify.rows:
            roots = _merge_components(
                roots, _checkpoint_and_coalesce(candidate_nodes.verified(to_verify))
            )
        deferred, budget = [], budget * TURN_GROWTH
        if to_verify.rows < candidates.rows:
            deferred.append(
                _filter_cross_component_pairs(
                    candidates.frame.filter("NOT is_due"), roots
                ).drop("is_due", "src", "dst")
            )
    return roots


def _merge_components(roots: Snapshot, edges: Snapshot) -> Snapshot:
    """Update the roots with new edges, searching only the components those edges connect."""
    if not edges.rows:
        return roots
    merged = _coalesce_snapshot(
        connected_roots(_filter_cross_component_pairs(edges.frame, roots))
    )
    remapped = lookup_join(
        roots.frame,
        merged.frame.toDF("root", "new_root"),
        "root",
        "left",
        rows=merged.rows,
    )
    return _checkpoint_and_coalesce(
        remapped.selectExpr("node", "coalesce(new_root, root) AS root")
        .union(merged.frame)
        .distinct()
    )


def _filter_cross_component_pairs(pairs: DataFrame, roots: Snapshot) -> DataFrame:
    """Keep pairs whose endpoints are in different components, adding their roots as `src` and `dst`."""
    return _with_root(
        _with_root(pairs, roots, "pivot", "src"), roots, "node", "dst"
    ).filter("src != dst")


def _with_root(
    rows: DataFrame, roots: Snapshot, node_col: str = "node", name: str = "root"
) -> DataFrame:
    joined = lookup_join(
        rows, roots.frame.toDF(node_col, name), node_col, "left", rows=roots.rows
    )
    return joined.withColumn(name, coalesce(name, node_col))


def _collect_half_bands(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("node")
        .agg(sort_array(collect_list("half")).alias("halves"))
        .filter("size(halves) > 1")
    )


def _assign_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Emit one row per pair of a node's sorted `halves`, with its `bucket` and the other `earlier_halves`."""
    exploded = nodes.selectExpr("*", "posexplode(halves) AS (n_before, second)")
    return exploded.selectExpr(
        "*", "explode(slice(halves, 1, n_before)) AS first"
    ).selectExpr(
        "xxhash64(first, second) AS bucket",
        "array_remove(slice(halves, 1, n_before), first) AS earlier_halves",
        "* EXCEPT (halves, n_before, first, second)",
    )


def _find_unresolved_buckets(
    members: DataFrame, pending_buckets: DataFrame | None, n_pivots: int
) -> Snapshot:
    """Return buckets that span multiple components, with their `largest` component and pivot sampling rate.

    The rate, `chance`, selects about `n_pivots` nodes outside the largest component. Every unresolved
    pair has an endpoint outside that component, so only those nodes need to be pivots.
    """
    buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "root")).root.alias("largest"),
            try_divide(lit(float(n_pivots)), F.sum("count") - F.max("count")).alias(
                "chance"
            ),
        )
    )
    unresolved = buckets.filter("chance IS NOT NULL")
    return _checkpoint_and_coalesce(
        (
            unresolved
            if pending_buckets is None
            else unresolved.join(pending_buckets, "bucket")
        ),
        n_unfinished="count_if(chance < 1)",
    )


def _choose_pivots(
    members: DataFrame, buckets: Snapshot, previous_pivots: list[DataFrame]
) -> Snapshot:
    uniform_hash = shiftrightunsigned(xxhash64("node"), 11) / 2**53
    with_stats = lookup_join(members, buckets.frame, "bucket", rows=buckets.rows)
    sampled = with_stats.filter(
        (col("root") != col("largest")) & (uniform_hash < col("chance"))
    )
    pivots = sampled.selectExpr("bucket", "node AS pivot", "root AS pivot_root")
    for previous in previous_pivots:
        pivots = pivots.join(previous, ["bucket", "pivot"], "anti")
    return _checkpoint_and_coalesce(pivots)


def _checkpoint_and_coalesce(frame: DataFrame, **totals: str) -> Snapshot:
    return _coalesce_snapshot(checkpoint(frame, **totals))


def _coalesce_snapshot(snapshot: Snapshot) -> Snapshot:
    """Coalesce to a partition count that suits the row count, since the tables shrink with each round."""
    n_partitions = partitions_for(
        snapshot.frame.sparkSession, snapshot.rows, MIN_ROWS_PER_TASK
    )
    return replace(snapshot, frame=snapshot.frame.coalesce(n_partitions))
