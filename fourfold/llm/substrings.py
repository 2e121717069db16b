"""Exact substring deduplication using suffix automata built over reference shards.

The corpus is matched against itself, so streaming every document through every shard would be
quadratic. A first pass over window hashes therefore finds the document sections that could match:

1. A *route* is a candidate pair: a section and an earlier section that share a window hash.
2. The earlier sections form the reference set. They are hash-partitioned into small shards, and a
   task builds the suffix automaton for each shard.
3. The automata are broadcast if their measured size allows. Otherwise each is replicated only to
   the tasks that need it.
4. Each section probes the automata of the shards it is routed to. Matching statistics, computed on
   the actual words, give the maximal spans to remove.

Routes carry no match positions, and a false positive only costs an extra probe.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fourfold.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    array_sum,
    text_or_empty,
)
from fourfold.llm.frames import (
    select_id_and_text,
    other_columns,
    estimate_partition_count,
    limit_arrow_batch_bytes,
)
from fourfold.llm.kernels.automaton import build_automaton, match_passage_batches
from fourfold.llm.kernels.sections import (
    INDEX_CHUNK_BYTES,
    extract_passages,
    distinct_routes,
    partition_routes,
    partition_window_hashes,
    remove_spans,
)
from fourfold.plans.joins import lookup_join
from fourfold.plans.lineage import checkpoint, materialize, eager_shuffle_cleanup
from fourfold.plans.sizing import (
    BYTES_PER_VALUE,
    broadcast_if_small,
    shuffle_partitions,
)

RESULT_COLUMNS = ("n_words", "n_removed", "spans", "clean_text")

INPUT_BYTES_PER_BUCKET = 8 << 20
# Number of consecutive sections colocated in one shard, so that a duplicate document probes few shards.
NEIGHBORING_SECTIONS = 16

_BUCKET_PAYLOAD_SCHEMA = "bucket bigint, hashes binary, runs binary, routes binary"
_ROUTES_SCHEMA = "doc_id bigint, section int, earlier_id bigint, earlier_section int"
_PASSAGES_SCHEMA = "shard bigint, is_reference boolean, doc_id bigint, text_hash bigint, start bigint, words binary"
_SPAN_SCHEMA = "start bigint, end bigint"


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    sections_per_shard: int = 256,
    visits_per_task: int = 2048,
) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Windows are compared on the original input. Adds `n_words`, `n_removed`, the removed `spans`
    (`start` and exclusive `end`, as 0-based word offsets) and `clean_text`, which preserves the
    spacing of the remaining words. `sections_per_shard` and `visits_per_task` only affect partitioning.

    Rows that share an id are treated as versions of one document: only a smaller offset counts as
    earlier, so duplicate rows get identical results and do not remove each other. Rows with a null
    id are excluded from matching, so they keep their text and do not affect other rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be 1 or more")
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    passages = _build_passages(
        texts, _build_routes(texts, min_words), min_words, sections_per_shard
    )
    matches = _find_matching_spans(passages, min_words, visits_per_task)
    spans = checkpoint(
        matches.groupBy("doc_id", "text_hash").agg(
            sort_array(collect_set(struct("start", "end"))).alias("spans")
        ),
        n_values="coalesce(sum(4 + 4 * size(spans)), 0)",
    )
    return _remove_spans(
        docs, broadcast_if_small(spans.frame, spans.totals["n_values"])
    )


def _build_routes(texts: DataFrame, width: int) -> DataFrame:
    n_buckets = max(
        estimate_partition_count(texts, INPUT_BYTES_PER_BUCKET),
        shuffle_partitions(texts.sparkSession),
    )
    # Row order determines which duplicates a task resolves locally. Sorting keeps the output
    # deterministic when a task is retried after executor loss.
    routes = (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            lambda batches: partition_window_hashes(batches, width, n_buckets),
            _BUCKET_PAYLOAD_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda payloads: partition_routes(payloads, n_buckets),
            "bucket bigint, routes binary",
        )
        .groupBy("bucket")
        .applyInArrow(distinct_routes, _ROUTES_SCHEMA)
    )
    with eager_shuffle_cleanup(texts.sparkSession), limit_arrow_batch_bytes(
        texts.sparkSession, INDEX_CHUNK_BYTES
    ):
        return materialize(routes)


def _build_passages(
    texts: DataFrame, routes: DataFrame, width: int, sections_per_shard: int
) -> DataFrame:
    """Emit each section's words once for its reference shard, if any, and once per shard it probes."""
    n_shards = math.ceil(
        routes.select("earlier_id", "earlier_section").distinct().count()
        / sections_per_shard
    )
    shard = expr(
        f"pmod(xxhash64(earlier_id, earlier_section div {NEIGHBORING_SECTIONS}), {max(n_shards, 1)})"
    )
    unpivot_expr = "stack(2, doc_id, section, false, earlier_id, earlier_section, true) AS (doc_id, section, is_reference)"
    endpoints = routes.select(expr(unpivot_expr), shard.alias("shard"))
    roles = checkpoint(
        endpoints.groupBy("doc_id").agg(
            collect_set(struct("section", "shard", "is_reference")).alias("roles")
        ),
        n_values="coalesce(sum(4 + 5 * size(roles)), 0)",
    )
    candidate_docs = texts.join(
        broadcast_if_small(roles.frame, roles.totals["n_values"]), "doc_id"
    )
    hashed_docs = candidate_docs.withColumn("text_hash", xxhash64("text"))
    return materialize(
        hashed_docs.mapInArrow(
            lambda batches: extract_passages(batches, width), _PASSAGES_SCHEMA
        )
    )


def _find_matching_spans(
    passages: DataFrame, width: int, visits_per_task: int
) -> DataFrame:
    """Build and probe the automata, splitting a hot shard's probes into multiple bundles to limit skew."""
    reference_shards = passages.filter("is_reference").distinct().groupBy("shard")
    shard_automata = reference_shards.applyInArrow(
        lambda shard: build_automaton(shard, width), "shard bigint, automaton binary"
    )

    probes = passages.filter("NOT is_reference")
    bundle_counts = checkpoint(
        probes.groupBy("shard").agg(
            ceil(count("*") / visits_per_task).alias("n_bundles")
        )
    )
    bundles = (
        lookup_join(probes, bundle_counts.frame, "shard", rows=bundle_counts.rows)
        .groupBy(
            "shard",
            pmod(xxhash64("doc_id", "text_hash", "start"), "n_bundles").alias("bundle"),
        )
        .agg(
            collect_list(struct("doc_id", "text_hash", "start", "words")).alias(
                "passages"
            )
        )
    )
    automata = checkpoint(
        lookup_join(
            shard_automata, bundle_counts.frame, "shard", rows=bundle_counts.rows
        ),
        n_bytes="coalesce(sum(length(automaton) * n_bundles), 0)",
    )
    replicas = automata.frame.selectExpr(
        "shard", "explode(sequence(0, n_bundles - 1)) AS bundle", "automaton"
    )
    n_values = automata.totals["n_bytes"] // BYTES_PER_VALUE
    joined = bundles.join(broadcast_if_small(replicas, n_values), ["shard", "bundle"])
    return joined.mapInArrow(
        lambda batches: match_passage_batches(batches, width),
        f"doc_id bigint, text_hash bigint, {_SPAN_SCHEMA}",
    )


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    @arrow_udf(f"clean_text string, spans array<struct<{_SPAN_SCHEMA}>>")
    def remove_spans_udf(texts: pa.Array, matched_spans: pa.Array) -> pa.Array:
        return remove_spans(texts, matched_spans)

    rows = docs.select(
        struct(*other_columns(docs, RESULT_COLUMNS)).alias("row"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    text = coalesce("row.text", lit(""))
    cleaned = remove_spans_udf(when(col("spans").isNotNull(), text), "spans")
    removed_spans = coalesce(cleaned.spans, array())
    return rows.join(spans, ["doc_id", "text_hash"], "left").select(
        "row.*",
        count_matches(text, WORD_PATTERN).alias("n_words"),
        array_sum(transform(removed_spans, lambda span: span.end - span.start)).alias(
            "n_removed"
        ),
        removed_spans.alias("spans"),
        coalesce(cleaned.clean_text, text).alias("clean_text"),
    )
