"""Threshold-scaled sketches (FracMinHash; Irber et al., 2022) as document fingerprints.

A sketch retains every hash of a text's 16-byte shingles that falls in a fixed `fraction` of the hash
range. Sketches therefore grow with the text, can be merged by union, and, unlike fixed-size sketches,
support containment queries between texts of very different lengths, such as a paragraph and a book.

A text too short to have such a hash falls back to its minimum hash, so short texts remain distinguishable.
Estimates that need an unbiased sample ignore this fallback.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
)

from fourfold.llm.frames import document_key
from fourfold.llm.kernels.sketches import scaled_sketches
from fourfold.plans.joins import lookup_join
from fourfold.plans.lineage import materialize

DEFAULT_SAMPLE_FRACTION = 1 / 32


def build_sketch(text: Column, fraction: float = DEFAULT_SAMPLE_FRACTION) -> Column:
    """Return a text's sampled hashes in ascending order, or an empty array for null or empty text."""
    threshold = _hash_threshold(fraction)

    @arrow_udf("array<bigint>")
    def scaled_sketch(texts: pa.Array) -> pa.Array:
        return scaled_sketches(texts, threshold)

    return scaled_sketch(coalesce(text, lit("")))


def downsample_sketch(sketch: Column, fraction: float) -> Column:
    """Downsample a sketch as if it had been built with the smaller `fraction`."""
    return F.filter(
        sketch, lambda value, i: (i == 0) | (value <= _hash_threshold(fraction))
    )


def merge(
    left: Column, right: Column, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return downsample_sketch(sort_array(array_union(left, right)), fraction)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
    n_common = size(array_intersect(left, right))
    return coalesce(try_divide(n_common, size(left) + size(right) - n_common), lit(1.0))


def estimate_containment(
    query: Column, reference: Column, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> Column:
    """Estimate the proportion of `query` shingles found in `reference`; null if the query is too short to sample."""
    sample = _sample_hashes(query, fraction)
    return try_divide(size(array_intersect(sample, reference)), size(sample))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def compare_texts(
    docs: DataFrame, *other_cols: str, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> DataFrame:
    """Add the `fingerprint` of `text` and compare it with each text column in `other_cols`.

    For a column `x`, adds `x_fingerprint`, `near_x` (Jaccard similarity) and `within_x` (containment of
    `text` in `x`). Rows are processed independently, so null and duplicate ids have no effect.
    """
    text_sketch = build_sketch(col("text"), fraction)
    new_cols = {"fingerprint": sketch_to_hex(text_sketch)}
    for name in other_cols:
        other_sketch = build_sketch(col(name), fraction)
        new_cols[f"{name}_fingerprint"] = sketch_to_hex(other_sketch)
        new_cols[f"near_{name}"] = estimate_jaccard(text_sketch, other_sketch)
        new_cols[f"within_{name}"] = estimate_containment(
            text_sketch, other_sketch, fraction
        )
    return docs.withColumns(new_cols)


def containment_in_corpus(
    docs: DataFrame, corpus: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> DataFrame:
    """Estimate each document's containment in the entire `corpus`, as (doc_id, n_hashes, containment).

    The merged corpus sketch is a table of distinct hashes, never a single array. Rows are deduplicated
    by id and text. `containment` is null for a text too short to sample.
    """
    sample = _sample_hashes(build_sketch(col("text"), fraction), fraction)
    corpus_hashes = (
        corpus.select(explode(sample).alias("hash"))
        .distinct()
        .withColumn("found", lit(True))
    )
    doc_hashes = materialize(
        docs.select(
            document_key().alias("key"), explode_outer(sample).alias("hash")
        ).distinct()
    )
    counts = (
        lookup_join(doc_hashes, corpus_hashes, "hash", "left")
        .groupBy("key")
        .agg(
            count("hash").alias("n_hashes"),
            try_divide(count("found"), count("hash")).alias("containment"),
        )
    )
    return counts.select("key.doc_id", "n_hashes", "containment")


def _sample_hashes(sketch: Column, fraction: float) -> Column:
    return F.filter(sketch, lambda value: value <= _hash_threshold(fraction))


def _hash_threshold(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    return int(fraction * 2**63) - 1
