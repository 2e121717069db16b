"""DataFrame helpers shared by several operators."""

import math
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, length, shiftright, xxhash64

from fourfold.llm.expressions import make_struct, text_or_empty
from fourfold.plans.actions import session_setting
from fourfold.plans.lineage import checkpoint
from fourfold.plans.sizing import scanned_bytes, shuffle_partitions

SLICES_PER_PARTITION = 4
MAX_PARTITIONS = 1 << 23
BATCH_BYTES = 2 << 20


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` with nulls replaced by the empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    return make_struct(
        unnamed=doc_id.isNull(), doc_id=doc_id, text_hash=xxhash64(text_or_empty())
    )


def other_columns(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of `df` that are not in `names`, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the fields of an expensive struct expression as columns aliased to `names`.

    Uses a generator so that downstream filters and projections cannot re-evaluate the struct.
    """
    return df.select(*other_columns(df, names), inline(array(struct)).alias(*names))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if present."""
    updated_df = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def estimate_partition_count(df: DataFrame, bytes_per_partition: int) -> int:
    """Estimate a partition count from the stored size of `df`, with at least one partition per core.

    Only file-backed DataFrames have a known size. Others use the session's shuffle partition count.
    """
    spark = df.sparkSession
    if not df.inputFiles():
        return shuffle_partitions(spark)
    n_partitions = math.ceil(scanned_bytes(df) / bytes_per_partition)
    return min(max(n_partitions, spark.sparkContext.defaultParallelism), MAX_PARTITIONS)


def limit_arrow_batch_bytes(
    spark: SparkSession, n_bytes: int = BATCH_BYTES
) -> AbstractContextManager[None]:
    """Limit the Arrow batch size for actions in a `with` block. A task holds several off-heap copies of a batch."""
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(n_bytes)
    )


def compute_group_prefix_sums(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute exclusive prefix sums of `amount` within each `group`, ordered by the 64-bit hash `lot`.

    Returns the rows with their prefix sum in `ahead`, and each group's `total`. Groups are split into
    slices by the leading bits of the hash, so no task sorts an entire group. The number of slices
    does not affect the result.
    """
    prefix_bits = (
        SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    ).bit_length()
    sliced_df = df.withColumn("slice", shiftright("lot", 64 - prefix_bits))
    slice_totals = checkpoint(
        sliced_df.groupBy("group", "slice").agg(F.sum("amount").alias("amount"))
    ).frame

    def sum_preceding(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("amount").over(window) - col("amount")

    slice_offsets = slice_totals.select(
        "group", "slice", sum_preceding("slice", "group").alias("ahead")
    )
    result_df = sliced_df.join(slice_offsets.hint("merge"), ["group", "slice"])
    result_df = result_df.withColumn(
        "ahead", col("ahead") + sum_preceding("lot", "group", "slice")
    )
    return result_df.drop("slice"), slice_totals.groupBy("group").agg(
        F.sum("amount").alias("total")
    )
