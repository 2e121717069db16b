"""Tests for partition count estimation in the corpus operators."""

from fourfold.llm.frames import MAX_PARTITIONS, estimate_partition_count
from fourfold.plans.lineage import checkpoint


def test_partition_count_is_monotonic_and_capped(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    counts = [
        estimate_partition_count(docs, bytes_per_partition)
        for bytes_per_partition in (1 << 30, 1 << 10, 1, 1e-6)
    ]
    assert counts == sorted(counts) and counts[-1] == MAX_PARTITIONS


def test_checkpointed_join_size_estimate_does_not_inflate_partition_count(
    spark, data_root
):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    selected_ids = checkpoint(
        docs.join(docs.select("doc_id"), "doc_id").select("doc_id")
    ).frame
    assert estimate_partition_count(
        docs.join(selected_ids, "doc_id", "semi"), 1 << 10
    ) == estimate_partition_count(docs, 1 << 10)
