"""Helpers for exactly-once micro-batch writes to a store and for replaying tables as streams."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from fourfold.plans.lineage import scratch_path
from fourfold.plans.sizing import MIN_BYTES_PER_TASK, estimated_bytes, partitions_for
from fourfold.sources.store import Store
from fourfold.sources.tables import SCHEMAS, read_table, table_path

REPLAY_BATCHES = 3


def for_each_batch(
    stream: DataFrame,
    store: Store,
    commit_batch: Callable[[DataFrame, Store, str], None],
) -> DataStreamWriter:
    """Return a writer that applies each micro-batch exactly once via `commit_batch(batch_df, store, tag)`.

    On restart, Spark replays the batch that was in flight. The batch's tag tells the store whether it
    was already committed. For streaming aggregations, each batch contains only the updated rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"_batch-{batch_id}"
        if store.has(tag):
            # Already committed, but the batch must still be executed for Spark's state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit_batch(batch_df, Store(batch_df.sparkSession, store.folder.path), tag)

    writer = stream.writeStream.option(
        "checkpointLocation", f"{store.folder.path}/_stream"
    )
    return writer.outputMode("update").foreachBatch(process_batch)


def batch_marker() -> Column:
    """Return a timestamp that identifies the micro-batch. Spark logs it, so it is stable across retries."""
    return current_timestamp()


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, respecting the source's batch size limits, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_table(
    spark: SparkSession, data_dir: str, name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Read a stored table as a stream of about `n_batches` micro-batches.

    A table with enough files is read in place; otherwise it is first split into smaller scratch files.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        path = scratch_path(spark, name)
        n_target_files = n_batches * partitions_for(
            spark, estimated_bytes(df) // n_batches, MIN_BYTES_PER_TASK
        )
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / n_target_files)
        ).parquet(path)
        n_files = len(spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles())
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option(
        "maxFilesPerTrigger", max(1, math.ceil(n_files / n_batches))
    ).parquet(path)
