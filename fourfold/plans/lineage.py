"""Lineage truncation that tolerates executor loss.

All data is written under the shared directory configured by `spark.checkpoint.dir`.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from fourfold.plans.actions import session_setting
from fourfold.plans.sizing import estimated_bytes
from fourfold.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PROCESS_FOLDER = f"fourfold-{uuid.uuid4().hex}"
_MAX_SIZE_ESTIMATE = 1 << 1024
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Snapshot:
    """A checkpointed DataFrame, its exact row count, and aggregates observed during the write."""

    frame: DataFrame
    rows: int
    totals: Mapping[str, Any] = field(default_factory=dict)


def shared_root(spark: SparkSession) -> str:
    """Return the root directory for intermediate data. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="fourfold-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory that is cleaned up when the application exits."""
    process_dir = Folder(spark, shared_root(spark)) / _PROCESS_FOLDER
    if not process_dir.exists():
        process_dir.create_until_exit()
    return f"{process_dir.path}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet and read it back, enabling column pruning and filter pushdown."""
    path = scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def checkpoint(frame: DataFrame, **aggregates: str) -> Snapshot:
    """Checkpoint a DataFrame, computing its row count and the SQL `aggregates` in the same job."""
    shared_root(frame.sparkSession)
    fields_sql = "".join(
        f", {aggregate} AS {name}" for name, aggregate in aggregates.items()
    )
    observation = Observation()
    observed_df = frame.observe(
        observation, expr(f"struct(count(*) AS _rows{fields_sql}) AS totals")
    )
    # A checkpoint inherits its plan's size estimate, which squares with every self-join until
    # multiplying estimates stalls the optimizer. Writing to Parquet resets it to the actual size.
    if estimated_bytes(observed_df) > _MAX_SIZE_ESTIMATE:
        saved_df = materialize(observed_df)
    else:
        saved_df = observed_df.checkpoint()
    metrics = observation.get["totals"].asDict()
    return Snapshot(saved_df, metrics.pop("_rows"), metrics)


@contextmanager
def pinned(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context so that each iteration can reuse its partitioning.

    The cache is populated eagerly because the planner only sees its partitioning once it is
    materialized. Partitions lost with an executor are recomputed from lineage.
    """
    frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files after each write instead of waiting for garbage collection."""
    return session_setting(spark, _SHUFFLE_CLEANUP, "true")
