"""Size estimates for choosing join strategies and partition counts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

BROADCAST_SETTING = "spark.fourfold.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
BYTES_PER_VALUE = 8
MIN_BYTES_PER_TASK = 256 << 10


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(df: DataFrame) -> int:
    """Return the total stored size of the sources a DataFrame reads, without triggering a job.

    Excludes sources of unknown size and checkpoints, whose estimates multiply with each join.
    """
    java_leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = (java_leaves.apply(index) for index in range(java_leaves.size()))
    sizes = (
        int(leaf.stats().sizeInBytes())
        for leaf in leaves
        if leaf.nodeName() != "LogicalRDD"
    )
    return sum(
        size for size in sizes if size < df.sparkSession._jconf.defaultSizeInBytes()
    )


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast join threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(
    spark: SparkSession, n_values: int, limit: int = DEFAULT_BROADCAST_BYTES
) -> bool:
    """Return whether a table with at most `n_values` numeric values can be broadcast.

    `BROADCAST_SETTING` overrides `limit`. Always returns False if the session has disabled
    automatic broadcast joins.
    """
    if spark._jconf.autoBroadcastJoinThreshold() < 0:
        return False
    return n_values * BYTES_PER_VALUE <= int(
        spark.conf.get(BROADCAST_SETTING, str(limit))
    )


def broadcast_if_small(
    df: DataFrame, n_values: int, limit: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the `n_values` numeric values in `df` fit, or a sort-merge hint otherwise."""
    return (
        broadcast(df)
        if fits_broadcast(df.sparkSession, n_values, limit)
        else df.hint("merge")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(
    spark: SparkSession, total_work: float, min_work_per_task: int
) -> int:
    """Choose a partition count for `total_work` (in any unit), capped at the shuffle partition count."""
    return max(
        1, min(math.ceil(total_work / min_work_per_task), shuffle_partitions(spark))
    )


def blocks_for(
    spark: SparkSession, total_work: float, min_work: int, max_work: int
) -> int:
    """Choose a block count for `total_work` when each block must fit in a single task.

    Uses one block per core if each gets at least `min_work`, and more if a block would exceed `max_work`.
    """
    parallelism = min(
        math.ceil(total_work / min_work), spark.sparkContext.defaultParallelism
    )
    return max(1, parallelism, math.ceil(total_work / max_work))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few files to use all cores, before expensive per-row work.

    An input with at least one file or full split per core is returned unchanged, so large inputs
    never incur this shuffle.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    if size_bytes >= n_cores * spark._jconf.filesMaxPartitionBytes():
        return df
    n_partitions = min(n_cores, size_bytes // MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions)
        if n_partitions > max(1, len(df.inputFiles()))
        else df
    )
