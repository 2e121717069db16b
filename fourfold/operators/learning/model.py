"""Model weights stored as a (feature, weight) table, and sparse updates to them.

Missing features default to a weight of 1. Multiple models can be stored in one table as
`weight_<name>` columns, with updates in `delta_<name>`, so they share each pass over the examples.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, when

from fourfold.functions.numeric import is_finite
from fourfold.operators.learning.examples import is_feature
from fourfold.plans.actions import summary_frame
from fourfold.plans.lineage import Snapshot, checkpoint
from fourfold.plans.sizing import (
    DEFAULT_BROADCAST_BYTES,
    broadcast_if_small,
    shuffle_partitions,
)

# Merges a feature's rows, each with weight 1 + delta, into a single weight of 1 + sum(delta).
SUM_OF_CHANGES = "sum(weight) - (count(*) - 1) AS weight"

# Kept small because broadcasts go through the driver, and each working set broadcasts its features twice.
MAX_WORKING_SET_BROADCAST_BYTES = 1 << 20


def model_suffixes(weights: DataFrame) -> list[str]:
    """Return the suffix of each model's `weight` column ('' for a single model)."""
    return [
        column.removeprefix("weight")
        for column in weights.columns
        if column.startswith("weight")
    ]


def finite_weights(weights: DataFrame) -> DataFrame:
    """Filter a stored model to rows with a finite weight."""
    return weights.filter(is_finite("weight")).selectExpr(
        "feature", "double(weight) AS weight"
    )


def repair_weights(weights: DataFrame) -> DataFrame:
    """Replace non-finite weights in a stored model with 1."""
    weight = when(is_finite("weight"), col("weight").cast("double")).otherwise(1.0)
    return weights.select("feature", weight.alias("weight"))


def load_model(weights: DataFrame) -> Snapshot:
    """Repair and checkpoint stored weights. Scoring uses the row count to choose a join strategy."""
    return checkpoint(repair_weights(weights))


def init_model(spark: SparkSession, suffixes: Sequence[str] = ("",)) -> Snapshot:
    """Create an empty weight table with one model per suffix, so every weight defaults to 1."""
    weight_schema = ", ".join(f"weight{suffix} double" for suffix in suffixes)
    return Snapshot(summary_frame(spark, [], f"feature bigint, {weight_schema}"), 0)


def weights_for(
    examples: DataFrame, weights: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Filter `weights` to the features in `examples`, the only ones training on them reads or updates.

    Broadcasts the features if they fit in `max_bytes`, and uses a shuffle join otherwise.
    """
    features = checkpoint(
        examples.select(explode("feat_index").alias("feature")).distinct()
    )
    return weights.join(
        broadcast_if_small(features.frame, features.rows, max_bytes), "feature", "semi"
    )


def working_set(examples: DataFrame, model: Snapshot) -> Snapshot:
    """Checkpoint `weights_for` as a separate model, so steps on `examples` avoid shuffling the full model."""
    return (
        checkpoint(weights_for(examples, model.frame, MAX_WORKING_SET_BROADCAST_BYTES))
        if model.rows
        else model
    )


def upsert_weights(model: Snapshot, updated: Snapshot) -> Snapshot:
    """Upsert the weights of a trained `working_set` into `model`."""
    if not model.rows:
        return updated
    n_partitions = shuffle_partitions(model.frame.sparkSession)
    keys = broadcast_if_small(
        updated.frame.select("feature"), updated.rows, MAX_WORKING_SET_BROADCAST_BYTES
    )
    return checkpoint(
        model.frame.join(keys, "feature", "anti")
        .unionByName(updated.frame)
        .coalesce(n_partitions)
    )


def with_weights(
    features: DataFrame, weights: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `weight` onto a table with one row per `feature`, defaulting to 1."""
    return features.join(weights, "feature", how).withColumn(
        "weight", expr("coalesce(weight, 1D)")
    )


def is_valid_update() -> Column:
    """Check that a logged update has an in-range feature index and a finite delta."""
    return coalesce(is_feature(col("feature")) & is_finite("delta"), lit(False))


def valid_updates(update_log: DataFrame) -> DataFrame:
    """Filter an update log to valid rows and deduplicate them. Resent rows are exact duplicates."""
    return update_log.filter(is_valid_update()).distinct()


def sum_updates(updates: DataFrame, *group_cols: str) -> DataFrame:
    """Sum and count updates by `group_cols` and feature. Deltas must be summed, not averaged."""
    return updates.groupBy(*group_cols, "feature").agg(
        F.sum("delta").alias("delta"), count("*").alias("n_updates")
    )


def updates_per_iteration(updates: DataFrame) -> DataFrame:
    """Aggregate updates across workers into (iteration, feature, delta, n_updates, n_workers)."""
    return (
        sum_updates(updates, "iteration", "worker")
        .groupBy("iteration", "feature")
        .agg(
            F.sum("delta").alias("delta"),
            F.sum("n_updates").alias("n_updates"),
            count("*").alias("n_workers"),
        )
    )


def apply_updates(
    weights: DataFrame, updates: DataFrame, *extra_aggs: str
) -> DataFrame:
    """Add the deltas in `updates` to `weights`, allowing any number of deltas per feature.

    Weights and deltas are unioned and aggregated once, so hot features are partially aggregated
    before the shuffle. `extra_aggs` are additional SQL aggregates over the columns of either input.
    """
    weight_aggs = [
        f"coalesce(max(weight{suffix}), 1D) + coalesce(sum(delta{suffix}), 0D) AS weight{suffix}"
        for suffix in model_suffixes(weights)
    ]
    combined = updates.unionByName(weights, allowMissingColumns=True)
    return combined.groupBy("feature").agg(*map(expr, [*weight_aggs, *extra_aggs]))
