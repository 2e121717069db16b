"""Compute margins, predictions and logistic-loss gradient updates for examples.

Entries are joined to their weights with a broadcast join if the model's row count is small enough,
and otherwise with a shuffle join that salts hot features. Training produces a new model at every
step, so it broadcasts only very small models and scores larger ones against partitioned example
blocks. Scoring with a partition key uses the same strategy.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, signum, when

from fourfold.functions.numeric import softplus
from fourfold.kernels.descent import MAX_EXPONENT
from fourfold.operators.learning.blocks import (
    MIN_ENTRIES_PER_BLOCK,
    count_entries,
    partition_examples,
)
from fourfold.operators.learning.examples import ENTRY_LISTS, entries
from fourfold.operators.learning.model import model_suffixes
from fourfold.plans.joins import lookup_join
from fourfold.plans.lineage import Snapshot
from fourfold.plans.sizing import blocks_for, fits_broadcast

LEARNING_RATE = 0.01
# Kept small because broadcasts go through the driver, and every training step needs a new one.
MAX_STEP_BROADCAST_BYTES = 1 << 20
MAX_UPDATES_PER_TASK = 1_000_000


def sparse_margins(
    examples: DataFrame, model: Snapshot, absent: float = 1.0, key: str | None = None
) -> DataFrame:
    """Replace each example's feature arrays with one `margin` per model (0 if it has no entries).

    The remaining columns must uniquely identify each example. `absent` is the default weight for
    features missing from the model. If all arrays are valid, pass a partition `key` to score in
    blocks, in which case only very small models are broadcast.
    """
    group_cols = [name for name in examples.columns if name not in ENTRY_LISTS]
    if key and not _can_broadcast(model):
        margin_sums = [
            F.sum(f"margin{name}").alias(f"margin{name}")
            for name in model_suffixes(model.frame)
        ]
        return (
            partition_examples(examples, key)
            .margins(model, absent)
            .groupBy(*group_cols)
            .agg(*margin_sums)
        )
    margin_exprs = [
        expr(f"{_margin_sql(name, absent)} AS margin{name}")
        for name in model_suffixes(model.frame)
    ]
    return (
        _join_weights(entries(examples), model).groupBy(*group_cols).agg(*margin_exprs)
    )


def step_margins(examples: DataFrame, model: Snapshot, key: str) -> DataFrame:
    """Compute `sparse_margins` for intermediate training models. Examples must be valid and unique by `key`."""
    if _can_broadcast(model):
        return sparse_margins(examples, model)
    return partition_examples(examples, key).with_margins(model).drop(*ENTRY_LISTS)


def with_margin(
    examples: DataFrame, model: Snapshot, key: str = "example_id"
) -> DataFrame:
    """Add a single model's `margin`, keeping the feature arrays. Examples must be valid and unique by `key`."""
    if not _can_broadcast(model):
        return partition_examples(examples, key).with_margins(model)
    group_cols = [name for name in examples.columns if name not in ENTRY_LISTS]
    array_aggs = [first(name, ignorenulls=True).alias(name) for name in ENTRY_LISTS]
    weighted_entries = _join_weights(entries(examples, keep_lists=True), model)
    return weighted_entries.groupBy(*group_cols).agg(
        expr(f"{_margin_sql('')} AS margin"), *array_aggs
    )


def entry_margins(
    examples: DataFrame, model: Snapshot, key: str, n_partitions: int | None = None
) -> DataFrame:
    """Explode valid examples, unique by `key`, into `entries` that include their example's margins.

    If `n_partitions` is given, the result is partitioned by `key` into that many partitions.
    """
    if not _can_broadcast(model):
        scored = partition_examples(examples, key).with_margins(model)
        return entries(
            scored.repartition(n_partitions, key) if n_partitions else scored
        )
    # The broadcast join does not shuffle, so repartition for the window while the rows are still compact arrays.
    examples = (
        examples.repartition(n_partitions, key)
        if n_partitions
        else examples.repartition(key)
    )
    margin_exprs = [
        f"{_margin_sql(name)} OVER (PARTITION BY {key}) AS margin{name}"
        for name in model_suffixes(model.frame)
    ]
    return _join_weights(entries(examples), model).selectExpr("*", *margin_exprs)


def logistic_step(rate: str, margin_col: str = "margin") -> str:
    """Build the SQL for an entry's weight delta. `rate` is a SQL expression for the learning rate."""
    delta_sql = f"({rate}) * label * value / (1 + exp(label * {margin_col}))"
    return f"if(label * {margin_col} > {MAX_EXPONENT}D, 0D, {delta_sql})"


def logistic_updates(
    examples: DataFrame,
    model: Snapshot,
    rate: float = LEARNING_RATE,
    key: str = "example_id",
) -> DataFrame:
    """Return each example's gradient update as (key, feature, delta), all computed from the same weights."""
    # Size partitions by update count, since a task holds all its updates while merging duplicate features.
    n_partitions = blocks_for(
        examples.sparkSession,
        count_entries(examples),
        MIN_ENTRIES_PER_BLOCK,
        MAX_UPDATES_PER_TASK,
    )
    scored = entry_margins(
        examples.select(key, "label", *ENTRY_LISTS), model, key, n_partitions
    )
    by_feature = scored.groupBy(key, "feature", "label", "margin").agg(
        F.sum("value").alias("value")
    )
    delta = expr(logistic_step(f"{rate}D")).alias("delta")
    return by_feature.filter("feature IS NOT NULL").select(key, "feature", delta)


def is_error() -> Column:
    """Check whether the margin's sign differs from the label. A margin of 0 is always an error."""
    return signum("margin") != col("label")


def log_loss() -> Column:
    return softplus(-col("label") * col("margin"))


def predict(
    examples: DataFrame, model: Snapshot, absent: float = 1.0, key: str | None = None
) -> DataFrame:
    """Compute `sparse_margins` and add `prediction` (-1, 0 or 1) and `is_error` (null for unknown labels)."""
    return sparse_margins(examples, model, absent, key).withColumns(
        {
            "prediction": signum("margin").cast("bigint"),
            "is_error": when(col("label").isin(-1, 1), is_error()),
        }
    )


def _join_weights(entry_rows: DataFrame, model: Snapshot) -> DataFrame:
    return lookup_join(entry_rows, model.frame, "feature", "left", rows=model.rows)


def _can_broadcast(model: Snapshot) -> bool:
    return fits_broadcast(
        model.frame.sparkSession,
        model.rows * len(model.frame.columns),
        MAX_STEP_BROADCAST_BYTES,
    )


def _margin_sql(name: str, absent: float = 1.0) -> str:
    return f"sum(coalesce(weight{name}, {absent}D) * value)"
