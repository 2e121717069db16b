"""Synchronous SGD: all examples in a step use the same weights, and their updates are summed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fourfold.operators.learning.model import (
    apply_updates,
    init_model,
    upsert_weights,
    working_set,
)
from fourfold.operators.learning.scoring import (
    LEARNING_RATE,
    entry_margins,
    logistic_step,
)
from fourfold.operators.learning.splits import ShardSplit, step_read_range
from fourfold.plans.lineage import Snapshot, checkpoint

# Updates are summed, so learning rate * per-worker batch size should not exceed this.
MAX_BATCH_RATE = 0.2

STEPS_PER_WORKING_SET = 50


def stable_learning_rate(batch_size: int) -> float:
    """Return the default learning rate, reduced for large batches whose summed update would overshoot."""
    return min(LEARNING_RATE, MAX_BATCH_RATE / batch_size)


def descend(
    model: Snapshot,
    examples: DataFrame,
    key: str,
    rates: Mapping[str, str],
    counts: Mapping[str, str] | None = None,
) -> Snapshot:
    """Apply one gradient descent step to each model. `examples` must be unique by `key`.

    `rates` maps each model's column suffix to a SQL learning rate expression. `counts` maps metric
    names to SQL predicates on the examples and their pre-update margins; the match counts are
    returned in `totals`. They are evaluated on each example's first entry to avoid an extra pass.
    """
    return descend_scored(model, entry_margins(examples, model, key), rates, counts)


def descend_scored(
    model: Snapshot,
    scored_entries: DataFrame,
    rates: Mapping[str, str],
    counts: Mapping[str, str] | None = None,
) -> Snapshot:
    """Apply the `descend` step using entries that already have their margins from `model`."""
    counts = counts or {}
    updates = scored_entries.selectExpr(
        "feature",
        *(
            f"{logistic_step(rate, f'margin{suffix}')} AS delta{suffix}"
            for suffix, rate in rates.items()
        ),
        *(
            f"int(entry_no = 0 AND ({predicate})) AS {name}"
            for name, predicate in counts.items()
        ),
    )
    snapshot = checkpoint(
        apply_updates(
            model.frame, updates, *(f"sum({name}) AS {name}" for name in counts)
        ),
        **{name: f"coalesce(sum({name}), 0)" for name in counts},
    )
    weights = snapshot.frame.filter("feature IS NOT NULL").drop(*counts)
    return Snapshot(weights, snapshot.rows, snapshot.totals)


def sync_step(
    split: ShardSplit, model: Snapshot, reads: range, rates: Mapping[str, float]
) -> Snapshot:
    """Run one synchronous step for every model, using each worker's examples at `reads`."""
    scaled_rates = {suffix: f"{rate}D * times" for suffix, rate in rates.items()}
    return descend(model, split.batch(reads), "position", scaled_rates)


def sync_steps(
    split: ShardSplit, model: Snapshot, steps: range, batch_size: int, rate: float
) -> Snapshot:
    """Run the zero-based `steps` with `batch_size` examples per worker and return the updated model.

    Each step is a Spark job regardless of batch size, so throughput depends on the batch size. Long
    runs are split into chunks of steps, each using only the weights its examples reference.
    """
    if len(steps) <= STEPS_PER_WORKING_SET:
        for step in steps:
            model = sync_step(
                split, model, step_read_range(step, batch_size), {"": rate}
            )
        return model
    for offset in range(0, len(steps), STEPS_PER_WORKING_SET):
        chunk = steps[offset : offset + STEPS_PER_WORKING_SET]
        active_weights = working_set(
            split.batch(range(chunk.start * batch_size, chunk.stop * batch_size)), model
        )
        model = upsert_weights(
            model, sync_steps(split, active_weights, chunk, batch_size, rate)
        )
    return model


def train_sync_sgd(
    split: ShardSplit, steps: int, batch_size: int = 1, rate: float = LEARNING_RATE
) -> Snapshot:
    """Train a model for `steps` synchronous SGD steps, with all weights initialized to 1."""
    return sync_steps(split, init_model(split.spark), range(steps), batch_size, rate)
