"""Experiments that train and compare several models. All expect validated examples."""

import time
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, avg, col, count, count_if, row_number

from fourfold.operators.learning.asynchronous import LaneConfig, async_steps
from fourfold.operators.learning.blocks import pinned_blocks
from fourfold.operators.learning.curves import learning_curve, schedule
from fourfold.operators.learning.examples import (
    ENTRY_LISTS,
    N_WORKERS,
    WORKER_OF_SHARD,
    entries,
    training_shards,
)
from fourfold.operators.learning.metrics import error_counts
from fourfold.operators.learning.model import init_model
from fourfold.operators.learning.scoring import (
    LEARNING_RATE,
    is_error,
    log_loss,
    sparse_margins,
)
from fourfold.operators.learning.splits import ShardSplit, step_read_range
from fourfold.operators.learning.synchronous import (
    descend,
    descend_scored,
    stable_learning_rate,
    sync_step,
)
from fourfold.plans.actions import summary_frame
from fourfold.plans.lineage import Snapshot, checkpoint, materialize

_RACE_SCHEMA = (
    "trainer string, n_steps bigint, mean_step_seconds double, target_error_pct double, "
    "steps_to_target bigint, seconds_to_target double, final_error_pct double"
)


def learning_rate_sweep(
    split: ShardSplit, rates: Sequence[float], steps: int
) -> DataFrame:
    """Train one model per learning rate, applied to the mean batch gradient, and rank them by hold-out log loss."""
    batch_size = split.batch_size_for(steps)
    trials = dict(enumerate(rates, start=1))
    scaled_rates = {
        f"_{trial}": rate / (N_WORKERS * batch_size) for trial, rate in trials.items()
    }
    models = init_model(split.spark, list(scaled_rates))
    for step in range(steps):
        models = sync_step(
            split, models, step_read_range(step, batch_size), scaled_rates
        )

    holdout = split.examples.at([split.holdout]).select(
        "position", "label", *ENTRY_LISTS
    )
    stack_args = ", ".join(
        f"{trial}, {rate}D, margin_{trial}" for trial, rate in trials.items()
    )
    results = (
        sparse_margins(holdout, models)
        .selectExpr(
            "label", f"stack({len(trials)}, {stack_args}) AS (trial, rate, margin)"
        )
        .groupBy("trial", "rate")
        .agg(
            (100.0 * count_if(is_error()) / count("*")).alias("error_pct"),
            avg(log_loss()).alias("log_loss"),
        )
    )
    rank_window = Window.orderBy("log_loss", "trial")
    return results.withColumn("is_best", row_number().over(rank_window) == 1)


def cross_validate(examples: DataFrame, steps: int, rate: float) -> DataFrame:
    """Cross-validate with each worker's shards as one fold, returning (fold, n, n_errors, log_loss).

    Each fold's model takes `steps` full-batch steps at learning rate `rate` on the other folds' mean gradient.
    """
    spark = examples.sparkSession
    fold_examples = training_shards(examples).selectExpr(
        "example_id", f"{WORKER_OF_SHARD} AS fold", "label", *ENTRY_LISTS
    )
    fold_sizes = dict(fold_examples.groupBy("fold").count().collect())
    n_examples = sum(fold_sizes.values())
    rates = {
        f"_{fold}": f"if(fold = {fold}, 0D, {rate / max(1, n_examples - fold_sizes.get(fold, 0))}D)"
        for fold in range(N_WORKERS)
    }
    models = init_model(spark, list(rates))
    out_of_fold_margin = array(*(f"margin{suffix}" for suffix in rates))[col("fold")]
    with pinned_blocks(fold_examples, "example_id") as blocks:
        for _ in range(steps):
            models = descend_scored(models, entries(blocks.with_margins(models)), rates)
        return checkpoint(
            blocks.with_margins(models)
            .select("example_id", "fold", "label", out_of_fold_margin.alias("margin"))
            .distinct()
            .groupBy("fold")
            .agg(
                count("*").alias("n"),
                count_if(is_error()).alias("n_errors"),
                avg(log_loss()).alias("log_loss"),
            )
        ).frame


def daily_backtest(examples: DataFrame, model: Snapshot) -> DataFrame:
    """Run a walk-forward backtest: score each day's examples with the current model, then train on them.

    Returns (logged_on, n, n_errors, n_frozen_errors), where `n_frozen_errors` uses the initial `model`.
    """
    dated_examples = training_shards(examples).selectExpr(
        "date(logged_at) AS logged_on", "example_id", "label", *ENTRY_LISTS
    )
    # Materialize in date order so that each day's step reads only that day's files.
    sorted_examples = materialize(
        dated_examples.filter("logged_on IS NOT NULL").orderBy(
            "logged_on", "example_id"
        )
    )
    baseline_errors = error_counts(sparse_margins(sorted_examples, model), "logged_on")
    report = []
    for date, n, n_frozen_errors in sorted(baseline_errors.collect()):
        daily_batch = sorted_examples.filter(col("logged_on") == date)
        rate = min(LEARNING_RATE, 1 / n)
        model = descend(
            model,
            daily_batch,
            "example_id",
            {"": f"{rate}D"},
            {"n_errors": "signum(margin) != label"},
        )
        report.append((date, n, model.totals["n_errors"], n_frozen_errors))
    schema = "logged_on date, n bigint, n_errors bigint, n_frozen_errors bigint"
    return summary_frame(examples.sparkSession, report, schema)


def time_to_error(
    split: ShardSplit, steps: int, lanes_per_worker: int = 1
) -> DataFrame:
    """Benchmark synchronous and asynchronous training over one epoch of `steps` steps; return one row per trainer.

    The target is the lowest hold-out error that both reach. Evaluation is not timed.
    """
    if not split.holdout:
        return summary_frame(split.spark, [], _RACE_SCHEMA)
    models, step_seconds = _benchmark_trainers(split, steps, lanes_per_worker)
    errors = {
        name: _holdout_errors(split, snapshots) for name, snapshots in models.items()
    }
    target_error = max(map(min, errors.values()))
    report = []
    for name, error_pcts in errors.items():
        steps_to_target = next(
            k for k, error in enumerate(error_pcts, start=1) if error <= target_error
        )
        mean_step_seconds = sum(step_seconds[name]) / steps
        seconds_to_target = sum(step_seconds[name][:steps_to_target])
        report.append(
            (
                name,
                steps,
                mean_step_seconds,
                target_error,
                steps_to_target,
                seconds_to_target,
                error_pcts[-1],
            )
        )
    return summary_frame(split.spark, report, _RACE_SCHEMA)


def _benchmark_trainers(
    split: ShardSplit, steps: int, lanes_per_worker: int
) -> tuple[dict[str, list[Snapshot]], dict[str, list[float]]]:
    """Return each trainer's model after every step, and the step durations in seconds.

    The trainers' steps are interleaved so that cluster warm-up or load does not penalize only one of them.
    """
    batch_size = split.batch_size_for(steps)
    trainers = {
        "synchronous": partial(
            sync_step, split, rates={"": stable_learning_rate(batch_size)}
        ),
        "asynchronous": partial(
            async_steps, split, lanes=LaneConfig(lanes_per_worker, "mean"), wrap=False
        ),
    }
    models = defaultdict(list)
    step_seconds = defaultdict(list)
    for step in range(steps):
        for name, train_step in trainers.items():
            model = models[name][-1] if step else init_model(split.spark)
            start_time = time.perf_counter()
            models[name].append(train_step(model, step_read_range(step, batch_size)))
            step_seconds[name].append(time.perf_counter() - start_time)
    return models, step_seconds


def _holdout_errors(split: ShardSplit, models: Sequence[Snapshot]) -> list[float]:
    full_evaluations = schedule(range(len(models)), 1, len(split.holdout))
    curve = learning_curve(split, list(zip(full_evaluations, models, strict=True)))
    return [row.error_pct for row in sorted(curve.collect())]
