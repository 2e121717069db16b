"""Jobs that train a sparse logistic regression model and publish it as the `weights` table.

Iterative jobs checkpoint their weights periodically. A rerun with the same inputs, parameters and
output directory resumes from the last checkpoint without repeating examples or log lines.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from itertools import batched, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from fourfold.operators.learning.asynchronous import LaneConfig, async_update_log
from fourfold.operators.learning.curves import (
    CURVE_SCHEMA,
    Evaluation,
    store_by_iteration,
    evaluate_update_log,
    learning_curve,
    schedule,
)
from fourfold.operators.learning.examples import (
    ENTRY_LISTS,
    holdout_shard,
    training_shards,
    valid_examples,
)
from fourfold.operators.learning.lasso import fit_lasso
from fourfold.operators.learning.metrics import error_rate
from fourfold.operators.learning.model import (
    apply_updates,
    init_model,
    load_model,
    upsert_weights,
    with_weights,
    working_set,
)
from fourfold.operators.learning.ridge import fit_ridge
from fourfold.operators.learning.scoring import LEARNING_RATE, sparse_margins
from fourfold.operators.learning.splits import ShardSplit, split_shards
from fourfold.operators.learning.synchronous import stable_learning_rate, sync_steps
from fourfold.plans.actions import fingerprint
from fourfold.plans.lineage import Snapshot, checkpoint
from fourfold.sources.error_log import append_error_log
from fourfold.sources.folders import list_files
from fourfold.sources.outputs import OutputPublisher
from fourfold.sources.records import read_examples
from fourfold.sources.store import Progress, Table

STOPS_PER_SAVE = 10
MAX_STEPS_PER_STOP = 10
HOLDOUT_LINE = "%d errors in %d hold-out examples (%s%%)"

WEIGHTS = Table("weights", "feature bigint, weight double")
CURVE = Table("curve", CURVE_SCHEMA)

# Trains a model over a sequence of iteration ranges; returns the updated model and its learning curve.
_SegmentRunner = Callable[
    [Snapshot, Sequence[range], Sequence[Evaluation]], tuple[Snapshot, DataFrame]
]


def train_synchronously(
    spark: SparkSession,
    shard_path: str,
    output_path: str,
    iterations: int = 20,
    batch_size: int | None = None,
    rate: float | None = None,
    small_every: int = 1,
    full_every: int = 10,
    strict: bool = False,
) -> DataFrame:
    """Train from record files with synchronous workers, logging hold-out error to `logs`.

    By default, the batch size is chosen so that `iterations` covers one epoch of the largest worker's
    examples, and the learning rate is derived from the batch size. Returns the learning curve.
    """
    _require_positive(iterations, batch_size, small_every, full_every)
    output = OutputPublisher(spark, output_path, strict)
    split = _load_shard_split(shard_path, output)
    batch_size = batch_size or split.batch_size_for(iterations)
    rate = stable_learning_rate(batch_size) if rate is None else rate
    eval_steps = sorted(
        _multiples(small_every, iterations) | _multiples(full_every, iterations)
    )
    settings = "synchronous", iterations, batch_size, rate, small_every, full_every
    progress = _train(
        output,
        run=fingerprint([list_files(spark, shard_path)], *settings),
        start=init_model(spark),
        run_leg=partial(_run_sync_segment, split, batch_size, rate),
        stops=sorted(
            {*eval_steps, *_multiples(MAX_STEPS_PER_STOP, iterations), iterations}
        ),
        evaluations=schedule(eval_steps, full_every, len(split.holdout)),
    )
    output.write_table("weights", progress.read(WEIGHTS))
    return progress.read(CURVE)


def train_asynchronously(
    spark: SparkSession,
    shard_path: str,
    output_path: str,
    iterations: int | None = None,
    passes: int = 1,
    merges: int = 4,
    lanes_per_worker: int = 1,
    merge: str = "mean",
    rate: float = LEARNING_RATE,
    small_every: int | None = None,
    full_every: int = 100_000,
    strict: bool = False,
) -> DataFrame:
    """Train from record files with asynchronous workers that merge their updates `merges` times.

    In each iteration, every worker takes a gradient step on its next example. By default, each worker
    makes one pass over its own examples. If `iterations` is set or `passes` (epochs of the largest
    worker) exceeds 1, workers cycle through their examples instead. `merge` is 'mean' or 'sum'.
    Increasing `lanes_per_worker` adds parallelism at the cost of staler weights.

    Hold-out error is written to `logs` and the `curve` table, with zero-based iterations. A small
    evaluation runs every `small_every` iterations (by default at each merge), and a full one every
    `full_every` iterations and at the end. Returns (feature, n_entries, weight).
    """
    _require_positive(iterations, passes, merges, small_every, full_every)
    lanes = LaneConfig(lanes_per_worker, merge, rate)
    wrap = iterations is not None or passes > 1
    output = OutputPublisher(spark, output_path, strict)
    split = _load_shard_split(shard_path, output)
    last = (iterations or passes * max(map(len, split.workers.values()), default=0)) - 1
    stops = sorted(
        {math.ceil((last + 1) * (k + 1) / merges) for k in range(merges)} - {0}
    )
    small_eval_steps = (
        _multiples(small_every, last) if small_every else {stop - 1 for stop in stops}
    )
    eval_steps = sorted(
        small_eval_steps
        | _multiples(full_every, last)
        | {stop - 1 for stop in stops[-1:]}
    )
    settings = "asynchronous", stops, lanes, wrap, small_every, full_every
    progress = _train(
        output,
        run=fingerprint([list_files(spark, shard_path)], *settings),
        start=init_model(spark),
        run_leg=partial(
            _run_async_segment,
            split,
            lanes,
            wrap,
            math.gcd(small_every or 0, full_every),
        ),
        stops=stops,
        evaluations=schedule(eval_steps, full_every, len(split.holdout), last=last),
    )
    output.write_table("curve", progress.read(CURVE))
    features = split.training().select(explode("feat_index").alias("feature"))
    counts = features.groupBy("feature").agg(F.count("*").alias("n_entries"))
    return output.write_table("weights", with_weights(counts, progress.read(WEIGHTS)))


def continue_training(
    examples: DataFrame, weights: DataFrame, steps: int, output: OutputPublisher
) -> DataFrame:
    """Warm-start from stored `weights`, train one synchronous epoch on `examples`, and write a new table."""
    _require_positive(steps)
    split = split_shards(valid_examples(training_shards(examples)))
    batch_size = split.batch_size_for(steps)
    progress = _train(
        output,
        run=fingerprint([split.training(), weights], "continued", steps),
        start=load_model(weights),
        run_leg=partial(
            _run_sync_segment, split, batch_size, stable_learning_rate(batch_size)
        ),
        stops=range(1, steps + 1),
    )
    return output.write_table("weights", progress.read(WEIGHTS))


def train_ridge(
    examples: DataFrame, penalty: float, output: OutputPublisher
) -> DataFrame:
    """Fit the model with L2 regularization and write its hold-out error to `report`."""
    return _fit_and_report(examples, partial(fit_ridge, penalty=penalty), output)


def train_lasso(
    examples: DataFrame, penalty: float, output: OutputPublisher
) -> DataFrame:
    """Fit the model with L1 regularization and write its hold-out error to `report`."""
    return _fit_and_report(examples, partial(fit_lasso, penalty=penalty), output)


def _fit_and_report(
    examples: DataFrame, fit: Callable[[DataFrame], DataFrame], output: OutputPublisher
) -> DataFrame:
    """Fit a regularized model, write its weights and report its hold-out error.

    Regularization shrinks weights towards 0, so features unseen in training default to 0 instead of 1.
    """
    valid = valid_examples(examples)
    weights = output.write_table("weights", fit(training_shards(valid)))
    holdout = holdout_shard(valid).select("example_id", "label", *ENTRY_LISTS)
    errors = error_rate(sparse_margins(holdout, load_model(weights), absent=0.0))
    output.write_report("report", errors, HOLDOUT_LINE, "n_errors", "n", "error_pct")
    return weights


def _load_shard_split(shard_path: str, output: OutputPublisher) -> ShardSplit:
    examples = read_examples(output.spark, shard_path, quarantine=output)
    return split_shards(examples, order=("file_id", "path", "pos"))


def _run_sync_segment(
    split: ShardSplit,
    batch_size: int,
    rate: float,
    model: Snapshot,
    stretches: Sequence[range],
    evaluations: Sequence[Evaluation],
) -> tuple[Snapshot, DataFrame]:
    """Train only the weights used by the segment's examples, then upsert them into the full model once."""
    first = stretches[0].start
    last = stretches[-1].stop
    active = working_set(
        split.batch(range(first * batch_size, last * batch_size)), model
    )
    snapshots = {}
    for steps in stretches:
        active = snapshots[steps.stop] = sync_steps(
            split, active, steps, batch_size=batch_size, rate=rate
        )
    eval_points = [
        (point, snapshots[point.iteration])
        for point in evaluations
        if point.iteration in snapshots
    ]
    return upsert_weights(model, active), learning_curve(split, eval_points, base=model)


def _run_async_segment(
    split: ShardSplit,
    lanes: LaneConfig,
    wrap: bool,
    logged_every: int,
    model: Snapshot,
    stretches: Sequence[range],
    evaluations: Sequence[Evaluation],
) -> tuple[Snapshot, DataFrame]:
    """Train one segment, merging lane updates after each iteration range.

    Evaluations between merges include the lanes' updates up to the evaluated iteration.
    """
    start, logs = model, []
    for steps in stretches:
        logs.append(
            async_update_log(
                split, model, steps, lanes=lanes, wrap=wrap, logged_every=logged_every
            )
        )
        model = checkpoint(apply_updates(model.frame, logs[-1]))
    eval_points = [
        point
        for point in evaluations
        if stretches[0].start <= point.iteration < stretches[-1].stop
    ]
    return model, evaluate_update_log(
        split,
        start.frame,
        store_by_iteration(reduce(DataFrame.union, logs)),
        eval_points,
    )


def _train(
    output: OutputPublisher,
    *,
    run: str,
    start: Snapshot,
    run_leg: _SegmentRunner,
    stops: Sequence[int],
    evaluations: Iterable[Evaluation] = (),
) -> Progress:
    """Run the remaining iterations of `run` in segments, each spanning a few ranges delimited by `stops`.

    Weights and the learning curve are checkpointed atomically after each segment, no later than halfway
    for the first. Logs are written from the checkpointed curve, so an interruption neither loses nor
    duplicates a line.
    """
    evaluations = list(evaluations)
    progress = Progress(output.spark, output.path(f"progress/{run}"))
    completed = progress.steps_done() or 0
    model = load_model(progress.read(WEIGHTS)) if completed else start
    if completed and evaluations:
        append_error_log(progress.read(CURVE), output.path("logs"))
    remaining = [
        range(*bounds)
        for bounds in pairwise(
            [completed, *(stop for stop in stops if stop > completed)]
        )
    ]
    for segment in batched(
        remaining, max(1, min(STOPS_PER_SAVE, (len(stops) + 1) // 2))
    ):
        model, curve = run_leg(model, segment, evaluations)
        progress.save(
            segment[-1].stop,
            replace={WEIGHTS: model.frame},
            upsert={CURVE: curve} if evaluations else {},
        )
        if evaluations:
            append_error_log(progress.read(CURVE), output.path("logs"))
    return progress


def _multiples(step: int, last: int) -> set[int]:
    return set(range(step, last + 1, step))


def _require_positive(*counts: int | None) -> None:
    if any(count is not None and count < 1 for count in counts):
        raise ValueError(f"counts of steps and examples must be at least 1: {counts}")
