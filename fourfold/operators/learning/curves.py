"""Learning curves: hold-out error over the course of a training run.

A 'full' evaluation reads the whole hold-out set once. A 'small' evaluation reads a fixed number of
examples, resuming where the previous small evaluation stopped and wrapping around at the end.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, lead, lit

from fourfold.kernels.margins import COUNT_COLUMNS, count_errors
from fourfold.operators.learning.examples import ENTRY_LISTS
from fourfold.operators.learning.metrics import with_error_pct
from fourfold.operators.learning.scoring import step_margins
from fourfold.operators.learning.splits import (
    ShardSplit,
    covered_ranges,
    read_count_sql,
)
from fourfold.plans.actions import summary_frame
from fourfold.plans.joins import lookup_join
from fourfold.plans.lineage import Snapshot, checkpoint, materialize
from fourfold.plans.sizing import blocks_for

SMALL_EVALUATION_SIZE = 10_000
MIN_READS_PER_TASK = 200_000
MAX_CHANGES_PER_TASK = 2_000_000
MAX_ENTRIES_PER_TASK = 4_000_000

CURVE_SCHEMA = "iteration bigint, kind string, n bigint, n_positive bigint, n_errors bigint, error_pct double"


@dataclass(frozen=True)
class Evaluation:
    """A range of hold-out reads to evaluate after a training iteration."""

    iteration: int
    kind: str
    reads: range


def schedule(
    iterations: Iterable[int],
    full_every: int,
    n_holdout: int,
    small_size: int = SMALL_EVALUATION_SIZE,
    last: int | None = None,
) -> Iterator[Evaluation]:
    """Yield one evaluation per iteration: full at multiples of `full_every` and at `last`, otherwise small."""
    if not n_holdout:
        return
    read_offset = 0
    for iteration in iterations:
        if iteration % full_every == 0 or iteration == last:
            yield Evaluation(iteration, "full", range(n_holdout))
        else:
            yield Evaluation(
                iteration, "small", range(read_offset, read_offset + small_size)
            )
            read_offset += small_size


def error_rate(
    split: ShardSplit, model: Snapshot, n: int, offset: int = 0
) -> DataFrame:
    """Return (n, n_errors, error_pct) for `n` hold-out reads from `offset`, or no rows if the hold-out is empty."""
    points = (
        [(Evaluation(0, "small", range(offset, offset + n)), model)]
        if split.holdout
        else []
    )
    return learning_curve(split, points).select("n", "n_errors", "error_pct")


def learning_curve(
    split: ShardSplit,
    points: Sequence[tuple[Evaluation, Snapshot]],
    base: Snapshot | None = None,
) -> DataFrame:
    """Compute one `CURVE_SCHEMA` row per (evaluation, model) pair in a single pass.

    If the models are working sets, `base` supplies the weights of all other features.
    """
    if not points:
        return summary_frame(split.spark, [], CURVE_SCHEMA)
    evaluations, models = zip(*points, strict=True)
    tagged_dfs = [
        model.frame.selectExpr("*", f"{k} AS k")
        for k, model in enumerate([base, *models], -1)
        if model
    ]
    weight_exprs = [
        f"coalesce(max(if(k = {k}, weight, NULL)), max(if(k < 0, weight, NULL))) AS weight_{k}"
        for k in range(len(models))
    ]
    pivoted_weights = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("feature")
        .agg(*map(expr, weight_exprs))
    )
    return _evaluate(split, evaluations, checkpoint(pivoted_weights))


def replay_curve(
    split: ShardSplit,
    weights: DataFrame,
    updates: DataFrame,
    small_every: int,
    full_every: int,
) -> DataFrame:
    """Reconstruct the learning curve of a past training run from its initial `weights` and logged `updates`."""
    log = store_by_iteration(updates)
    first, last = log.agg(F.min("iteration"), F.max("iteration")).first()
    iterations = (
        range(0)
        if first is None
        else range(first + -first % small_every, last + 1, small_every)
    )
    return evaluate_update_log(
        split, weights, log, schedule(iterations, full_every, len(split.holdout))
    )


def store_by_iteration(updates: DataFrame) -> DataFrame:
    """Materialize an update log with each partition sorted by iteration, so range scans can skip data."""
    return materialize(
        updates.select("feature", "iteration", "delta").sortWithinPartitions(
            "iteration"
        )
    )


def evaluate_update_log(
    split: ShardSplit,
    weights: DataFrame,
    log: DataFrame,
    evaluations: Iterable[Evaluation],
) -> DataFrame:
    """Compute each evaluation using `weights` plus the updates in `log` up to its iteration.

    `evaluations` must be in ascending iteration order. They are batched into spans, and the hold-out set
    is partitioned into runs of consecutive examples. Each task processes one (span, run) pair, using the
    weights of the run's features at the start of the span and their updates within it. No model is
    rebuilt, so an evaluation costs only its own reads, and all evaluations share a single pass.
    """
    points = list(evaluations)
    spark = split.spark
    holdout = split.holdout
    if not points:
        return learning_curve(split, [])
    log = log.filter(col("iteration") <= points[-1].iteration)
    n_reads = sum(len(point.reads) for point in points)
    n_read_tasks = blocks_for(spark, n_reads, MIN_READS_PER_TASK, max(1, n_reads))
    n_spans = max(n_read_tasks, math.ceil(log.count() / MAX_CHANGES_PER_TASK))
    spans = list(batched(points, math.ceil(len(points) / n_spans)))
    schedule_df = summary_frame(
        spark,
        [
            (k, p.iteration, p.kind, p.reads.start, len(p.reads))
            for k, span in enumerate(spans)
            for p in span
        ],
        "span int, iteration bigint, kind string, first_read bigint, n_reads bigint",
    )

    examples = split.examples.at([holdout]).select("position", "label", *ENTRY_LISTS)
    n_runs = math.ceil(
        examples.selectExpr("sum(size(feat_index) + 1)").first()[0]
        / MAX_ENTRIES_PER_TASK
    )
    run_expr = f"int((position - {holdout.start}L) DIV {math.ceil(len(holdout) / n_runs)}) AS run"
    run_features = examples.selectExpr(
        run_expr, "explode(feat_index) AS feature"
    ).distinct()
    history = _build_weight_history(
        weights, log, checkpoint(run_features), [span[0].iteration for span in spans]
    ).unionByName(
        schedule_df.selectExpr(
            "* EXCEPT (kind)", f"explode(sequence(0, {n_runs - 1})) AS run"
        ),
        allowMissingColumns=True,
    )
    replicated_examples = examples.selectExpr(
        "*", run_expr, f"explode(sequence(0, {len(spans) - 1})) AS span"
    )
    examples_by_task, history_by_task = (
        df.selectExpr(f"int(span * {n_runs} + run) AS task", "* EXCEPT (span, run)")
        .repartitionById(len(spans) * n_runs, "task")
        .groupBy("task")
        for df in (replicated_examples, history)
    )
    counts = (
        examples_by_task.cogroup(history_by_task)
        .applyInArrow(
            lambda task_examples, task_history: count_errors(
                task_examples, task_history, holdout
            ),
            ", ".join(f"{n} bigint" for n in COUNT_COLUMNS),
        )
        .unionByName(schedule_df.select("iteration", "kind"), allowMissingColumns=True)
        .groupBy("iteration")
        .agg(
            F.max("kind").alias("kind"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS[1:]),
        )
    )
    return checkpoint(with_error_pct(counts)).frame


def _build_weight_history(
    weights: DataFrame, log: DataFrame, held: Snapshot, span_starts: Sequence[int]
) -> DataFrame:
    """Return the `weight` at each span start and every subsequent `delta` for each (run, feature) in `held`."""
    runs_by_feature = held.frame.groupBy("feature").agg(
        collect_list("run").alias("runs")
    )
    updates = log.selectExpr(
        "feature",
        "iteration",
        "double(delta) AS delta",
        f"{_count_below_sql(span_starts)} AS due",
    )
    feature_window = Window.partitionBy("feature").orderBy("due")
    start_weights = (
        updates.unionByName(
            weights.selectExpr("feature", "weight", "0 AS due"),
            allowMissingColumns=True,
        )
        .groupBy("feature", "due")
        .agg(F.max("weight").alias("weight"), expr("coalesce(sum(delta), 0D) AS delta"))
        .join(runs_by_feature.hint("merge"), "feature")
        .withColumns(
            {
                "weight": coalesce(F.max("weight").over(feature_window), lit(1.0))
                + F.sum("delta").over(feature_window),
                "next_due": lead("due", 1, len(span_starts)).over(feature_window),
            }
        )
        .filter("due < next_due")
        .selectExpr(
            "feature", "runs", "weight", "explode(sequence(due, next_due - 1)) AS span"
        )
    )
    span_updates = updates.filter("due > 0").selectExpr(
        "* EXCEPT (due)", "due - 1 AS span"
    )
    history = start_weights.unionByName(
        lookup_join(span_updates, runs_by_feature, "feature", rows=held.rows),
        allowMissingColumns=True,
    )
    return history.selectExpr("* EXCEPT (runs)", "explode(runs) AS run")


def _count_below_sql(starts: Sequence[int], offset: int = 0) -> str:
    """Build a binary search SQL expression counting the `starts` (sorted ascending) less than `iteration`."""
    if not starts:
        return str(offset)
    mid = len(starts) // 2
    lower_sql = _count_below_sql(starts[:mid], offset)
    upper_sql = _count_below_sql(starts[mid + 1 :], offset + mid + 1)
    return f"if(iteration <= {starts[mid]}L, {lower_sql}, {upper_sql})"


def _evaluate(
    split: ShardSplit, evaluations: Sequence[Evaluation], models: Snapshot
) -> DataFrame:
    """Score each required example once, then aggregate errors weighted by its read count in each evaluation."""
    position_ranges = {
        position_range
        for point in evaluations
        for position_range in covered_ranges(split.holdout, point.reads)
    }
    examples = split.examples.at(list(position_ranges)).select(
        "position", "label", *ENTRY_LISTS
    )
    outcome_exprs = [
        f"{point.iteration}L, '{point.kind}', {read_count_sql(split.holdout, point.reads)}, "
        f"signum(margin_{k}) != label"
        for k, point in enumerate(evaluations)
    ]
    counts = (
        step_margins(examples, models, "position")
        .selectExpr(
            "label",
            f"stack({len(outcome_exprs)}, {', '.join(outcome_exprs)}) AS (iteration, kind, times, wrong)",
        )
        .groupBy("iteration", "kind")
        .agg(
            expr("sum(times) AS n"),
            expr("sum(if(label = 1, times, 0)) AS n_positive"),
            expr("sum(if(wrong, times, 0)) AS n_errors"),
        )
    )
    return with_error_pct(counts)
