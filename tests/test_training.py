"""Test trainers against reference implementations when deterministic, and against invariants otherwise."""

import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from fourfold.operators.learning import curves, lasso, synchronous
from fourfold.operators.learning.asynchronous import (
    LaneConfig,
    train_async_sgd,
    train_stale_sgd,
)
from fourfold.operators.learning.lasso import fit_lasso
from fourfold.operators.learning.model import load_model
from fourfold.operators.learning.ridge import fit_ridge
from fourfold.operators.learning.scoring import with_margin
from fourfold.operators.learning.splits import split_shards
from fourfold.operators.learning.synchronous import train_sync_sgd
from fourfold.queries import learning, primitives, streams
from fourfold.queries.inputs import stored_examples, stored_model
from tests.support import plain_learning as plain
from tests.support.checks import (
    assert_same_rows,
    get_executed_plan,
    settings,
    fail_on_nth_call,
    collect_tuples,
)

SCHEMA = "example_id long, shard int, label long, feat_index array<long>, feat_value array<float>"


def test_sync_step_sums_worker_updates(spark):
    rows = [(1, 0, 1, [0, 2], [1.0, 2.0]), (2, 5, -1, [1, 2], [1.0, 1.0])]
    weights_df = train_sync_sgd(
        split_shards(spark.createDataFrame(rows, SCHEMA)), steps=1
    ).frame
    assert_same_rows(
        collect_tuples(weights_df),
        [(0, 1.000474259), (1, 0.991192029), (2, 0.992140547)],
    )


def test_stale_sgd_single_worker_applies_updates_sequentially(spark):
    rows = [(1, 0, 1, [0, 2], [1.0, 2.0]), (2, 0, -1, [1, 2], [1.0, 1.0])]
    weights_df = train_stale_sgd(
        split_shards(spark.createDataFrame(rows, SCHEMA)), 1, 2
    ).frame
    assert_same_rows(
        collect_tuples(weights_df),
        [(0, 1.000474259), (1, 0.991191034), (2, 0.992139551)],
    )


def test_sync_sgd_job(spark, data_dir):
    examples = plain.file_examples(data_dir)
    batch_size = plain.one_pass_batch_size(plain.group_by_worker(examples), 20)
    _, curve = plain.run_sync_sgd(examples, 20, batch_size, min(0.01, 0.2 / batch_size))
    assert_same_rows(collect_tuples(learning.sync_sgd_job(spark, data_dir)), curve)


@pytest.mark.parametrize("batch_size", [1, 3])
def test_sync_sgd_matches_reference_for_small_batches(
    spark, odd_dir, monkeypatch, batch_size
):
    monkeypatch.setattr(synchronous, "STEPS_PER_WORKING_SET", 8)
    trained = train_sync_sgd(
        split_shards(stored_examples(spark, odd_dir)), 20, batch_size
    )
    examples = plain.training(plain.table_examples(odd_dir))
    assert_same_rows(
        collect_tuples(trained.frame),
        plain.run_sync_sgd(examples, 20, batch_size, 0.01)[0].items(),
    )


def test_sync_step_receives_only_working_set_weights(spark, monkeypatch):
    monkeypatch.setattr(synchronous, "STEPS_PER_WORKING_SET", 2)
    split = split_shards(
        spark.createDataFrame([(k, 0, 1, [k], [1.0]) for k in range(4)], SCHEMA)
    )
    large_model = load_model(
        spark.range(100_000).selectExpr("id AS feature", "0D AS weight")
    )
    step_calls = fail_on_nth_call(monkeypatch, synchronous, "sync_step", 0)
    trained = synchronous.sync_steps(split, large_model, range(4), 1, 0.01)
    assert [model.rows for _, model, *_ in step_calls] == [
        2,
        2,
        2,
        2,
    ] and trained.rows == 100_000
    assert_same_rows(
        collect_tuples(trained.frame.filter("weight != 0")),
        [(k, 0.005) for k in range(4)],
    )


def test_async_sgd_with_one_local_step_matches_sync_sgd(spark, odd_dir):
    split = split_shards(stored_examples(spark, odd_dir))
    async_model = train_async_sgd(split, merges=3, local_steps=1)
    assert_same_rows(
        collect_tuples(async_model.frame),
        collect_tuples(train_sync_sgd(split, 3).frame),
    )


def test_with_margin_uses_single_file_scan(spark, odd_dir):
    scored_df = with_margin(
        stored_examples(spark, odd_dir), stored_model(spark, odd_dir)
    )
    assert get_executed_plan(scored_df).count("FileScan") == 1


def test_error_rate_starts_at_offset_and_wraps_around(spark, odd_dir):
    holdout = plain.holdout(plain.table_examples(odd_dir))
    weights = plain.read_stored_weights(odd_dir)
    split = split_shards(stored_examples(spark, odd_dir))
    model = stored_model(spark, odd_dir)
    n = len(holdout) + 1
    actual = [
        curves.error_rate(split, model, n, offset).first().n_errors
        for offset in range(len(holdout))
    ]
    assert actual == [
        plain.count_errors(plain.take_cyclic(holdout, offset, n), weights)
        for offset in range(len(holdout))
    ]
    assert len(set(actual)) > 1


def test_async_error_curve_job(spark, data_dir):
    examples = plain.file_examples(data_dir)
    holdout = plain.holdout(examples)
    last_step = 2 * max(map(len, plain.group_by_worker(examples)), default=0) - 1
    small_evals = (
        [
            (step, "small", plain.take_cyclic(holdout, 10_000 * k, 10_000))
            for k, step in enumerate(range(50, last_step, 50))
        ]
        if holdout
        else []
    )
    expected = [
        (step, kind, len(eval_set), sum(example.label == 1 for example in eval_set))
        for step, kind, eval_set in [*small_evals, (last_step, "full", holdout)]
        if eval_set
    ]
    rows = sorted(collect_tuples(learning.async_error_curve_job(spark, data_dir)))
    assert [row[:4] for row in rows] == expected
    assert all(
        error_pct == pytest.approx(100 * errors / n)
        for _, _, n, _, errors, error_pct in rows
    )


def test_async_error_rate_is_within_tolerance_of_single_worker_baseline(
    spark, data_root
):
    examples = plain.file_examples(f"{data_root}/sf0.1")
    curve = sorted(
        learning.async_error_curve_job(spark, f"{data_root}/sf0.1").collect()
    )
    queue = plain.group_by_worker(examples)[0]
    holdout = plain.holdout(examples)
    weights = {}
    offset = 0
    assert curve[-1].iteration >= 5000
    for i, point in enumerate(curve):
        for example in plain.take_cyclic(queue, offset, point.iteration + 1 - offset):
            plain.apply_sgd_step(weights, [example], 0.01)
        offset = point.iteration + 1
        if point.iteration >= 5000:
            eval_set = (
                holdout
                if point.kind == "full"
                else plain.take_cyclic(holdout, 10_000 * i, 10_000)
            )
            assert (
                point.error_pct
                <= 100 * plain.count_errors(eval_set, weights) / len(eval_set) + 3
            )


def test_train_and_score_job(spark, data_dir):
    examples = plain.file_examples(data_dir)
    batch_size = plain.one_pass_batch_size(plain.group_by_worker(examples), 20)
    weights, _ = plain.run_sync_sgd(
        plain.training(examples), 20, batch_size, min(0.01, 0.2 / batch_size)
    )
    margins = [(example, float(plain.margin(example, weights))) for example in examples]
    expected = [
        (*e.order, e.shard, e.label, z, int(np.sign(z)), z * e.label <= 0)
        for e, z in margins
    ]
    assert_same_rows(
        collect_tuples(learning.train_and_score_job(spark, data_dir)), expected
    )


def test_stale_sgd_weights(spark, data_dir):
    queues = plain.group_by_worker(plain.table_examples(data_dir))
    batch_size, global_weights = plain.one_pass_batch_size(queues, 5), {}
    for merge_round in range(5):
        replicas = [dict(global_weights) for _ in queues]
        for queue, replica in zip(queues, replicas, strict=True):
            for example in plain.take_cyclic(
                queue, merge_round * batch_size, batch_size
            ):
                plain.apply_sgd_step(replica, [example], 0.01)
        features = set().union(*replicas)
        global_weights = {
            f: statistics.fmean(replica.get(f, 1.0) for replica in replicas)
            for f in features
        }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            collect_tuples(learning.stale_sgd_weights(spark, data_dir)),
            global_weights.items(),
        )


def test_daily_training_backtest(spark, data_dir):
    examples_by_date = defaultdict(list)
    for example in plain.training(plain.table_examples(data_dir)):
        if example.logged_at:
            examples_by_date[example.logged_at.date()].append(example)
    frozen_weights = plain.read_stored_weights(data_dir)
    weights, expected = dict(frozen_weights), []
    for date, batch in sorted(examples_by_date.items()):
        errors = plain.count_errors(batch, weights), plain.count_errors(
            batch, frozen_weights
        )
        expected.append((date, len(batch), *errors))
        plain.apply_sgd_step(weights, batch, min(0.01, 1 / len(batch)))
    assert_same_rows(
        collect_tuples(learning.daily_training_backtest(spark, data_dir)), expected
    )


def test_async_sgd_job_keeps_weights_within_update_bounds(spark, data_dir):
    update_bounds = defaultdict(list)
    for example in plain.training(plain.file_examples(data_dir)):
        for feature, value in example.entries:
            update_bounds[feature].append(0.01 * example.label * value)
    rows = collect_tuples(learning.async_sgd_job(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (f, len(bounds)) for f, bounds in update_bounds.items()
    )
    for feature, _, weight in rows:
        min_delta = sum(min(bound, 0) for bound in update_bounds[feature])
        max_delta = sum(max(bound, 0) for bound in update_bounds[feature])
        assert min_delta - 1e-12 <= weight - 1 <= max_delta + 1e-12


@pytest.mark.parametrize(
    ("lanes_per_worker", "merge", "partitions"),
    [(1, "mean", 8), (3, "mean", 4), (3, "mean", 200), (2, "sum", 3)],
)
def test_async_sgd_reads_each_example_once_for_any_partitioning(
    spark, odd_dir, lanes_per_worker, merge, partitions
):
    queues = plain.group_by_worker(plain.table_examples(odd_dir))
    batch_size, weights, merge_fn = (
        plain.one_pass_batch_size(queues, 3),
        {},
        {"mean": statistics.fmean, "sum": sum}[merge],
    )
    for offset in range(0, 3 * batch_size, batch_size):
        deltas = defaultdict(list)
        for queue in queues:
            indexed_batch = list(enumerate(queue))[offset : offset + batch_size]
            for lane in range(lanes_per_worker):
                examples = [e for k, e in indexed_batch if k % lanes_per_worker == lane]
                replica = dict(weights)
                for example in examples:
                    plain.apply_sgd_step(replica, [example], 0.01)
                for feature in {f for example in examples for f, _ in example.entries}:
                    deltas[feature].append(replica[feature] - weights.get(feature, 1.0))
        weights |= {f: weights.get(f, 1.0) + merge_fn(d) for f, d in deltas.items()}
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        split = split_shards(stored_examples(spark, odd_dir))
        trained = train_async_sgd(
            split, 3, batch_size, LaneConfig(lanes_per_worker, merge), wrap=False
        )
    assert_same_rows(collect_tuples(trained.frame), weights.items())


def test_async_sgd_with_many_local_steps_is_independent_of_partition_count(
    spark, data_root
):
    split = split_shards(stored_examples(spark, f"{data_root}/sf0.01"))
    results = []
    for partitions in ("4", "200"):
        with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            results.append(
                collect_tuples(
                    train_async_sgd(split, 1, 45_000, LaneConfig(merge="mean")).frame
                )
            )
    assert_same_rows(*results)


def test_stream_online_sgd_counts_every_training_example(spark, data_dir):
    rows = collect_tuples(streams.stream_online_sgd(spark, data_dir))
    assert sorted(row[:2] for row in rows) == _count_feature_support(
        plain.table_examples(data_dir)
    )
    assert np.isfinite([row[2] for row in rows]).all()


@pytest.mark.parametrize(
    ("query", "read"),
    [
        (learning.async_sgd_job, plain.file_examples),
        (primitives.train_async_sgd, plain.table_examples),
        (streams.stream_online_sgd, plain.table_examples),
    ],
)
def test_async_and_online_sgd_reduce_holdout_error(spark, data_root, query, read):
    data_dir = f"{data_root}/sf0.1"
    weights = dict(collect_tuples(query(spark, data_dir).select("feature", "weight")))
    holdout = plain.holdout(read(data_dir))
    assert plain.count_errors(holdout, weights) <= 0.6 * plain.count_errors(holdout, {})
    negative_median, positive_median = (
        statistics.median(plain.margin(e, weights) for e in holdout if e.label == label)
        for label in (-1, 1)
    )
    assert positive_median > negative_median


def test_sync_async_time_to_error(spark, data_dir):
    examples = plain.table_examples(data_dir)
    rows = {
        row.trainer: row
        for row in learning.sync_async_time_to_error(spark, data_dir).collect()
    }
    assert set(rows) == (
        {"synchronous", "asynchronous"} if plain.holdout(examples) else set()
    )
    for row in rows.values():
        assert (
            0
            < row.seconds_to_target
            <= row.n_steps * row.mean_step_seconds * (1 + 1e-9)
        )
    if rows:
        row = rows["synchronous"]
        batch_size = plain.one_pass_batch_size(
            plain.group_by_worker(examples), row.n_steps
        )
        _, curve = plain.run_sync_sgd(
            examples, row.n_steps, batch_size, min(0.01, 0.2 / batch_size), 1
        )
        steps_at_target = [
            point[0] for point in curve if point[-1] <= row.target_error_pct + 1e-9
        ]
        assert (row.steps_to_target, row.final_error_pct) == pytest.approx(
            (steps_at_target[0], curve[-1][-1])
        )


@pytest.mark.parametrize(
    ("query", "absolute", "squared"),
    [
        (learning.ridge_logistic_model, 0.0, 0.0005),
        (learning.sparse_logistic_model, 0.001, 0.0),
    ],
)
def test_regularized_models_converge_to_optimum(
    spark, data_dir, query, absolute, squared
):
    examples = plain.table_examples(data_dir)
    rows = sorted(collect_tuples(query(spark, data_dir)))
    assert [row[:2] for row in rows] == _count_feature_support(examples)
    if rows:
        _assert_near_optimum(plain.training(examples), rows, absolute, squared)


@pytest.mark.parametrize(
    ("fit", "absolute", "squared"), [(fit_ridge, 0.0, 0.0005), (fit_lasso, 0.001, 0.0)]
)
@pytest.mark.parametrize("label", [-1, 1])
def test_fit_handles_constant_feature_and_single_class(
    spark, fit, absolute, squared, label
):
    df = spark.createDataFrame([(k, 0, label, [7], [1.0]) for k in range(3)], SCHEMA)
    examples = [plain.Example(0, k, label, [(7, 1.0)], None) for k in range(3)]
    _assert_near_optimum(
        examples, collect_tuples(fit(df, absolute + squared)), absolute, squared
    )


def test_lasso_raises_on_non_convergence(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(lasso, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_lasso(stored_examples(spark, odd_dir), 0.001)


def _count_feature_support(examples):
    features = (
        feature for e in plain.training(examples) for feature in dict(e.entries)
    )
    return sorted(Counter(features).items())


def _assert_near_optimum(examples, rows, l1, l2):
    """Compare the fit with an accelerated proximal gradient (FISTA) solution using provably stable step sizes."""
    feature_to_col = {row[0]: k for k, row in enumerate(rows)}
    coo_entries = [
        (k, feature_to_col[f], e.label * x)
        for k, e in enumerate(examples)
        for f, x in e.entries
    ]
    row_idx, col_idx, values = map(np.array, zip(*coo_entries, strict=True))
    m = len(examples)

    def signed_margins(weights):
        return np.bincount(row_idx, weights[col_idx] * values, m)

    def objective(weights):
        penalty = l1 * np.abs(weights).sum() + l2 * weights @ weights
        return np.logaddexp(0, -signed_margins(weights)).mean() + penalty

    row_l1_norms = np.bincount(row_idx, np.abs(values), m)
    lipschitz = (
        np.bincount(col_idx, np.abs(values) * row_l1_norms[row_idx]) / (4 * m)
        + 2 * l2
        + 1e-12
    )
    reference_weights = lookahead = np.zeros(len(feature_to_col))
    for k in range(3000):
        residuals = np.exp(-np.logaddexp(0, signed_margins(lookahead)))
        updated = (
            lookahead
            - (
                2 * l2 * lookahead
                - np.bincount(col_idx, residuals[row_idx] * values) / m
            )
            / lipschitz
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - l1 / lipschitz, 0)
        reference_weights, lookahead = updated, updated + k / (k + 3) * (
            updated - reference_weights
        )

    fitted_weights = np.array([row[2] for row in rows])
    assert objective(fitted_weights) <= 1.01 * objective(reference_weights)
    assert not fitted_weights[np.bincount(col_idx, np.abs(values)) < l1 * m].any()
