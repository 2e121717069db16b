"""Commands must be able to read what other commands write."""

import re

import pyarrow.parquet as pq
import pytest

from fourfold.cli import main
from fourfold.jobs.updates import MODEL
from fourfold.queries.inputs import export_record_files
from fourfold.sources.store import Store
from fourfold.sources.tables import table_path
from fourfold.streaming.learning import ONLINE_MODEL
from tests.support import plain_learning as plain
from tests.support.checks import (
    assert_same_rows,
    read_stored_rows,
    collect_tuples,
    read_output_lines,
)


def run(*args):
    main([str(arg) for arg in args])


def columns(path, *names):
    return collect_tuples(pq.read_table(path, columns=list(names)))


@pytest.fixture(scope="module")
def shards(spark, odd_dir):
    return export_record_files(spark, odd_dir)


@pytest.fixture(scope="module")
def loaded(shards, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("loaded")
    run("load-records", shards, output_dir)
    return output_dir / "examples"


def test_example_ids_are_deterministic_and_follow_read_order(
    odd_dir, shards, loaded, tmp_path
):
    run("load-records", shards, tmp_path)
    first, second = (
        sorted(columns(path, "example_id", "file_id", "pos"))
        for path in (loaded, tmp_path / "examples")
    )
    assert first == second and len({row[0] for row in first}) == len(first)
    assert [row[1:] for row in first] == [
        example.order for example in plain.file_examples(odd_dir)
    ]


def test_load_train_score_and_continue_training(
    spark, odd_dir, shards, loaded, tmp_path
):
    examples = plain.file_examples(odd_dir)
    run(
        "train-sync",
        shards,
        tmp_path,
        "--iterations",
        2,
        "--batch-size",
        3,
        "--rate",
        0.01,
    )
    weights, _ = plain.run_sync_sgd(examples, 2, 3, 0.01)

    run("score", loaded, tmp_path / "weights", tmp_path)
    margins = [
        margin
        for _, margin in sorted(columns(tmp_path / "scores", "example_id", "margin"))
    ]
    assert margins == pytest.approx(
        [plain.margin(example, weights) for example in examples], abs=1e-12
    )

    run("store-model", tmp_path / "weights", tmp_path / "store")
    assert_same_rows(
        collect_tuples(
            Store(spark, tmp_path / "store").read(MODEL).select("feature", "weight")
        ),
        weights.items(),
    )

    run("train-further", loaded, tmp_path / "weights", 1, tmp_path / "further")
    batch_size = plain.one_pass_batch_size(plain.group_by_worker(examples), 1)
    batch = [
        example
        for queue in plain.group_by_worker(examples)
        for example in plain.take_cyclic(queue, 0, batch_size)
    ]
    plain.apply_sgd_step(weights, batch, min(0.01, 0.2 / batch_size))
    assert_same_rows(
        columns(tmp_path / "further/weights", "feature", "weight"), weights.items()
    )


def test_loaded_examples_can_be_streamed_into_training(
    spark, odd_dir, loaded, tmp_path
):
    run("stream-training", loaded, tmp_path)
    features = {
        feature
        for example in plain.training(plain.file_examples(odd_dir))
        for feature, _ in example.entries
    }
    assert {
        row.feature for row in Store(spark, tmp_path).read(ONLINE_MODEL).collect()
    } == features


@pytest.mark.parametrize("command", ["train-ridge", "train-lasso"])
def test_regularized_model_report_and_scores_default_missing_weights_to_zero(
    odd_dir, loaded, tmp_path, command
):
    examples = plain.file_examples(odd_dir)
    run(command, loaded, 0.01, tmp_path)
    run("score", loaded, tmp_path / "weights", tmp_path, "--absent-weight", 0)
    zero_weights = {
        feature: 0.0 for example in examples for feature, _ in example.entries
    }
    weights = zero_weights | dict(columns(tmp_path / "weights", "feature", "weight"))
    holdout = plain.holdout(examples)

    (report,) = read_output_lines(tmp_path / "report")
    assert re.match(
        rf"{plain.count_errors(holdout, weights)} errors in {len(holdout)} hold-out examples",
        report,
    )
    margins = [
        margin
        for _, margin in sorted(columns(tmp_path / "scores", "example_id", "margin"))
    ]
    assert margins == pytest.approx(
        [plain.margin(example, weights) for example in examples]
    )


def test_score_quarantines_invalid_examples(spark, odd_dir, tmp_path):
    run(
        "score",
        table_path(odd_dir, "sparse_examples"),
        table_path(odd_dir, "model_weights"),
        tmp_path,
    )
    rows = read_stored_rows(odd_dir, "sparse_examples")
    invalid_ids = [
        (row["example_id"],)
        for row in rows
        if not plain.is_valid(1, row["feat_index"], row["feat_value"])
    ]
    assert invalid_ids and sorted(
        columns(tmp_path / "quarantine/examples", "example_id")
    ) == sorted(invalid_ids)
    assert pq.read_table(tmp_path / "scores").num_rows == len(rows) - len(invalid_ids)


def test_missing_or_null_key_fails_the_run(spark, odd_dir, loaded, tmp_path):
    examples = spark.read.parquet(str(loaded))
    weights_path = table_path(odd_dir, "model_weights")
    examples.drop("example_id").write.parquet(str(tmp_path / "missing"))
    examples.selectExpr(
        "* EXCEPT (example_id)", "bigint(NULL) AS example_id"
    ).write.parquet(str(tmp_path / "null"))
    with pytest.raises(SystemExit, match="lacks the required columns example_id"):
        run("score", tmp_path / "missing", weights_path, tmp_path / "out")
    with pytest.raises(SystemExit, match="lacks the required columns logged_at"):
        run("stream-errors", loaded, weights_path, tmp_path / "out")
    with pytest.raises(Exception, match="has no example_id"):
        run("score", tmp_path / "null", weights_path, tmp_path / "out")
    assert not (tmp_path / "out/scores").exists()
