"""Queries on sparse examples and logistic regression models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fourfold.jobs import training, updates
from fourfold.jobs.examples import load_records, score, validate
from fourfold.operators.learning import (
    examples,
    experiments,
    metrics,
    model,
    scoring,
    splits,
)
from fourfold.operators.learning.asynchronous import train_stale_sgd
from fourfold.operators.learning.examples import (
    ENTRY_LISTS,
    HOLDOUT_SHARD,
    holdout_shard,
    training_shards,
)
from fourfold.plans.lineage import scratch_path
from fourfold.queries.inputs import (
    export_record_files,
    scratch_output,
    scratch_store,
    read_repartitioned_table,
    stored_examples,
    stored_model,
)
from fourfold.sources.records import audit_files, decode_records, read_records
from fourfold.sources.tables import read_with_table_schema, read_table


def load_example_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the record files into an example table and summarize each loaded example."""
    files = read_repartitioned_table(spark, data_dir, "example_files").select(
        "file_id", "shard", "content"
    )
    return load_records(
        decode_records(files), scratch_output(spark, "examples")
    ).selectExpr(
        "file_id",
        "pos",
        "shard",
        "label",
        "bigint(size(feat_index)) AS n_entries",
        "array_join(feat_index, ',') AS indices",
        "aggregate(feat_value, 0D, (total, value) -> total + value) AS value_sum",
    )


def audit_example_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's end-of-file status and its counts of corrupt, invalid and valid records."""
    return audit_files(read_repartitioned_table(spark, data_dir, "example_files"))


def validate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the decoded examples, marking each as valid or giving its rejection reason."""
    raw_examples = read_table(spark, data_dir, "sparse_examples")
    return validate(raw_examples, scratch_output(spark, "examples")).select(
        "example_id", "shard", "status"
    )


def split_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid example a split, a worker and a position in the read order."""
    valid = stored_examples(spark, data_dir).select("example_id", "shard")
    assigned = splits.split_shards(valid).assignments()
    unused = valid.filter(~col("shard").between(0, HOLDOUT_SHARD))
    return assigned.unionByName(unused, allowMissingColumns=True).selectExpr(
        "example_id",
        "CASE WHEN seq IS NULL THEN 'unused' WHEN worker IS NULL THEN 'holdout' ELSE 'train' END"
        " AS split",
        "worker",
        "seq",
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's training and holdout support, and whether it has a stored weight."""
    weights = model.finite_weights(read_table(spark, data_dir, "model_weights"))
    return examples.feature_profile(stored_examples(spark, data_dir), weights)


def score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's margin, prediction and error flag for every scorable example."""
    raw_examples = read_table(spark, data_dir, "sparse_examples")
    return score(
        raw_examples,
        read_table(spark, data_dir, "model_weights"),
        scratch_output(spark, "scores"),
    )


def logistic_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training example's gradient descent update to the stored model."""
    train_examples = training_shards(stored_examples(spark, data_dir))
    return scoring.logistic_updates(train_examples, stored_model(spark, data_dir))


def error_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's error counts and log loss per shard."""
    margins = _compute_margins(stored_examples(spark, data_dir), data_dir)
    return metrics.error_breakdown(margins, "shard")


def holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's exact ROC AUC on the holdout set."""
    holdout = holdout_shard(stored_examples(spark, data_dir))
    return metrics.area_under_curve(_compute_margins(holdout, data_dir))


def holdout_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored model's probabilities with observed holdout positive rates in ten bins."""
    holdout = holdout_shard(stored_examples(spark, data_dir))
    return metrics.calibration(_compute_margins(holdout, data_dir))


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the stored model's margins for each class."""
    margins = _compute_margins(stored_examples(spark, data_dir), data_dir)
    return metrics.margin_percentiles(margins, (1, 5, 25, 50, 75, 95, 99))


def sampled_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's error on a repeatable random sample of 10,000 hold-out examples."""
    holdout = holdout_shard(stored_examples(spark, data_dir))
    n_holdout = holdout.count()
    sample = metrics.draw_sample(holdout, "example_id", 10_000, n_holdout)
    errors = metrics.error_rate(_compute_margins(sample, data_dir))
    return errors.selectExpr(
        f"{n_holdout}L AS n_holdout", "n AS n_sampled", "error_pct"
    )


def sum_weight_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the workers' logged updates by iteration and feature."""
    update_log = read_table(spark, data_dir, "weight_updates")
    return model.updates_per_iteration(model.valid_updates(update_log))


def apply_weight_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each logged update to the stored model exactly once and return the weights."""
    store = scratch_store(spark, "model")
    updates.store_model(read_table(spark, data_dir, "model_weights"), store)
    updates.apply_update_log(
        read_table(spark, data_dir, "weight_updates"), store, "log"
    )
    return store.read(updates.MODEL).select("feature", "weight", "n_updates")


def replay_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged training run and report the holdout error every 100 iterations."""
    return updates.replay_training(
        read_table(spark, data_dir, "sparse_examples"),
        read_table(spark, data_dir, "model_weights"),
        read_table(spark, data_dir, "weight_updates"),
        scratch_output(spark, "replay"),
    ).drop("n_positive")


def sync_sgd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 20 synchronous SGD iterations on the record files and report the holdout error after each."""
    records_dir = export_record_files(spark, data_dir)
    curve = training.train_synchronously(
        spark, records_dir, scratch_path(spark, "training"), iterations=20
    )
    return curve.drop("n_positive")


def async_sgd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights after one epoch of asynchronous SGD (stale weight reads) on the record files."""
    records_dir = export_record_files(spark, data_dir)
    return training.train_asynchronously(
        spark, records_dir, scratch_path(spark, "training")
    )


def async_error_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two asynchronous SGD epochs on the record files and report the holdout error every 50 iterations."""
    output = scratch_output(spark, "training")
    training.train_asynchronously(
        spark,
        export_record_files(spark, data_dir),
        output.folder.path,
        passes=2,
        small_every=50,
        full_every=100_000,
    )
    return spark.read.parquet(output.path("curve"))


def train_and_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the record files, train on the loaded table, and score that table with the saved model."""
    output = scratch_output(spark, "scoring")
    loaded = load_records(
        read_records(spark, export_record_files(spark, data_dir)), output
    )
    saved_examples = read_with_table_schema(
        spark, output.path("examples"), "sparse_examples", optional=["logged_at"]
    )
    training.continue_training(
        saved_examples, model.init_model(spark).frame, 20, output
    )
    scores = score(
        saved_examples,
        read_with_table_schema(spark, output.path("weights"), "model_weights"),
        output,
    )
    return (
        loaded.select("example_id", "file_id", "pos", "shard", "label")
        .join(scores, "example_id")
        .drop("example_id")
    )


def sync_sgd_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the stored model and run ten synchronous SGD steps on the decoded examples."""
    return training.continue_training(
        read_table(spark, data_dir, "sparse_examples"),
        read_table(spark, data_dir, "model_weights"),
        steps=10,
        output=scratch_output(spark, "training"),
    )


def stale_sgd_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights after local SGD on each worker with five rounds of model averaging."""
    split = splits.split_shards(training_shards(stored_examples(spark, data_dir)))
    return train_stale_sgd(split, merges=5, local_steps=split.batch_size_for(5)).frame


def learning_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout error and log loss across four learning rates and flag the best one."""
    split = splits.split_shards(stored_examples(spark, data_dir))
    return experiments.learning_rate_sweep(split, rates=(0.01, 0.1, 1.0, 3.0), steps=10)


def cross_validated_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validation errors and log loss, using each worker's shards as one fold."""
    return experiments.cross_validate(
        stored_examples(spark, data_dir), steps=10, rate=2.0
    )


def daily_training_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily retraining, comparing each day's errors with those of the frozen stored model."""
    return experiments.daily_backtest(
        stored_examples(spark, data_dir), stored_model(spark, data_dir)
    )


def sync_async_time_to_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each trainer's mean step time and its time to the lowest holdout error that both reach."""
    return experiments.time_to_error(
        splits.split_shards(stored_examples(spark, data_dir)), steps=8
    )


def ridge_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression with an L2 penalty of 0.0005 to within 1% of the optimal objective."""
    raw_examples = read_table(spark, data_dir, "sparse_examples")
    return training.train_ridge(raw_examples, 0.0005, scratch_output(spark, "ridge"))


def sparse_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression with an L1 penalty of 0.001; most weights are exactly zero."""
    raw_examples = read_table(spark, data_dir, "sparse_examples")
    return training.train_lasso(raw_examples, 0.001, scratch_output(spark, "lasso"))


def _compute_margins(rows: DataFrame, data_dir: str) -> DataFrame:
    scoring_input = rows.select("example_id", "shard", "label", *ENTRY_LISTS)
    return scoring.sparse_margins(
        scoring_input, stored_model(rows.sparkSession, data_dir)
    )
