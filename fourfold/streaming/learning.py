"""Streaming jobs for model updates, error monitoring and online training."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fourfold.jobs.updates import apply_update_log, store_model
from fourfold.operators.learning.asynchronous import LaneConfig, online_updates
from fourfold.operators.learning.examples import (
    ENTRY_LISTS,
    feature_support,
    invalid_examples,
    training_shards,
    valid_examples,
)
from fourfold.operators.learning.metrics import error_counts
from fourfold.operators.learning.model import SUM_OF_CHANGES, load_model, weights_for
from fourfold.operators.learning.scoring import sparse_margins
from fourfold.plans.lineage import checkpoint
from fourfold.sources.store import Store, Table
from fourfold.sources.tables import SCHEMAS
from fourfold.streaming.batches import for_each_batch

# Updates from parallel SGD lanes are averaged, so each uses a higher learning rate than a single learner would.
ONLINE_LEARNING_RATE = 0.05

INVALID_EXAMPLES = Table("quarantine", f"{SCHEMAS['sparse_examples']}, status string")
ONLINE_MODEL = Table(
    "model",
    "feature bigint, n_examples bigint, weight double",
    key=("feature",),
    merge=("sum(n_examples) AS n_examples", SUM_OF_CHANGES),
)
HOURLY_ERRORS = Table(
    "hourly_errors",
    "logged_on date, logged_hour int, n bigint, n_errors bigint",
    key=("logged_on", "logged_hour"),
    merge=("sum(n) AS n", "sum(n_errors) AS n_errors"),
)


def maintain_model(
    log: DataFrame, weights: DataFrame, store: Store
) -> DataStreamWriter:
    """Initialize the stored `MODEL` from `weights` and apply each incoming update exactly once."""
    store_model(weights, store)
    return for_each_batch(log, store, apply_update_log)


def monitor_errors(
    examples: DataFrame, weights: DataFrame, store: Store
) -> DataStreamWriter:
    """Score incoming examples with fixed `weights` and aggregate error counts by event-time hour."""
    model = load_model(weights)

    def commit_batch(batch_df: DataFrame, target_store: Store, tag: str) -> None:
        examples_with_hour = valid_examples(
            batch_df.filter("logged_at IS NOT NULL")
        ).selectExpr(
            "date(logged_at) AS logged_on",
            "hour(logged_at) AS logged_hour",
            "example_id",
            "label",
            *ENTRY_LISTS,
        )
        hourly_counts = error_counts(
            sparse_margins(examples_with_hour, model), *HOURLY_ERRORS.key
        )
        target_store.commit(
            tag,
            upsert={
                HOURLY_ERRORS: hourly_counts,
                INVALID_EXAMPLES: invalid_examples(batch_df),
            },
        )

    return for_each_batch(examples, store, commit_batch)


def train_online(
    examples: DataFrame,
    store: Store,
    rate: float = ONLINE_LEARNING_RATE,
    lanes_per_worker: int = 1,
) -> DataStreamWriter:
    """Update `ONLINE_MODEL` with one SGD pass over each micro-batch's training examples.

    Each micro-batch shuffles and writes only the weights of the features it contains.
    """
    lane_config = LaneConfig(lanes_per_worker, "mean", rate)

    def commit_batch(batch_df: DataFrame, target_store: Store, tag: str) -> None:
        train_df = checkpoint(
            valid_examples(training_shards(batch_df)).select(
                "example_id", "label", *ENTRY_LISTS
            )
        ).frame
        model = load_model(
            ONLINE_MODEL.fold(
                weights_for(train_df, target_store.read(ONLINE_MODEL, folded=False))
            )
        )
        deltas = online_updates(train_df, model, "example_id", lane_config)
        changes = feature_support(train_df).join(
            deltas.selectExpr("feature", "1 + delta AS weight"), "feature"
        )
        target_store.commit(
            tag,
            upsert={
                ONLINE_MODEL: changes,
                INVALID_EXAMPLES: invalid_examples(batch_df),
            },
        )

    return for_each_batch(examples, store, commit_batch)
