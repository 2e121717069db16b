"""Jobs that process the log of sparse weight updates sent by workers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fourfold.operators.learning.curves import replay_curve
from fourfold.operators.learning.examples import holdout_shard, valid_examples
from fourfold.operators.learning.model import (
    SUM_OF_CHANGES,
    is_valid_update,
    repair_weights,
    valid_updates,
)
from fourfold.operators.learning.splits import split_shards
from fourfold.plans.lineage import checkpoint
from fourfold.sources.error_log import append_error_log
from fourfold.sources.outputs import OutputPublisher
from fourfold.sources.store import Store, Table
from fourfold.sources.tables import SCHEMAS

MODEL = Table(
    "model",
    "feature bigint, weight double, n_updates bigint, last_iteration bigint",
    key=("feature",),
    merge=(
        SUM_OF_CHANGES,
        "sum(n_updates) AS n_updates",
        "max(last_iteration) AS last_iteration",
    ),
)
SEEN_UPDATES = Table("seen_updates", "update_id bigint")
INVALID_UPDATES = Table("quarantine", SCHEMAS["weight_updates"])


def store_model(weights: DataFrame, store: Store) -> None:
    """Initialize the store's model from saved weights, unless it is already initialized."""
    model = repair_weights(weights).selectExpr(
        "*", "0L AS n_updates", "bigint(NULL) AS last_iteration"
    )
    store.start({MODEL: model})


def apply_update_log(log: DataFrame, store: Store, batch: str) -> None:
    """Apply an update log to the stored model, processing each `update_id` exactly once.

    Only features present in the log are written, and the model is not read. Update ids are committed
    atomically with the weights, so duplicates in this `batch` or any later one are ignored.
    """
    if store.has(batch):
        return
    # Ids mostly increase over time, so a range filter lets the scan skip nearly all older files.
    min_id, max_id = log.agg(F.min("update_id"), F.max("update_id")).first()
    seen_ids = store.read(SEEN_UPDATES).filter(col("update_id").between(min_id, max_id))
    new_updates = checkpoint(log.distinct().join(seen_ids, "update_id", "anti")).frame
    weight_changes = (
        new_updates.filter(is_valid_update())
        .groupBy("feature")
        .agg(
            expr("1 + sum(delta) AS weight"),
            expr("count(*) AS n_updates"),
            expr("max(iteration) AS last_iteration"),
        )
    )
    invalid_updates = new_updates.filter(~is_valid_update())
    store.commit(
        batch,
        upsert={
            MODEL: weight_changes,
            SEEN_UPDATES: new_updates,
            INVALID_UPDATES: invalid_updates,
        },
    )


def replay_training(
    examples: DataFrame,
    weights: DataFrame,
    log: DataFrame,
    output: OutputPublisher,
    small_every: int = 100,
    full_every: int = 100_000,
) -> DataFrame:
    """Rebuild the learning curve of the run that produced `log`, and append it to `logs`."""
    split = split_shards(valid_examples(holdout_shard(examples)))
    curve = replay_curve(
        split, repair_weights(weights), valid_updates(log), small_every, full_every
    )
    append_error_log(curve, output.path("logs"))
    return curve
