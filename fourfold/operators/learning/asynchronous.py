"""Asynchronous SGD with stale reads: workers update on one example at a time and merge periodically.

Spark has no shared mutable weights, so staleness is bounded. Each worker assigns its examples
round-robin to one or more *lanes*, which are local model replicas. Between merges, each lane runs SGD
independently from the same shared weights. The lane count and the merge rule affect the result; the
number of tasks that run the lanes affects only speed.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fourfold.kernels.descent import descend_in_order
from fourfold.operators.learning.examples import ENTRY_LISTS, N_WORKERS
from fourfold.operators.learning.model import apply_updates, init_model
from fourfold.operators.learning.scoring import LEARNING_RATE, with_margin
from fourfold.operators.learning.splits import ShardSplit, step_read_range
from fourfold.plans.joins import lookup_join
from fourfold.plans.lineage import Snapshot, checkpoint
from fourfold.plans.sizing import partitions_for

# SQL divisor applied to a feature's summed lane deltas under each merge rule.
MERGE_DIVISORS = {"sum": "1", "mean": "sum(n_lanes)"}


@dataclass(frozen=True)
class LaneConfig:
    """The number of lanes per worker, their learning rate, and the rule for merging their weight deltas.

    'sum' applies every update in full and suits short merge intervals. Over long intervals all
    lanes make the same correction, and their sum overshoots. 'mean' averages each feature over the
    lanes that saw it (after Zinkevich et al., "Parallelized Stochastic Gradient Descent", 2010).
    """

    per_worker: int = 1
    merge: str = "sum"
    rate: float = LEARNING_RATE

    def __post_init__(self):
        if self.per_worker < 1 or self.merge not in MERGE_DIVISORS:
            raise ValueError(
                f"a worker needs a lane or more, and a merge rule of {list(MERGE_DIVISORS)}"
            )

    def run(self, scored: DataFrame) -> DataFrame:
        """Run `descend_in_order` on the examples of each `lane` in `turn` order and return its partial sums."""
        n_partitions = partitions_for(
            scored.sparkSession, N_WORKERS * self.per_worker, 1
        )
        return (
            scored.repartitionById(n_partitions, expr(f"int(lane % {n_partitions})"))
            .sortWithinPartitions("lane", "turn")
            .select("lane", "iteration", "label", "margin", *ENTRY_LISTS)
            .mapInArrow(
                partial(descend_in_order, rate=self.rate),
                "iteration bigint, feature bigint, delta double, n_lanes bigint",
            )
        )

    def read(
        self,
        split: ShardSplit,
        model: Snapshot,
        reads: range,
        wrap: bool,
        iteration_sql: str = "0L",
    ) -> DataFrame:
        """Call `run` on every worker's `reads`. `iteration_sql` maps a read's `turn` to its logged iteration."""
        scored = with_margin(split.reads(reads, wrap), model, "position").selectExpr(
            "*",
            f"explode(sequence({reads.start}L + read_no, {reads.stop - 1}L, period)) AS turn",
        )
        lane_sql = f"worker * {self.per_worker}L + turn % {self.per_worker}"
        return self.run(
            scored.selectExpr(
                "*", f"{lane_sql} AS lane", f"{iteration_sql} AS iteration"
            )
        )

    def merged(self, partial_sums: DataFrame) -> DataFrame:
        """Aggregate the partial sums into one (feature, delta) row per feature using the merge rule."""
        return partial_sums.groupBy("feature").agg(
            expr(f"sum(delta) / {MERGE_DIVISORS[self.merge]} AS delta")
        )


def async_steps(
    split: ShardSplit,
    model: Snapshot,
    reads: range,
    lanes: LaneConfig,
    wrap: bool = True,
) -> Snapshot:
    """Return the model after every worker processes `reads`. Without `wrap`, a worker stops at its last example."""
    return checkpoint(
        apply_updates(model.frame, lanes.merged(lanes.read(split, model, reads, wrap)))
    )


def async_update_log(
    split: ShardSplit,
    model: Snapshot,
    reads: range,
    lanes: LaneConfig,
    wrap: bool,
    logged_every: int,
) -> DataFrame:
    """Return the weight updates that `async_steps` applies, as (iteration, feature, delta).

    A read's updates are logged under the next positive multiple of `logged_every`, capped at the last of
    `reads`. This allows the model to be rebuilt at those iterations without a merge at each one.
    """
    first, last = max(reads.start, 1), reads.stop - 1
    if first + -first % logged_every >= last:
        merged = lanes.merged(lanes.read(split, model, reads, wrap))
        return checkpoint(merged.selectExpr(f"{last}L AS iteration", "*")).frame
    iteration_sql = f"least(greatest(turn + pmod(-turn, {logged_every}L), {logged_every}L), {last}L)"
    partial_sums = checkpoint(lanes.read(split, model, reads, wrap, iteration_sql))
    divisors = partial_sums.frame.groupBy("feature").agg(
        expr(f"{MERGE_DIVISORS[lanes.merge]} AS divisor")
    )
    joined = lookup_join(
        partial_sums.frame, divisors, "feature", rows=partial_sums.rows
    )
    return joined.selectExpr("iteration", "feature", "delta / divisor AS delta")


def online_updates(
    examples: DataFrame, model: Snapshot, key: str, lanes: LaneConfig
) -> DataFrame:
    """Return (feature, delta) from one pass over a batch of examples, hash-partitioned into lanes by `key`."""
    lane_sql = f"pmod(xxhash64({key}), {N_WORKERS * lanes.per_worker}) AS lane"
    scored = with_margin(examples, model, key).selectExpr(
        "*", lane_sql, f"{key} AS turn", "0L AS iteration"
    )
    return lanes.merged(lanes.run(scored))


def train_async_sgd(
    split: ShardSplit,
    merges: int,
    local_steps: int,
    lanes: LaneConfig = LaneConfig(),
    wrap: bool = True,
) -> Snapshot:
    """Train from all-ones weights for `merges` rounds, merging after every `local_steps` reads per worker.

    With one local step and the 'sum' merge rule, this is equivalent to synchronous training.
    """
    model = init_model(split.spark)
    for merge_round in range(merges):
        model = async_steps(
            split, model, step_read_range(merge_round, local_steps), lanes, wrap
        )
    return model


def train_stale_sgd(
    split: ShardSplit, merges: int, local_steps: int, rate: float = LEARNING_RATE
) -> Snapshot:
    """Train like `train_async_sgd` with one lane per worker, averaging all workers' replicas at each merge."""
    model = init_model(split.spark)
    for merge_round in range(merges):
        partial_sums = LaneConfig(rate=rate).read(
            split, model, step_read_range(merge_round, local_steps), wrap=True
        )
        scaled_updates = partial_sums.selectExpr(
            "feature", f"delta / {max(1, len(split.workers))} AS delta"
        )
        model = checkpoint(apply_updates(model.frame, scaled_updates))
    return model
