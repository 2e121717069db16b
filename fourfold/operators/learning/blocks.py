"""Block-partitioned examples, where each block receives the weights of its own features through a shuffle.

A weight is shuffled once per block that contains its feature, not once per entry, and is never collected to the driver.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from fourfold.kernels.margins import add_margins, compute_row_margins
from fourfold.operators.learning.examples import ENTRY_LISTS
from fourfold.operators.learning.model import model_suffixes
from fourfold.plans.lineage import Snapshot, pinned
from fourfold.plans.sizing import blocks_for

MIN_ENTRIES_PER_BLOCK = 100_000
MAX_ENTRIES_PER_BLOCK = 4_000_000


@dataclass(frozen=True)
class ExampleBlocks:
    """Valid `examples` hash-partitioned by `key` into `count` blocks.

    `held` is the routing table: the distinct (_holder, feature) pairs, where `_holder` is a block id.
    """

    examples: DataFrame
    held: DataFrame
    key: str
    count: int

    def with_margins(self, model: Snapshot) -> DataFrame:
        """Add a margin column per model to the examples, keeping their feature arrays."""
        key = self.key
        suffixes = model_suffixes(model.frame)
        return self._score(
            model,
            lambda rows, weights: add_margins(rows, weights, key, suffixes),
            self.examples,
        )

    def margins(self, model: Snapshot, absent: float) -> DataFrame:
        """Replace each row's feature arrays with its own margin per model; missing weights default to `absent`."""
        suffixes = model_suffixes(model.frame)
        passthrough = self.examples.drop(*ENTRY_LISTS)
        return self._score(
            model,
            lambda rows, weights: compute_row_margins(rows, weights, suffixes, absent),
            passthrough,
        )

    def _score(
        self,
        model: Snapshot,
        score: Callable[[pa.Table, pa.Table], pa.Table],
        passthrough: DataFrame,
    ) -> DataFrame:
        """Apply `score` to each block's examples and weights, returning the `passthrough` columns and the margins."""
        weights = model.frame.repartition(self.count, "feature").hint("shuffle_hash")
        block_weights = self.held.join(weights, "feature").repartitionById(
            self.count, "_holder"
        )
        schema = ", ".join(
            [
                passthrough.schema.toDDL(),
                *(f"margin{suffix} double" for suffix in model_suffixes(model.frame)),
            ]
        )
        cogrouped = self.examples.groupBy("_block").cogroup(
            block_weights.groupBy("_holder")
        )
        return cogrouped.applyInArrow(score, schema).drop("_block")


def count_entries(examples: DataFrame) -> int:
    """Count the rows that `entries` would return for the examples."""
    return examples.selectExpr(
        "coalesce(sum(greatest(size(feat_index), 1)), 0)"
    ).first()[0]


def partition_examples(examples: DataFrame, key: str) -> ExampleBlocks:
    """Hash-partition the examples into blocks by `key` for a single pass."""
    n_blocks = blocks_for(
        examples.sparkSession,
        count_entries(examples),
        MIN_ENTRIES_PER_BLOCK,
        MAX_ENTRIES_PER_BLOCK,
    )
    block_id = expr(f"int(pmod(xxhash64({key}), {n_blocks}))")
    block_features = examples.select(
        block_id.alias("_holder"), explode("feat_index").alias("feature")
    ).distinct()
    partitioned = examples.withColumn("_block", block_id).repartitionById(
        n_blocks, "_block"
    )
    return ExampleBlocks(
        partitioned, block_features.repartition(n_blocks, "feature"), key, n_blocks
    )


@contextmanager
def pinned_blocks(examples: DataFrame, key: str) -> Iterator[ExampleBlocks]:
    """Partition and persist the examples, so that repeated passes shuffle only weights and their updates."""
    blocks = partition_examples(examples, key)
    with pinned(blocks.examples.sortWithinPartitions("_block")) as partitioned, pinned(
        blocks.held
    ) as block_features:
        yield replace(blocks, examples=partitioned, held=block_features)
