"""Split examples between workers and the holdout set, and define their read order.

Each reader iterates over its own examples in a fixed order and wraps around at the end. The
examples are sorted and materialized once, so each step scans only the range it reads.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fourfold.operators.learning.examples import (
    ENTRY_LISTS,
    HOLDOUT_SHARD,
    WORKER_OF_SHARD,
    used_shards,
)
from fourfold.plans.ordering import NumberedRows, number_rows

_WORKER = f"if(shard = {HOLDOUT_SHARD}, NULL, {WORKER_OF_SHARD})"


def step_read_range(step: int, batch_size: int) -> range:
    """Return the read indices for the zero-based `step`, given `batch_size` reads per step."""
    return range(step * batch_size, (step + 1) * batch_size)


def covered_ranges(span: range, reads: range) -> list[range]:
    """Return the position ranges covered by `reads` when cycling through `span`."""
    if len(reads) >= len(span):
        return [span]
    start = reads.start % len(span)
    return [
        span[start : start + len(reads)],
        span[: max(0, start + len(reads) - len(span))],
    ]


def first_read_offset_sql(span: range, reads: range) -> str:
    """Build the SQL for the offset within `reads` at which the row at `position` is first read."""
    return f"pmod(position - {span.start + reads.start}L, {len(span)}L)"


def read_count_sql(span: range, reads: range) -> str:
    """Build the SQL for the number of times the row at `position` is read within `reads`."""
    return f"(({len(reads) + len(span) - 1}L - {first_read_offset_sql(span, reads)}) DIV {len(span)}L)"


@dataclass(frozen=True)
class ShardSplit:
    """Examples indexed by `position`, with the position ranges of each worker and the holdout set."""

    examples: NumberedRows
    workers: Mapping[int, range]
    holdout: range

    @property
    def spark(self) -> SparkSession:
        return self.examples.stored.sparkSession

    def batch_size_for(self, n_steps: int) -> int:
        """Return the smallest batch size that lets every worker read all its examples in `n_steps` steps."""
        return max(
            1,
            math.ceil(
                max(map(len, self.workers.values()), default=0) / max(1, n_steps)
            ),
        )

    def assignments(self) -> DataFrame:
        """Return all examples with their `worker` (null for holdout) and zero-based per-reader `seq`."""
        start_sql = self._by_worker(
            {worker: f"{span.start}L" for worker, span in self.workers.items()}
        )
        seq_sql = f"position - coalesce({start_sql}, {self.holdout.start}L) AS seq"
        return self.examples.all().selectExpr(
            "* EXCEPT (position)", f"{_WORKER} AS worker", seq_sql
        )

    def training(self) -> DataFrame:
        return self.examples.at([range(self.holdout.start)])

    def batch(self, reads: range) -> DataFrame:
        """Return the examples covered by `reads` for every worker, with each one's read count as `times`."""
        read_counts = {
            worker: read_count_sql(span, reads) for worker, span in self.workers.items()
        }
        return self._met_by(reads, f"{self._by_worker(read_counts)} AS times")

    def reads(self, reads: range, wrap: bool) -> DataFrame:
        """Return the batch with each row's `worker`, first offset in `reads` (`read_no`) and `period`.

        A row repeats every `period` reads. If `wrap` is false, each worker stops after its last example.
        """
        first_offsets = {
            worker: first_read_offset_sql(span, reads)
            for worker, span in self.workers.items()
        }
        periods = {
            worker: f"{len(span if wrap else reads)}L"
            for worker, span in self.workers.items()
        }
        return self._met_by(
            reads,
            f"{_WORKER} AS worker",
            f"{self._by_worker(first_offsets)} AS read_no",
            f"{self._by_worker(periods)} AS period",
            wrap=wrap,
        )

    def _met_by(self, reads: range, *extra_exprs: str, wrap: bool = True) -> DataFrame:
        spans = []
        for span in self.workers.values():
            spans += (
                covered_ranges(span, reads)
                if wrap
                else [span[reads.start : reads.stop]]
            )
        return self.examples.at(spans).selectExpr(
            "position", "label", *ENTRY_LISTS, *extra_exprs
        )

    @staticmethod
    def _by_worker(worker_exprs: Mapping[int, str]) -> str:
        cases = " ".join(
            f"WHEN {worker} THEN {expr}" for worker, expr in worker_exprs.items()
        )
        return f"CASE {_WORKER} {cases} END" if worker_exprs else "bigint(NULL)"


def split_shards(
    examples: DataFrame, order: Sequence[str] = ("example_id",)
) -> ShardSplit:
    """Split valid examples between the workers and the holdout set, sorting each shard by `order`."""
    numbered = number_rows(used_shards(examples), ["shard", *order], count_by=_WORKER)
    sizes = dict(numbered.group_sizes)
    n_holdout = sizes.pop(None, 0)
    worker_ranges, start = {}, 0
    for worker, size in sorted(sizes.items()):
        worker_ranges[worker] = range(start, start + size)
        start += size
    return ShardSplit(numbered, worker_ranges, range(start, start + n_holdout))
