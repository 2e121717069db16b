"""Row numbering, prefix sums and top-k rows without sorting a whole table or group in one task.

Rows are range-partitioned and sorted in parallel. Only one total per partition is collected to
the driver; the cumulative sum of those totals gives each partition's offset.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from fourfold.plans.lineage import checkpoint, materialize

# `monotonically_increasing_id` stores the row number in this many low bits, below the partition ID.
ROW_BITS = 33
_RUN = f"int(shiftright(_slot, {ROW_BITS}))"


@dataclass(frozen=True)
class NumberedRows:
    """A materialized, globally sorted table whose rows can be read by position."""

    stored: DataFrame
    run_starts: Sequence[int]
    group_sizes: Mapping[Any, int]

    def all(self) -> DataFrame:
        """Return all rows with a zero-based `position` column."""
        return self._with_position(self.stored)

    def at(self, spans: Sequence[range]) -> DataFrame:
        """Return the rows whose position is in any of `spans`, using filter pushdown to skip the rest."""
        predicates = [
            f"_slot BETWEEN {self._slot(span[0])}L AND {self._slot(span[-1])}L"
            for span in spans
            if span
        ]
        return self._with_position(
            self.stored.filter(" OR ".join(predicates) or "false")
        )

    def _slot(self, position: int) -> int:
        partition_id = bisect_right(self.run_starts, position) - 1
        return (partition_id << ROW_BITS) + position - self.run_starts[partition_id]

    def _with_position(self, df: DataFrame) -> DataFrame:
        position_expr = f"{_long_array_sql(self.run_starts)}[{_RUN}] + (_slot & {(1 << ROW_BITS) - 1}L)"
        return df.selectExpr("* EXCEPT (_slot)", f"{position_expr} AS position")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], count_by: str = "NULL"
) -> NumberedRows:
    """Assign consecutive row numbers sorted by `order_by`, which must have no ties.

    Also counts the rows for each value of `count_by`, a low-cardinality SQL expression.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_slot", monotonically_increasing_id())
    )
    grouped = sorted_df.selectExpr(f"{_RUN} AS run", f"{count_by} AS kind").groupBy(
        "run", "kind"
    )
    partition_sizes = Counter()
    group_sizes = Counter()
    for partition_id, group, n_rows in grouped.count().collect():
        partition_sizes[partition_id] += n_rows
        group_sizes[group] += n_rows
    return NumberedRows(sorted_df, _run_offsets(partition_sizes), dict(group_sizes))


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the sum of the integer column `value_col` over all rows with a lower `order_by`."""
    snapshot = checkpoint(
        df.repartitionByRange(order_by).withColumn("_run", spark_partition_id())
    )
    partition_totals = dict(
        snapshot.frame.groupBy("_run").agg(F.sum(value_col)).collect()
    )
    window = (
        Window.partitionBy("_run")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = expr(f"{_long_array_sql(_run_offsets(partition_totals))}[_run]")
    return snapshot.frame.withColumn(
        output_col, offset + F.sum(value_col).over(window) - col(value_col)
    ).drop("_run")


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their one-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so no task receives all of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def _run_offsets(partition_totals: Mapping[int, int]) -> list[int]:
    preceding_ids = range(max(partition_totals, default=0))
    return list(
        accumulate(
            (partition_totals.get(partition_id, 0) for partition_id in preceding_ids),
            initial=0,
        )
    )


def _long_array_sql(values: Sequence[int]) -> str:
    return "array(" + ", ".join(f"{value}L" for value in values) + ")"
