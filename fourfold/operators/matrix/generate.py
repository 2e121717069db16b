"""Seeded random matrices. Each cell depends only on the seed and its indices, not on the block size."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, transform

from fourfold.functions.numeric import uniform
from fourfold.plans.sizing import partitions_for

DEFAULT_SEED = 1024
MIN_CELLS_PER_TASK = 100_000


def random_matrix(
    spark: SparkSession, n: int, side: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate the blocks of an `n` by `n` matrix with cells uniform on [0, 1). Edge blocks may be smaller."""

    def generate_cell(cell_index: Column) -> Column:
        row = floor(cell_index / col("n_cols"))
        column = cell_index % col("n_cols")
        return uniform(seed, col("bi") * side + row, col("bj") * side + column)

    cell_indices = expr("sequence(0, n_rows * n_cols - 1)")
    return _block_grid(spark, n, side).withColumn(
        "cells", transform(cell_indices, generate_cell)
    )


def random_product_traces(
    spark: SparkSession, n: int, side: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return (bi, bj, trace) for each product of blocks (bi, bj) and (bj, bi) of `random_matrix`.

    A[i,j] and A[j,i] are generated together and aggregated immediately, so the matrix is never
    materialized or shuffled. Mirror blocks give equal traces, so only the upper triangle is computed.
    """
    grid = _block_grid(spark, n, side)
    upper_blocks = grid.filter("bi <= bj").repartition(_tasks(spark, n), "bi", "bj")
    rows = upper_blocks.selectExpr(
        "*", f"explode(sequence(bi * {side}, bi * {side} + n_rows - 1)) AS i"
    )
    cells = rows.selectExpr(
        "*", f"explode(sequence(bj * {side}, bj * {side} + n_cols - 1)) AS j"
    )
    i, j = col("i"), col("j")
    traces = cells.groupBy("bi", "bj").agg(
        F.sum(uniform(seed, i, j) * uniform(seed, j, i)).alias("trace")
    )
    symmetric_traces = traces.selectExpr(
        "*", "explode(array_distinct(array(bi, bj))) AS first"
    )
    return symmetric_traces.selectExpr("first AS bi", "bi + bj - first AS bj", "trace")


def _tasks(spark: SparkSession, n: int) -> int:
    return partitions_for(spark, n * n, MIN_CELLS_PER_TASK)


def _block_grid(spark: SparkSession, n: int, side: int) -> DataFrame:
    if n < 0 or side < 1:
        raise ValueError(f"cannot cut a matrix of side {n} into blocks of side {side}")
    blocks_per_side = math.ceil(n / side)
    return spark.range(
        blocks_per_side * blocks_per_side, numPartitions=_tasks(spark, n)
    ).selectExpr(
        f"id DIV {blocks_per_side} AS bi",
        f"id % {blocks_per_side} AS bj",
        f"int(least({side}, {n}L - {side} * bi)) AS n_rows",
        f"int(least({side}, {n}L - {side} * bj)) AS n_cols",
    )
