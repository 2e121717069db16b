"""Dense matrix blocks: conversion to and from entries, and pairing block (bi, bj) with its mirror (bj, bi)."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
)

from fourfold.functions.numeric import all_finite
from fourfold.kernels import dense
from fourfold.operators.matrix.entries import nonzero_cells


def is_valid_block(side: int) -> Column:
    """Check that a (bi, bj, cells) row has non-negative indices and `side` * `side` cells, all finite."""
    has_valid_cells = all_finite("cells") & (array_size("cells") == side * side)
    return has_valid_cells & (col("bi") >= 0) & (col("bj") >= 0)


def valid_blocks(df: DataFrame, side: int) -> DataFrame:
    """Return the valid stored rows as square blocks. Use `distinct_blocks` to deduplicate them."""
    shape_exprs = f"{side} AS n_rows", f"{side} AS n_cols"
    return df.filter(is_valid_block(side)).selectExpr("bi", "bj", *shape_exprs, "cells")


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.dropDuplicates(["bi", "bj"])


def to_blocks(entries: DataFrame, n: int, side: int) -> DataFrame:
    """Split an `n` by `n` matrix into blocks. Edge blocks may be smaller, and all-zero blocks are omitted."""
    indexed_cells = nonzero_cells(entries).selectExpr(
        f"i DIV {side} AS bi",
        f"j DIV {side} AS bj",
        f"int(least({side}, {n}L - {side} * bi)) AS n_rows",
        f"int(least({side}, {n}L - {side} * bj)) AS n_cols",
        f"struct(int(i % {side} * n_cols + j % {side}) AS place, v) AS cell",
    )
    sparse_blocks = indexed_cells.groupBy("bi", "bj", "n_rows", "n_cols").agg(
        sort_array(collect_list("cell")).alias("cells")
    )
    # Densify by prepending each cell's preceding run of zeros, which is linear in the block size.
    dense_cells_sql = """concat(
        flatten(transform(cells, (cell, k) -> array_append(
            array_repeat(0D, cell.place - if(k = 0, 0, cells[k - 1].place + 1)), cell.v
        ))),
        array_repeat(0D, n_rows * n_cols - element_at(cells, -1).place - 1)
    )"""
    return sparse_blocks.withColumn("cells", expr(dense_cells_sql))


def explode_cells(blocks: DataFrame) -> DataFrame:
    """Explode `cells` into one row per cell, with index `cell_no`, row `r`, column `c` and value `v`."""
    return blocks.selectExpr("*", "posexplode(cells) AS (cell_no, cell)").selectExpr(
        "* EXCEPT (cells, cell)",
        "int(cell_no DIV n_cols) AS r",
        "cell_no % n_cols AS c",
        "double(cell) AS v",
    )


def to_entries(blocks: DataFrame, side: int) -> DataFrame:
    """Convert blocks to one (i, j, bi, bj, v) row per cell, including zeros."""
    index_exprs = f"bi * {side} + r AS i", f"bj * {side} + c AS j"
    return explode_cells(blocks).selectExpr(*index_exprs, "bi", "bj", "v")


def unordered_pairs(blocks: DataFrame) -> DataFrame:
    """Pair the `cells` of each block on or above the diagonal with its `mirror`; either may be null.

    A single aggregation both pairs and deduplicates the blocks.
    """
    return blocks.groupBy(
        expr("least(bi, bj) AS bi"),
        expr("greatest(bi, bj) AS bj"),
        expr("if(bi <= bj, n_rows, n_cols) AS n_rows"),
        expr("if(bi <= bj, n_cols, n_rows) AS n_cols"),
    ).agg(
        expr("first(if(bi <= bj, cells, NULL), true) AS cells"),
        expr("first(if(bi >= bj, cells, NULL), true) AS mirror"),
    )


def mirror_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return each block (bi, bj) with the untransposed cells of block (bj, bi) as `mirror` (null if missing)."""
    ordered_pairs = unordered_pairs(blocks).selectExpr("""stack(
            2,
            bi, bj, n_rows, n_cols, cells, mirror,
            bj, bi, n_cols, n_rows, if(bi < bj, mirror, NULL), cells
        ) AS (bi, bj, n_rows, n_cols, cells, mirror)""")
    return ordered_pairs.filter("cells IS NOT NULL")


def mirror_asymmetry(blocks: DataFrame) -> DataFrame:
    """Return each block's `has_mirror` flag, and the max absolute value and sum of squares of A[i,j] - A[j,i]."""
    pairs = mirror_block_pairs(blocks).withColumn(
        "has_mirror", col("mirror").isNotNull()
    )
    diff = col("v") - coalesce("opposite", lit(0.0))
    return (
        _explode_mirror_cells(pairs)
        .groupBy("bi", "bj", "has_mirror")
        .agg(
            F.max(F.abs(diff)).alias("max_gap"), F.sum(diff * diff).alias("squared_gap")
        )
    )


def block_products(pairs: DataFrame) -> DataFrame:
    """Compute the matrix product `cells` @ `mirror` for each row of `mirror_block_pairs` that has a mirror."""
    operands = pairs.filter("mirror IS NOT NULL").selectExpr(
        "bi",
        "bj",
        "n_rows",
        "n_cols",
        "cast(cells AS array<double>)",
        "cast(mirror AS array<double>)",
    )
    return compute_cells(operands, ["bi", "bj", "n_rows"], dense.product).selectExpr(
        "bi", "bj", "int(n_rows) AS n_rows", "int(n_rows) AS n_cols", "cells"
    )


def block_traces(blocks: DataFrame) -> DataFrame:
    """Return the trace of each block as (bi, bj, trace)."""
    return blocks.select("bi", "bj", _diagonal_sum().alias("trace"))


def product_traces(pairs: DataFrame) -> DataFrame:
    """Compute the traces of `block_products` in quadratic time, without materializing the products."""
    cell_pairs = _explode_mirror_cells(pairs.filter("mirror IS NOT NULL"))
    return cell_pairs.groupBy("bi", "bj").agg(expr("sum(v * opposite) AS trace"))


def trace_of_square(blocks: DataFrame) -> DataFrame:
    """Return one row with the block count, the traces of A and A @ A, and the sum of squared cells."""
    return _explode_mirror_cells(mirror_block_pairs(blocks)).selectExpr(
        "count_if(cell_no = 0) AS n_blocks",
        "coalesce(sum(v) FILTER (WHERE bi = bj AND r = c), 0D) AS trace",
        "coalesce(sum(v * opposite), 0D) AS trace_of_square",
        "coalesce(sum(v * v), 0D) AS sum_of_squares",
    )


def gram_matrix(df: DataFrame, column: str, width: int) -> DataFrame:
    """Compute X.T @ X as (i, j, v). The rows of X are the all-finite arrays of length `width` in `column`."""
    vectors = df.filter(all_finite(column) & (array_size(column) == width)).select(
        column
    )
    partial_grams = vectors.mapInArrow(
        partial(dense.column_gram, width=width), "cells array<double>"
    )
    cells = explode_cells(partial_grams.withColumn("n_cols", lit(width)))
    return cells.groupBy(expr("r AS i"), expr("c AS j")).agg(F.sum("v").alias("v"))


def compute_cells(df: DataFrame, keys: Sequence[str], compute: Callable) -> DataFrame:
    """Apply the NumPy function `compute` to the columns after `keys`, giving (keys, cells). See `dense.map_cells`."""
    schema = "".join(f"{key} bigint, " for key in keys) + "cells array<double>"
    return df.mapInArrow(
        partial(dense.map_cells, keys=list(keys), compute=compute), schema
    )


def _explode_mirror_cells(pairs: DataFrame) -> DataFrame:
    """Explode block pairs into one row per cell, with A[i,j] as `v` and A[j,i] as `opposite`."""
    return explode_cells(pairs).selectExpr(
        "* EXCEPT (mirror)", "double(mirror[c * n_rows + r]) AS opposite"
    )


def _diagonal_sum() -> Column:
    diagonal_indices = "sequence(0, least(n_rows, n_cols) - 1)"
    return expr(
        f"aggregate({diagonal_indices}, 0D, (total, k) -> total + cells[k * n_cols + k])"
    )
