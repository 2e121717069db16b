"""Distributed vectors, split into segments aligned with a matrix's tiles.

The vectors are never collected to the driver. Only their Gram matrix is, and it has at most a few
hundred rows and columns.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    broadcast,
    col,
    collect_set,
    expr,
    floor,
    lit,
    transform,
    when,
)

from fourfold.functions.numeric import uniform
from fourfold.kernels import dense
from fourfold.operators.matrix.blocks import compute_cells
from fourfold.operators.matrix.tiles import SLICES_PER_TASK, TiledMatrix, sum_cells
from fourfold.plans.lineage import Snapshot, checkpoint, pinned
from fourfold.plans.sizing import fits_broadcast, shuffle_partitions

SUMS_PER_TASK = 32


@dataclass(frozen=True)
class Vectors:
    """A set of `count` vectors stored as (segment, cells) rows.

    `cells` holds `side` components of each vector, concatenated in vector order. There are at most
    `n_segments` rows, and missing segments are treated as zero.
    """

    frame: DataFrame
    count: int
    side: int
    n_segments: int

    def saved(self) -> "Vectors":
        return replace(self, frame=checkpoint(self.frame).frame)

    def normalized(self) -> tuple["Vectors", float]:
        """Checkpoint and L2-normalize a single vector, returning it with its original norm.

        A zero vector is left unscaled.
        """
        sum_squares_expr = (
            "aggregate(cells, 0D, (total, cell) -> total + cell * cell) AS squares"
        )
        snapshot = checkpoint(
            self.frame.selectExpr("*", sum_squares_expr), length="sqrt(sum(squares))"
        )
        norm = snapshot.totals["length"] or 0.0
        cells_expr = f"transform(cells, cell -> cell / {norm or 1.0}D) AS cells"
        return (
            replace(self, frame=snapshot.frame.selectExpr("segment", cells_expr)),
            norm,
        )

    def followed_by(self, other: "Vectors") -> "Vectors":
        """Return a new set with the vectors of `other` appended."""
        joined_df = self.frame.join(
            other.frame.withColumnRenamed("cells", "more"), "segment", "full"
        )
        left_cells = f"coalesce(cells, array_repeat(0D, {self.count * self.side}))"
        right_cells = f"coalesce(more, array_repeat(0D, {other.count * self.side}))"
        combined_df = joined_df.selectExpr(
            "segment", f"concat({left_cells}, {right_cells}) AS cells"
        )
        return replace(self, frame=combined_df, count=self.count + other.count)

    def mixed(self, coefficients: np.ndarray) -> "Vectors":
        """Compute one linear combination of the vectors per row of `coefficients`."""
        kernel = partial(dense.mixed_rows, coefficients=coefficients)
        return replace(
            self,
            frame=compute_cells(self.frame, ["segment"], kernel),
            count=len(coefficients),
        )

    def inner_products(self) -> np.ndarray:
        """Compute the `count` by `count` Gram matrix using tree aggregation."""
        sums_df = compute_cells(
            self.frame.select(lit(self.side), "cells"), [], dense.row_gram
        )
        n_partitions = min(self.n_segments, shuffle_partitions(self.frame.sparkSession))
        while (n_partitions := math.ceil(n_partitions / SUMS_PER_TASK)) > 1:
            sums_df = compute_cells(
                sums_df.repartition(n_partitions), [], dense.unchanged
            )
        total = compute_cells(sums_df.repartition(1), [], dense.unchanged).toArrow()[
            "cells"
        ]
        if not len(total):
            return np.zeros((self.count, self.count))
        return total[0].values.to_numpy().reshape(self.count, self.count)


@dataclass(frozen=True)
class LinearMap:
    """A linear operator whose cached (source, target, tile) rows map source to target segments.

    `slices` is the number of salt buckets per source segment, or None if the vectors are broadcast.
    """

    tiles: DataFrame
    tasks: int
    transposed: bool
    slices: int | None

    def __call__(self, vectors: Vectors) -> Vectors:
        input_df = vectors.frame.withColumnRenamed("segment", "source")
        if self.slices is None:
            operands_df = self.tiles.join(broadcast(input_df), "source")
        else:
            replicated_df = input_df.selectExpr(
                "*", f"explode(sequence(0L, {self.slices - 1}L)) AS slice"
            )
            operands_df = self.tiles.join(
                replicated_df.hint("merge"), ["source", "slice"]
            )
        products_df = compute_cells(
            operands_df.selectExpr(
                "target AS segment", str(vectors.side), "cells", "tile"
            ),
            ["segment"],
            dense.product if self.transposed else dense.row_products,
        )
        return replace(vectors, frame=sum_cells(products_df, ["segment"], self.tasks))


@contextmanager
def linear_map(
    matrix: TiledMatrix, like: Vectors, transposed: bool = False
) -> Iterator[LinearMap]:
    """Prepare `matrix`, or its transpose, for repeated products with vector sets no larger than `like`.

    The products never reshuffle the tiles. Small vectors are broadcast. Large ones are shuffled to
    join tiles that are cached and partitioned by source segment, salted to keep every task busy.
    """
    spark = matrix.tiles.sparkSession
    source_col, target_col = ("ti", "tj") if transposed else ("tj", "ti")
    tiles_df = matrix.tiles.selectExpr(
        f"{source_col} AS source", f"{target_col} AS target", "cells AS tile"
    )
    if fits_broadcast(spark, like.n_segments * like.side * like.count):
        yield LinearMap(tiles_df, matrix.tasks, transposed, slices=None)
        return
    n_partitions = shuffle_partitions(spark)
    join_keys = ("source", "slice")
    n_buckets = max(
        1,
        min(
            like.n_segments,
            math.ceil(SLICES_PER_TASK * n_partitions / max(1, like.n_segments)),
        ),
    )
    salted_df = tiles_df.withColumn("slice", col("target") % n_buckets)
    partitioned_df = salted_df.repartition(
        n_partitions, *join_keys
    ).sortWithinPartitions(*join_keys)
    with pinned(partitioned_df) as cached_df:
        yield LinearMap(cached_df, matrix.tasks, transposed, n_buckets)


def constant_vector(matrix: TiledMatrix, value: float) -> Vectors:
    segments = _segments(matrix)
    df = segments.frame.select(
        "segment", array_repeat(lit(value), matrix.side).alias("cells")
    )
    return Vectors(df, 1, matrix.side, segments.rows)


def random_sign_vectors(matrix: TiledMatrix, count: int, seed: int) -> Vectors:
    """Generate `count` random sign vectors whose values do not depend on the tiling.

    Each component is derived from a hash of the seed, the vector index and the component index, or
    is 0 if no block covers that component index.
    """

    def generate_component(cell_index: Column) -> Column:
        vector_index = floor(cell_index / matrix.side)
        row = cell_index % matrix.side
        sign = when(
            uniform(seed, vector_index, col("segment") * matrix.side + row) < 0.5, -1.0
        ).otherwise(1.0)
        return when(
            array_contains("block_lines", floor(row / matrix.block_side)), sign
        ).otherwise(0.0)

    segments = _segments(matrix)
    cells = transform(
        expr(f"sequence(0, {count * matrix.side - 1})"), generate_component
    )
    return Vectors(
        segments.frame.select("segment", cells.alias("cells")),
        count,
        matrix.side,
        segments.rows,
    )


def _segments(matrix: TiledMatrix) -> Snapshot:
    """Return (segment, block_lines), listing each segment's non-empty block rows and block columns."""
    blocks = matrix.tiles.selectExpr(
        "ti", "tj", "posexplode(present) AS (place, is_present)"
    ).filter("is_present > 0")
    block_indices = blocks.selectExpr(
        f"stack(2, ti, place DIV {matrix.factor}, tj, place % {matrix.factor}L) AS (segment, line)"
    )
    indices_by_segment = block_indices.groupBy("segment").agg(
        collect_set("line").alias("block_lines")
    )
    return checkpoint(indices_by_segment.repartition(matrix.tasks, "segment"))
