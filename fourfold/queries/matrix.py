"""Matrix queries."""

from pyspark.sql import DataFrame, SparkSession

from fourfold.jobs.matrix import (
    report_random_trace,
    report_stored_trace,
    quarantine_invalid_blocks,
)
from fourfold.operators.matrix import blocks, entries, spectral, tiles
from fourfold.operators.matrix.generate import random_matrix
from fourfold.plans.lineage import checkpoint, scratch_path
from fourfold.queries.inputs import (
    BLOCK_SIDE,
    count_block_rows,
    scratch_output,
    stored_blocks,
    stored_entries,
    tiled_entries,
)
from fourfold.sources.tables import read_table


def random_matrix_trace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trace(A @ A) blockwise for a random matrix A with a 100x100 grid of blocks.

    The block size is the number of block rows in the stored matrix.
    """
    block_size = count_block_rows(spark, data_dir)
    return report_random_trace(
        spark, scratch_path(spark, "trace"), 100 * block_size, max(1, block_size)
    )


def random_matrix_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a random matrix the size of the stored one as 48x48 blocks and return its cells."""
    block_size = 48
    random_blocks = random_matrix(
        spark, BLOCK_SIDE * count_block_rows(spark, data_dir), block_size
    )
    return blocks.to_entries(
        scratch_output(spark, "matrix").write_table("blocks", random_blocks), block_size
    )


def tile_matrix_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sparse matrix as dense 16x16 blocks and return their nonzero cells."""
    saved_blocks = scratch_output(spark, "matrix").write_table(
        "blocks", tiled_entries(spark, data_dir)
    )
    cells = blocks.explode_cells(saved_blocks)
    return cells.filter("v != 0").select("bi", "bj", "cell_no", "n_rows", "n_cols", "v")


def blocks_to_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored dense matrix's valid, deduplicated blocks to (i, j, v) entries."""
    raw_blocks = read_table(spark, data_dir, "matrix_blocks")
    valid_blocks = quarantine_invalid_blocks(
        raw_blocks, BLOCK_SIDE, scratch_output(spark, "entries")
    )
    return blocks.to_entries(blocks.distinct_blocks(valid_blocks), BLOCK_SIDE).select(
        "i", "j", "v"
    )


def mirror_block_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each block has a mirror at (bj, bi) and its deviation from that block's transpose."""
    return blocks.mirror_asymmetry(stored_blocks(spark, data_dir))


def mirror_block_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each block by its mirror block and return the cells of the products."""
    products = blocks.block_products(
        blocks.mirror_block_pairs(stored_blocks(spark, data_dir))
    )
    return blocks.explode_cells(products).select("bi", "bj", "r", "c", "v")


def mirror_block_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's contribution to the trace of the squared matrix."""
    return blocks.product_traces(
        blocks.mirror_block_pairs(stored_blocks(spark, data_dir))
    )


def stored_matrix_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traces of the stored dense matrix and its square."""
    raw_blocks = read_table(spark, data_dir, "matrix_blocks")
    return report_stored_trace(raw_blocks, BLOCK_SIDE, scratch_output(spark, "trace"))


def sparse_matrix_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traces of the sparse matrix and its square."""
    return entries.sparse_traces(stored_entries(spark, data_dir))


def dense_matrix_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the dense matrix by itself, write the product as blocks and return its cells."""
    matrix = _load_tiled_matrix(spark, data_dir)
    square = scratch_output(spark, "square").write_table(
        "blocks", tiles.dense_product(matrix, matrix)
    )
    return blocks.to_entries(square, BLOCK_SIDE).select("i", "j", "v")


def sparse_matrix_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the sparse matrix by itself and count the terms summed for each cell."""
    cells = checkpoint(entries.nonzero_cells(stored_entries(spark, data_dir))).frame
    return entries.sparse_product(cells, cells)


def embedding_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix X.T @ X, where the rows of X are the 64-dimensional embeddings."""
    return blocks.gram_matrix(
        read_table(spark, data_dir, "embeddings"), "embedding", width=64
    )


def dominant_eigenvector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dense matrix's dominant eigenvector and eigenvalue with ten power iterations."""
    return spectral.dominant_eigenvector(
        _load_tiled_matrix(spark, data_dir), iterations=10
    )


def approx_trace_of_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trace of the cube of the dense matrix."""
    return spectral.estimate_trace_of_cube(_load_tiled_matrix(spark, data_dir))


def approx_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dense matrix's five largest singular values."""
    return spectral.largest_singular_values(
        _load_tiled_matrix(spark, data_dir), count=5
    )


def _load_tiled_matrix(spark: SparkSession, data_dir: str) -> tiles.TiledMatrix:
    return tiles.tile(stored_blocks(spark, data_dir), BLOCK_SIDE)
