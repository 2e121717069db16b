"""Helpers that load the stored tables as inputs for operators and jobs."""

from pyspark.sql import DataFrame, SparkSession

from fourfold.operators.graph.core import Graph, drop_incomplete_edges
from fourfold.operators.learning.examples import valid_examples
from fourfold.operators.learning.model import load_model
from fourfold.operators.matrix.blocks import to_blocks, valid_blocks
from fourfold.operators.matrix.entries import matrix_side, valid_entries
from fourfold.plans.lineage import Snapshot, scratch_path
from fourfold.plans.sizing import repartition_small_scan
from fourfold.sources.lines import write_lines
from fourfold.sources.outputs import OutputPublisher
from fourfold.sources.records import write_record_files
from fourfold.sources.store import Store
from fourfold.sources.tables import read_table

# Number of rows and columns in each block of the stored dense matrix.
BLOCK_SIDE = 20


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, repartitioning a small scan to parallelize expensive per-row work."""
    return repartition_small_scan(read_table(spark, data_dir, table_name))


def export_text_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Export a table of lines to text files and return the output directory."""
    return write_lines(
        read_table(spark, data_dir, table_name), scratch_path(spark, table_name)
    )


def scratch_output(spark: SparkSession, label: str) -> OutputPublisher:
    return OutputPublisher(spark, scratch_path(spark, label))


def scratch_store(spark: SparkSession, label: str) -> Store:
    return Store(spark, scratch_path(spark, label))


def stored_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored graph's edges, dropping rows with a missing endpoint."""
    return drop_incomplete_edges(read_table(spark, data_dir, "graph_edges"))


def stored_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(
        read_table(spark, data_dir, "graph_vertices"), stored_edges(spark, data_dir)
    )


def export_record_files(spark: SparkSession, data_dir: str) -> str:
    """Export the stored record files and return the output directory."""
    files = read_table(spark, data_dir, "example_files")
    return write_record_files(files, scratch_path(spark, "example_files"))


def stored_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded examples, keeping only valid rows."""
    return valid_examples(read_table(spark, data_dir, "sparse_examples"))


def stored_model(spark: SparkSession, data_dir: str) -> Snapshot:
    return load_model(read_table(spark, data_dir, "model_weights"))


def stored_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid blocks of the dense matrix, including duplicates."""
    return valid_blocks(read_table(spark, data_dir, "matrix_blocks"), BLOCK_SIDE)


def count_block_rows(spark: SparkSession, data_dir: str) -> int:
    return read_table(spark, data_dir, "matrix_blocks").select("bi").distinct().count()


def stored_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid entries of the sparse matrix."""
    return valid_entries(read_table(spark, data_dir, "matrix_entries"))


def tiled_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sparse matrix and tile it into dense 16x16 blocks."""
    entries = stored_entries(spark, data_dir)
    return to_blocks(entries, matrix_side(entries), side=16)
