"""Streaming queries that replay a stored table in micro-batches and return the final result table."""

from pyspark.sql import DataFrame, SparkSession

from fourfold.jobs.updates import MODEL
from fourfold.operators.graph.words import average_word_totals, with_concatenated_words
from fourfold.operators.learning.metrics import with_error_pct
from fourfold.queries.inputs import BLOCK_SIDE, scratch_store
from fourfold.sources.tables import read_table
from fourfold.streaming import anagrams, graph, learning, matrix
from fourfold.streaming.batches import run_available_now, replay_table


def stream_anagram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the corpus and return each anagram group's token count, distinct word count and first line ID."""
    store = scratch_store(spark, "anagram-groups")
    run_available_now(
        anagrams.maintain_groups(replay_table(spark, data_dir, "corpus_lines"), store)
    )
    return store.read(anagrams.GROUPS)


def stream_link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the edge list and return each vertex's in-degree and out-degree."""
    store = scratch_store(spark, "degrees")
    run_available_now(
        graph.maintain_degrees(replay_table(spark, data_dir, "link_lines"), store)
    )
    return store.read(graph.DEGREES)


def stream_daily_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges and new links per date, correcting the counts for late-arriving edges."""
    store = scratch_store(spark, "daily-edges")
    run_available_now(
        graph.maintain_daily_edges(replay_table(spark, data_dir, "graph_edges"), store)
    )
    return store.read(graph.DAILY_EDGES)


def stream_neighbor_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream edges and return the mean source word count over each vertex's incoming edges."""
    store = scratch_store(spark, "neighbor-average")
    vertices = read_table(spark, data_dir, "graph_vertices")
    run_available_now(
        graph.maintain_neighbor_totals(
            replay_table(spark, data_dir, "graph_edges"), vertices, store
        )
    )
    return average_word_totals(store.read(graph.NEIGHBOR_TOTALS))


def stream_vertex_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed vertex lines, keeping each vertex's latest word list regardless of arrival order."""
    store = scratch_store(spark, "vertices")
    run_available_now(
        graph.maintain_vertices(replay_table(spark, data_dir, "vertex_lines"), store)
    )
    vertices = with_concatenated_words(store.read(graph.LATEST_VERTICES))
    return vertices.select("vertex_id", "line_id", "words", "n_words", "n_lines")


def stream_weight_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each streamed update exactly once and return the weights that were updated."""
    store = scratch_store(spark, "model")
    weights = read_table(spark, data_dir, "model_weights")
    run_available_now(
        learning.maintain_model(
            replay_table(spark, data_dir, "weight_updates"), weights, store
        )
    )
    return store.read(MODEL).filter("n_updates > 0")


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's hourly error rate on streamed examples."""
    store = scratch_store(spark, "hourly-errors")
    weights = read_table(spark, data_dir, "model_weights")
    run_available_now(
        learning.monitor_errors(
            replay_table(spark, data_dir, "sparse_examples"), weights, store
        )
    )
    return with_error_pct(store.read(learning.HOURLY_ERRORS))


def stream_online_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run online SGD on each micro-batch of examples and return the final model."""
    store = scratch_store(spark, "online-model")
    run_available_now(
        learning.train_online(replay_table(spark, data_dir, "sparse_examples"), store)
    )
    return store.read(learning.ONLINE_MODEL)


def stream_mirror_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mirror block pair's contribution to trace(A^2) once both blocks have arrived."""
    store = scratch_store(spark, "mirror-traces")
    block_rows = replay_table(spark, data_dir, "matrix_blocks")
    run_available_now(matrix.maintain_contributions(block_rows, BLOCK_SIDE, store))
    return store.read(matrix.CONTRIBUTIONS)
