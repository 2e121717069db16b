"""Queries that run each basic reader, writer and operator in isolation on the stored tables.

The jobs in the other modules combine these steps and add quarantine, persistence and reporting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fourfold.functions.text import word_count
from fourfold.jobs.updates import replay_training
from fourfold.operators import anagrams
from fourfold.operators.graph import core, words
from fourfold.operators.graph import pagerank as ranks
from fourfold.operators.learning import (
    asynchronous,
    curves,
    model,
    scoring,
    synchronous,
)
from fourfold.operators.learning.examples import (
    ENTRY_LISTS,
    entries,
    holdout_shard,
    training_shards,
)
from fourfold.operators.learning.splits import split_shards
from fourfold.operators.matrix import blocks, generate
from fourfold.queries.inputs import (
    BLOCK_SIDE,
    count_block_rows,
    export_record_files,
    scratch_output,
    read_repartitioned_table,
    stored_blocks,
    stored_edges,
    stored_examples,
    stored_graph,
    stored_model,
    export_text_files,
    tiled_entries,
)
from fourfold.sources import groups, lines, records
from fourfold.sources.error_log import read_error_log
from fourfold.sources.tables import read_table


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the corpus text files, treating both CR and LF as line terminators."""
    return lines.read_lines(
        spark, export_text_files(spark, data_dir, "corpus_lines")
    ).select("line")


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the edge-list files, skipping comments and quarantining malformed lines."""
    return lines.read_edge_list(
        spark,
        export_text_files(spark, data_dir, "link_lines"),
        scratch_output(spark, "links"),
    )


def read_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse IDs and word lists from the vertex files, quarantining malformed lines."""
    path = export_text_files(spark, data_dir, "vertex_lines")
    return words.with_concatenated_words(
        lines.read_vertices(spark, path, scratch_output(spark, "vertices"))
    )


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the single-space-delimited edge files, quarantining malformed lines."""
    return lines.read_edges(
        spark,
        export_text_files(spark, data_dir, "edge_lines"),
        scratch_output(spark, "edges"),
    )


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each valid example's feature entries from the record files, quarantining bad records."""
    examples = records.read_examples(
        spark, export_record_files(spark, data_dir), scratch_output(spark, "records")
    )
    return entries(examples).select(
        "shard", "file_id", "pos", "label", "entry_no", "feature", "value"
    )


def random_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random block matrix the size of the stored one and return its cells."""
    matrix_size = BLOCK_SIDE * count_block_rows(spark, data_dir)
    return _explode_cells(generate.random_matrix(spark, matrix_size, side=48))


def write_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus's anagram groups as text and read the lines back."""
    output = scratch_output(spark, "groups")
    word_counts = anagrams.count_words(
        read_repartitioned_table(spark, data_dir, "corpus_lines"), "line"
    )
    groups.write_groups(word_counts, output, "groups")
    return (
        lines.read_lines(spark, output.path("groups"))
        .filter("line != ''")
        .select("line")
    )


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report of the out-degrees and read its lines back."""
    output = scratch_output(spark, "report")
    output.write_report(
        "report", out_degrees(spark, data_dir), "(%d,%d)", "vertex_id", "out_degree"
    )
    return lines.read_lines(spark, output.path("report")).select("line")


def append_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay training, log the error rate every 100 iterations and read both logs back."""
    output = scratch_output(spark, "logs")
    table_names = "sparse_examples", "model_weights", "weight_updates"
    replay_training(
        *(read_table(spark, data_dir, name) for name in table_names),
        output,
        small_every=100
    )
    return read_error_log(spark, output.path("logs"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus, returning each token with its file, line and position."""
    return anagrams.tokenize(
        read_repartitioned_table(spark, data_dir, "corpus_lines"), "line"
    )


def with_anagram_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each vertex's words and add their anagram keys."""
    return anagrams.with_anagram_key(
        words.explode_words(read_table(spark, data_dir, "graph_vertices"))
    )


def anagram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word in the corpus's anagram groups with its occurrence count."""
    word_counts = anagrams.count_words(
        read_repartitioned_table(spark, data_dir, "corpus_lines"), "line"
    )
    return _explode_members(anagrams.anagram_groups(word_counts))


def sorted_anagram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the corpus's anagram groups, with groups ranked by descending size."""
    return _explode_members(
        anagrams.sorted_anagram_groups(
            read_repartitioned_table(spark, data_dir, "corpus_lines"), "line"
        )
    )


def graph_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex IDs that appear as edge endpoints in the stored graph."""
    return core.graph_from_edges(stored_edges(spark, data_dir)).vertices


def property_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored vertices, adding edge endpoints absent from the vertex table with null words."""
    graph = stored_graph(spark, data_dir)
    return words.with_concatenated_words(
        core.property_graph(graph.vertices, graph.edges).vertices
    )


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree of each vertex that has an outgoing edge."""
    return core.out_degrees(stored_edges(spark, data_dir))


def outer_join_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored vertex's word count and out-degree (0 if it has no outgoing edges)."""
    graph = _graph_with_word_counts(spark, data_dir)
    return core.outer_join_vertices(
        graph, core.out_degrees(graph.edges), {"out_degree": 0}
    ).vertices


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with the word counts of its source and destination vertices."""
    return core.triplets(_graph_with_word_counts(spark, data_dir))


def count_larger_source_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored edges whose source has more words than their destination."""
    return words.count_larger_source_edges(stored_graph(spark, data_dir))


def top_out_degree_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex with the highest out-degree in the stored graph."""
    return words.top_out_degree_vertex(stored_graph(spark, data_dir))


def aggregate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each vertex's incoming messages, where every source sends 1 / out-degree along each edge."""
    edges = stored_edges(spark, data_dir)
    inflow = F.sum(1 / col("src_out_degree")).alias("inflow")
    return core.aggregate_messages(core.Graph(core.out_degrees(edges), edges), inflow)


def neighbor_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the source word counts over each stored vertex's incoming edges."""
    return words.neighbor_average(stored_graph(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations on the stored graph."""
    return ranks.pagerank(stored_edges(spark, data_dir), iterations=10)


def compute_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid example's margin under the stored model."""
    examples = stored_examples(spark, data_dir).select("example_id", *ENTRY_LISTS)
    return scoring.sparse_margins(examples, stored_model(spark, data_dir))


def sum_updates_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the logged weight updates by feature."""
    return model.sum_updates(
        model.valid_updates(read_table(spark, data_dir, "weight_updates"))
    )


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logged updates to the stored weights."""
    weights = model.repair_weights(read_table(spark, data_dir, "model_weights"))
    return model.apply_updates(
        weights, model.valid_updates(read_table(spark, data_dir, "weight_updates"))
    )


def train_sync_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights after one epoch of synchronous SGD, run in five steps."""
    split = split_shards(training_shards(stored_examples(spark, data_dir)))
    batch_size = split.batch_size_for(5)
    return synchronous.train_sync_sgd(
        split, 5, batch_size, synchronous.stable_learning_rate(batch_size)
    ).frame


def train_async_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights after one asynchronous SGD epoch with stale weight reads and three averaging rounds."""
    split = split_shards(training_shards(stored_examples(spark, data_dir)))
    lane_config = asynchronous.LaneConfig(merge="mean")
    return asynchronous.train_async_sgd(
        split, 3, split.batch_size_for(3), lane_config, wrap=False
    ).frame


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's prediction for each holdout example."""
    holdout = holdout_shard(stored_examples(spark, data_dir))
    return scoring.predict(
        holdout.select("example_id", "label", *ENTRY_LISTS),
        stored_model(spark, data_dir),
    )


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's error percentage over one full pass of the holdout set."""
    split = split_shards(holdout_shard(stored_examples(spark, data_dir)))
    return curves.error_rate(split, stored_model(spark, data_dir), n=len(split.holdout))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the holdout error over five synchronous SGD steps from the stored model.

    The last evaluation uses the full holdout set.
    """
    split = split_shards(stored_examples(spark, data_dir))
    batch_size = split.batch_size_for(5)
    learning_rate = synchronous.stable_learning_rate(batch_size)
    weights = stored_model(spark, data_dir)
    points = []
    for step, evaluation in enumerate(
        curves.schedule(range(1, 6), 5, len(split.holdout))
    ):
        weights = synchronous.sync_steps(
            split, weights, range(step, step + 1), batch_size, learning_rate
        )
        points.append((evaluation, weights))
    return curves.learning_curve(split, points).drop("n_positive")


def to_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile the sparse matrix and return every cell of each block, including zeros."""
    return _explode_cells(tiled_entries(spark, data_dir))


def mirror_block_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each dense block cell with the value at the same index in its mirror block, or null if absent."""
    return _explode_cells(
        blocks.mirror_block_pairs(stored_blocks(spark, data_dir)),
        "double(mirror[cell_no]) AS mirror_v",
    )


def block_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each block of the tiled sparse matrix by its mirror block and return the cells."""
    return _explode_cells(_tiled_products(spark, data_dir))


def block_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trace of each block's product with its mirror block in the tiled sparse matrix."""
    return blocks.block_traces(_tiled_products(spark, data_dir))


def trace_of_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traces of the tiled sparse matrix and its square blockwise."""
    return blocks.trace_of_square(tiled_entries(spark, data_dir))


def _graph_with_word_counts(spark: SparkSession, data_dir: str) -> core.Graph:
    return stored_graph(spark, data_dir).with_attributes(n_words=word_count("words"))


def _tiled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.block_products(
        blocks.mirror_block_pairs(tiled_entries(spark, data_dir))
    )


def _explode_members(groups_df: DataFrame) -> DataFrame:
    return groups_df.selectExpr("* EXCEPT (members)", "inline(members)")


def _explode_cells(blocks_df: DataFrame, *extra_exprs: str) -> DataFrame:
    return blocks.explode_cells(blocks_df).selectExpr(
        "bi", "bj", "r", "c", "v", *extra_exprs
    )
