"""Analytics over a graph whose vertices have a `words` array column.

A vertex's word count is the length of its array. Its word set is the distinct non-empty
words. Arrays are reduced to whichever of the two is needed before the join with the edges.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    split,
    try_divide,
    when,
)

from fourfold.functions.text import join_words, word_count, distinct_words
from fourfold.operators.graph.core import (
    Graph,
    aggregate_messages,
    out_degrees,
    triplets,
)
from fourfold.plans.joins import HotKeys, find_hot_keys
from fourfold.plans.ordering import top_per_group
from fourfold.plans.sizing import MIN_BYTES_PER_TASK, estimated_bytes, partitions_for

# Each edge explodes into several words, so counting them takes more tasks than the edges alone would need.
VOTE_TASKS_PER_PARTITION = 3


def explode_words(vertices: DataFrame) -> DataFrame:
    """Explode `words` into one row per distinct non-empty `word` of each vertex."""
    return vertices.withColumn("word", explode(distinct_words("words"))).drop("words")


def with_concatenated_words(vertices: DataFrame) -> DataFrame:
    """Convert the `words` array to a comma-separated string and add the array length as `n_words`."""
    return vertices.withColumns(
        {"words": join_words("words"), "n_words": word_count("words")}
    )


def count_larger_source_edges(graph: Graph) -> DataFrame:
    """Count all edges, those with an unknown word count, and those with more words at the source, in one row."""
    return triplets(_with_word_counts(graph)).agg(
        count("*").alias("n_edges"),
        count_if(_source_is_larger().isNull()).alias("n_unknown"),
        count_if(_source_is_larger()).alias("n_larger"),
    )


def top_out_degree_vertex(graph: Graph) -> DataFrame:
    """Return the vertex with the highest out-degree, breaking ties by highest word count, then highest id."""
    vertices = out_degrees(graph.edges).join(
        _with_word_counts(graph).vertices, "vertex_id", "full"
    )
    order = desc("out_degree"), desc_nulls_last("n_words"), desc("vertex_id")
    return vertices.fillna(0, "out_degree").orderBy(*order).limit(1)


def incoming_word_totals(word_count_graph: Graph) -> DataFrame:
    """Per vertex, count the incoming edges whose source has known `n_words` (`n_in`) and sum it (`sum_words`)."""
    totals = aggregate_messages(
        word_count_graph,
        count("src_n_words").alias("n_in"),
        F.sum("src_n_words").alias("sum_words"),
    )
    return totals.filter("n_in > 0")


def average_word_totals(totals: DataFrame) -> DataFrame:
    """Convert the output of `incoming_word_totals` to (vertex_id, n_in, avg_words)."""
    return totals.selectExpr("vertex_id", "n_in", "sum_words / n_in AS avg_words")


def neighbor_average(graph: Graph) -> DataFrame:
    """Return the mean word count of each vertex's in-neighbors, counting a neighbor once per edge."""
    return average_word_totals(incoming_word_totals(_with_word_counts(graph)))


def incoming_word_stats(graph: Graph) -> DataFrame:
    """Return each destination's in-degree, source word count statistics, and how many counts exceed its own."""
    return aggregate_messages(
        _with_word_counts(graph),
        count("*").alias("n_in"),
        F.min("src_n_words").alias("min_words"),
        F.max("src_n_words").alias("max_words"),
        F.sum("src_n_words").alias("sum_words"),
        count_if(_source_is_larger()).alias("n_larger"),
        ends=("src", "dst"),
    )


def word_overlap(graph: Graph) -> DataFrame:
    """Compute the Jaccard similarity of the endpoints' word sets for each distinct edge, excluding self-loops."""
    edge_triplets = triplets(_with_word_sets(graph.simple()))
    total_words = word_count(_words_of("src")) + word_count(_words_of("dst"))
    return (
        edge_triplets.withColumn("n_shared", word_count(_shared_words()))
        .withColumn("n_either", total_words - col("n_shared"))
        .withColumn("similarity", try_divide("n_shared", "n_either"))
        .select("src", "dst", "n_shared", "n_either", "similarity")
    )


def neighborhood_top_word(graph: Graph) -> DataFrame:
    """Return the most common word among each vertex's distinct in-neighbors, excluding itself.

    Ties go to the word that sorts first. Words are shuffled as one row per edge and counted per
    destination. Only candidates for the top word reach the next shuffle.
    """
    hot_keys = find_hot_keys(graph.edges, "src", "dst")
    simple_graph = (
        graph.simple() if hot_keys["src"].slices else _simplify_by_source(graph)
    )
    encoded_graph = _with_words_as_text(_with_word_sets(simple_graph))
    size_bytes = estimated_bytes(graph.edges) + estimated_bytes(graph.vertices)
    n_partitions = VOTE_TASKS_PER_PARTITION * partitions_for(
        graph.edges.sparkSession, size_bytes, MIN_BYTES_PER_TASK
    )
    candidates = _top_word_candidates(
        triplets(encoded_graph, ends=("src",)), hot_keys["dst"], n_partitions
    )
    top_words = top_per_group(candidates, "dst", [desc("n_sources"), "word"], 1)
    dst_vertices = encoded_graph.vertices.toDF("dst", "dst_text", "dst_words")
    is_own = coalesce(array_contains(_words_from_text("dst"), col("word")), lit(False))
    return top_words.join(dst_vertices, "dst", "left").select(
        col("dst").alias("vertex_id"), "word", "n_sources", is_own.alias("is_own")
    )


def word_popularity(graph: Graph) -> DataFrame:
    """For each word, count the vertices that contain it, their incoming edges, and the edges between them."""
    in_degrees = graph.edges.groupBy(col("dst").alias("vertex_id")).count()
    vertex_counts = explode_words(
        graph.vertices.join(in_degrees, "vertex_id", "left")
    ).selectExpr(
        "word",
        "1L AS n_vertices",
        "coalesce(count, 0) AS n_in_edges",
        "0L AS n_inner_edges",
    )
    edge_triplets = triplets(_with_word_sets(graph.collapsed()))
    inner_edge_counts = edge_triplets.select(
        explode(_shared_words()).alias("word"), "n_edges"
    ).selectExpr(
        "word", "0L AS n_vertices", "0L AS n_in_edges", "n_edges AS n_inner_edges"
    )
    agg_exprs = [
        F.sum(name).alias(name)
        for name in ("n_vertices", "n_in_edges", "n_inner_edges")
    ]
    return vertex_counts.unionByName(inner_edge_counts).groupBy("word").agg(*agg_exprs)


def top_ranked_holders(vertices: DataFrame, ranks: DataFrame, k: int) -> DataFrame:
    """For each word, return the top `k` vertices that contain it, ranked by `pagerank`.

    Ranks are compared to nine decimals, so that summation order cannot break a true tie.
    """
    vertex_words = explode_words(vertices.join(ranks, "vertex_id"))
    top_vertices = top_per_group(
        vertex_words, "word", [F.round("pagerank", 9).desc(), "vertex_id"], k
    )
    return top_vertices.select("word", "place", "vertex_id", "pagerank")


def _with_word_counts(graph: Graph) -> Graph:
    return graph.with_attributes(n_words=word_count("words"))


def _with_word_sets(graph: Graph) -> Graph:
    return graph.with_attributes(words=distinct_words("words"))


def _with_words_as_text(graph: Graph) -> Graph:
    """Encode each word array as a `text` string to halve its shuffle size, where the round trip is lossless."""
    text = join_words("words")
    is_lossless = split(text, ",") == col("words")
    return graph.with_attributes(
        text=when(is_lossless, text), words=when(~is_lossless, col("words"))
    )


def _words_from_text(endpoint: str) -> Column:
    return coalesce(split(f"{endpoint}_text", ","), f"{endpoint}_words")


def _simplify_by_source(graph: Graph) -> Graph:
    """Compute `graph.simple()`, reusing the shuffle that a join on `src` needs. Each source goes to a single task."""
    repartitioned = replace(graph, edges=graph.edges.repartition("src"))
    return replace(repartitioned.simple(), raw_edges=graph.edges)


def _top_word_candidates(
    edge_triplets: DataFrame, hot_keys: HotKeys, n_partitions: int
) -> DataFrame:
    """Return (dst, word, n_sources) for each destination's top word, or for all its words if it is a hot key.

    Hot keys are salted, so no single salt bucket can determine their top word.
    """
    counts = (
        hot_keys.split(edge_triplets)
        .filter("src_text IS NOT NULL OR size(src_words) > 0")
        .repartition(n_partitions, "dst", hot_keys.salt)
        .select("dst", hot_keys.salt, explode(_words_from_text("src")).alias("word"))
        .groupBy("dst", hot_keys.salt, "word")
        .count()
    )
    grouped = counts.groupBy("dst", hot_keys.salt, when(hot_keys.is_hot(), col("word")))
    candidates = grouped.agg(expr("min(struct(-count, word, count)) AS best")).select(
        "dst", "best.word", "best.count"
    )
    return candidates.groupBy("dst", "word").agg(
        expr("coalesce(sum(count), 0) AS n_sources")
    )


def _source_is_larger() -> Column:
    return col("src_n_words") > col("dst_n_words")


def _words_of(endpoint: str) -> Column:
    return coalesce(f"{endpoint}_words", array())


def _shared_words() -> Column:
    return array_intersect(_words_of("src"), _words_of("dst"))
