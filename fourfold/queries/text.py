"""Anagram queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from fourfold.functions.text import distinct_words
from fourfold.jobs.anagrams import merge_into_index, sort_anagrams
from fourfold.operators import anagrams
from fourfold.plans.lineage import checkpoint, scratch_path
from fourfold.queries.inputs import (
    scratch_store,
    read_repartitioned_table,
    export_text_files,
)
from fourfold.sources.tables import read_table


def document_anagram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents' anagram groups with all their words, numbered by descending size."""
    groups = anagrams.sorted_anagram_groups(
        read_repartitioned_table(spark, data_dir, "documents"), "text"
    )
    return groups.withColumn("words", anagrams.concat_group_members(" ")).drop(
        "members"
    )


def anagram_sort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-to-file anagram sort on the corpus and return one row per output line."""
    corpus_path = export_text_files(spark, data_dir, "corpus_lines")
    return sort_anagrams(spark, corpus_path, scratch_path(spark, "anagrams"))


def merge_anagram_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the documents, merge in the corpus, and return each word's count before and after the merge."""
    index = scratch_store(spark, "word-index")
    before = merge_into_index(
        read_repartitioned_table(spark, data_dir, "documents"),
        index,
        "documents",
        column="text",
    )
    after = merge_into_index(_read_corpus(spark, data_dir), index, "corpus")
    joined = after.join(
        before.withColumnRenamed("n", "n_before"), ["word", "anagram_key"], "left"
    )
    return joined.selectExpr(
        "word", "anagram_key", "coalesce(n_before, 0) AS n_before", "n AS n_after"
    )


def keyed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every corpus token with its position and anagram key."""
    tokens = anagrams.tokenize(
        _read_corpus(spark, data_dir).select("line_id", "line"), "line"
    )
    return anagrams.with_anagram_key(tokens)


def anagram_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's token count, distinct word and file counts, and most frequent word."""
    sizes = anagrams.anagram_group_sizes(
        _read_corpus(spark, data_dir), "line", "file_name"
    )
    return sizes.selectExpr(
        "anagram_key", "group_size", "n_words", "n_sources AS n_files", "top_word"
    )


def distinct_anagram_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus's sets of distinct anagrams, with words normalized to lowercase letters only."""
    return anagrams.distinct_anagram_sets(
        anagrams.count_words(_read_corpus(spark, data_dir), "line")
    )


def top_anagram_groups_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest anagram groups in each corpus file."""
    return anagrams.top_anagram_groups(
        _read_corpus(spark, data_dir), "line", "file_name", k=10
    )


def vertex_word_anagram_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vertex word, return the number of its anagrams in the corpus and the most frequent one."""
    vertices = read_table(spark, data_dir, "graph_vertices")
    words = vertices.select(explode(distinct_words("words")).alias("word")).distinct()
    counts = checkpoint(anagrams.count_words(_read_corpus(spark, data_dir), "line"))
    return anagrams.find_anagrams(words, counts.frame)


def approx_vocabulary_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of words and anagram groups for each corpus file."""
    return anagrams.estimate_vocabulary(
        _read_corpus(spark, data_dir), "line", "file_name"
    )


def approx_heavy_anagram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter groups (about 0.2% of the corpus or more) using a single-pass sketch."""
    return anagrams.heavy_anagram_groups(
        _read_corpus(spark, data_dir), "line", min_share=0.002
    )


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned_table(spark, data_dir, "corpus_lines")
