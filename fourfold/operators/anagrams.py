"""Anagram grouping.

Word frequencies are heavily skewed in any corpus, so occurrences are pre-aggregated into counts.
Keys are then computed once per distinct word, and each group is stored as (word, count) members
that are expanded only when the full text is needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    posexplode,
    repeat,
    sort_array,
    struct,
    transform,
)

from fourfold.functions.text import anagram_key, normalize_word, tokens
from fourfold.plans.joins import lookup_join
from fourfold.plans.lineage import checkpoint
from fourfold.plans.ordering import number_rows, top_per_group

# 2**13 HyperLogLog registers give distinct counts a standard error of about 1.1%.
VOCABULARY_SKETCH_BITS = 13


def tokenize(texts: DataFrame, text_col: str) -> DataFrame:
    """Explode a text column into one row per token, with a 0-based `token_no` and `word`."""
    exploded = texts.select("*", posexplode(tokens(text_col)).alias("token_no", "word"))
    return exploded.drop(text_col).withColumn(
        "token_no", col("token_no").cast("bigint")
    )


def with_anagram_key(words: DataFrame) -> DataFrame:
    """Add the `anagram_key` of each `word`."""
    return words.withColumn("anagram_key", anagram_key("word"))


def count_words(texts: DataFrame, text_col: str, *group_cols: str) -> DataFrame:
    """Count each distinct token per `group_cols`, returning `word`, its count `n`, and `anagram_key`."""
    counts = (
        tokenize(texts, text_col)
        .groupBy(*group_cols, "word")
        .agg(count("*").alias("n"))
    )
    return with_anagram_key(counts)


def anagram_groups(counts: DataFrame) -> DataFrame:
    """Aggregate word counts into (anagram_key, group_size, members), with members sorted by word."""
    return counts.groupBy("anagram_key").agg(
        F.sum("n").alias("group_size"),
        sort_array(collect_list(struct("word", "n"))).alias("members"),
    )


def concat_group_members(separator: str) -> Column:
    """Concatenate every word occurrence in a group's `members`, delimited by `separator`."""

    def expand_member(member: Column) -> Column:
        repeats = repeat(
            concat(lit(separator), member.word), (member.n - 1).cast("int")
        )
        return concat(member.word, repeats)

    return array_join(transform("members", expand_member), separator)


def sorted_anagram_groups(texts: DataFrame, text_col: str) -> DataFrame:
    """Return all `anagram_groups` of a text column as (anagram_key, group_no, group_size, members).

    `group_no` is 1-based, ordered by descending size and then by key. Only keys and sizes are sorted,
    so the members are shuffled once and the largest groups do not end up in one task.
    """
    counts = checkpoint(count_words(texts, text_col)).frame
    sizes = counts.groupBy("anagram_key").agg(F.sum("n").alias("group_size"))
    positions = number_rows(sizes, [desc("group_size"), "anagram_key"]).all()
    numbered_groups = anagram_groups(counts).join(
        positions.drop("group_size"), "anagram_key"
    )
    return numbered_groups.selectExpr(
        "anagram_key", "position + 1 AS group_no", "group_size", "members"
    )


def rank_sizes(groups: DataFrame) -> DataFrame:
    """Return one row per `group_size`, with `size_rank`, `n_tokens` and the running total `tokens_before`.

    N tokens produce at most sqrt(2N) distinct sizes, a few million for the largest corpus, so this
    histogram is small enough for an unpartitioned window.
    """
    histogram = groups.groupBy("group_size").agg(
        count("*").alias("n_groups"), F.sum("group_size").alias("n_tokens")
    )
    cumulative_window = Window.orderBy(desc("group_size"))
    return histogram.select(
        "group_size",
        (F.sum("n_groups").over(cumulative_window) - col("n_groups") + 1).alias(
            "size_rank"
        ),
        "n_tokens",
        (F.sum("n_tokens").over(cumulative_window) - col("n_tokens")).alias(
            "tokens_before"
        ),
    )


def anagram_group_sizes(texts: DataFrame, text_col: str, source_col: str) -> DataFrame:
    """Compute each group's group_size, n_words, n_sources and top_word without collecting its members."""
    # Checkpoint because both aggregations below reuse these counts and tokenizing is the expensive step.
    source_counts = checkpoint(count_words(texts, text_col, source_col)).frame
    word_counts = source_counts.groupBy("anagram_key", "word").agg(
        F.sum("n").alias("n")
    )
    sizes = word_counts.groupBy("anagram_key").agg(
        F.sum("n").alias("group_size"),
        count("*").alias("n_words"),
        F.min(struct(-col("n"), "word"))["word"].alias("top_word"),
    )
    sources = source_counts.groupBy("anagram_key").agg(
        count_distinct(source_col).alias("n_sources")
    )
    return sizes.join(sources, "anagram_key")


def distinct_anagram_sets(counts: DataFrame) -> DataFrame:
    """Return sets of two or more distinct words that are anagrams, ignoring case and punctuation."""
    normalized_counts = counts.groupBy(normalize_word("word").alias("word")).agg(
        F.sum("n").alias("n")
    )
    # No other word shares the empty string's key, so the final filter drops it too.
    return (
        with_anagram_key(normalized_counts)
        .groupBy("anagram_key")
        .agg(
            count("*").alias("n_words"),
            array_join(sort_array(collect_list("word")), " ").alias("words"),
            F.sum("n").alias("n_occurrences"),
        )
        .filter(col("n_words") >= 2)
    )


def top_anagram_groups(
    texts: DataFrame, text_col: str, source_col: str, k: int
) -> DataFrame:
    """Return the `k` largest groups per source, with each group's share of that source's tokens."""
    counts = count_words(texts, text_col, source_col)
    groups = checkpoint(
        counts.groupBy(source_col, "anagram_key").agg(F.sum("n").alias("group_size"))
    )
    totals = groups.frame.groupBy(source_col).agg(F.sum("group_size").alias("n_tokens"))
    top_groups = top_per_group(
        groups.frame, source_col, [desc("group_size"), "anagram_key"], k
    )
    share = (col("group_size") / col("n_tokens")).alias("token_share")
    return top_groups.join(totals, source_col).select(
        source_col, "place", "anagram_key", "group_size", share
    )


def find_anagrams(words: DataFrame, counts: DataFrame) -> DataFrame:
    """For each distinct `word`, summarize its anagrams in `counts`.

    To avoid a pairwise join, each group is reduced to its totals and its two most frequent words.
    A word's anagrams are its group excluding the word itself.
    """
    totals = counts.groupBy("anagram_key").agg(
        count("*").alias("n_words"), F.sum("n").alias("group_size")
    )
    top_words = (
        top_per_group(counts, "anagram_key", [desc("n"), "word"], 2)
        .groupBy("anagram_key")
        .agg(sort_array(collect_list(struct("place", "word")))["word"].alias("leaders"))
    )
    query_words = with_anagram_key(
        words.join(counts.select("word", "n"), "word", "left")
    )
    joined = lookup_join(
        query_words, totals.join(top_words, "anagram_key"), "anagram_key", "left"
    )
    return joined.selectExpr(
        "word",
        "coalesce(n_words, 0) - int(n IS NOT NULL) AS n_anagrams",
        "coalesce(group_size, 0) - coalesce(n, 0) AS n_occurrences",
        "get(array_remove(leaders, word), 0) AS best_anagram",
    )


def estimate_vocabulary(texts: DataFrame, text_col: str, source_col: str) -> DataFrame:
    """Return each source's token count and approximate distinct counts of words and groups."""

    def approx_distinct(value: Column | str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(value, VOCABULARY_SKETCH_BITS))

    return (
        tokenize(texts, text_col)
        .groupBy(source_col)
        .agg(
            count("*").alias("n_tokens"),
            approx_distinct("word").alias("approx_words"),
            approx_distinct(anagram_key("word")).alias("approx_groups"),
        )
    )


def heavy_anagram_groups(
    texts: DataFrame, text_col: str, min_share: float
) -> DataFrame:
    """Find heavy hitters: all groups with at least `min_share` of the tokens, and none below half that.

    A single pass builds a frequent-items sketch per task, and only the sketches are shuffled. A
    sketch tracking m items has an error below 3.5 / m of the token count, and m is chosen to keep
    that under a quarter of `min_share`. The threshold is midway between `min_share / 2` and `min_share`.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(20 / min_share)
    summary = with_anagram_key(tokenize(texts, text_col)).agg(
        count("*").alias("n_tokens"),
        expr(f"approx_top_k(anagram_key, {top_k}, {max_items_tracked})").alias(
            "heaviest"
        ),
    )
    groups = summary.select(
        inline("heaviest").alias("anagram_key", "approx_size"), "n_tokens"
    )
    return groups.filter(col("approx_size") >= 0.75 * min_share * col("n_tokens"))
