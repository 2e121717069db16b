"""Anagram group sizes over a stream of text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from fourfold.operators.anagrams import tokenize, with_anagram_key
from fourfold.sources.store import Store, Table
from fourfold.streaming.batches import batch_marker, for_each_batch

GROUPS = Table(
    "groups",
    "anagram_key string, group_size bigint, n_words bigint, first_line_id bigint",
    key=("anagram_key",),
    merge=(
        "sum(group_size) AS group_size",
        "sum(n_words) AS n_words",
        "min(first_line_id) AS first_line_id",
    ),
)


def maintain_groups(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Incrementally update `GROUPS` from a stream of (line_id, line) rows.

    Spark's state store tracks the words seen so far, and each micro-batch looks up only the words it contains.
    Partial aggregation means a frequent word shuffles one row per task rather than one per occurrence.
    """
    tokens = tokenize(lines, "line")
    markers_by_word = tokens.select("word", batch_marker().alias("stamp")).groupBy(
        "word"
    )
    new_words = markers_by_word.agg(expr("min(stamp) = max(stamp) AS is_new")).filter(
        "is_new"
    )
    changes = tokens.selectExpr(
        "word", "1L AS group_size", "0L AS n_words", "line_id AS first_line_id"
    )
    return for_each_batch(
        changes.union(new_words.selectExpr("word", "0L", "1L", "NULL")),
        store,
        _upsert_group_changes,
    )


def _upsert_group_changes(changes: DataFrame, store: Store, tag: str) -> None:
    word_totals = changes.groupBy("word").agg(*map(expr, GROUPS.merge))
    store.commit(tag, upsert={GROUPS: GROUPS.fold(with_anagram_key(word_totals))})
