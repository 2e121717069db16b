"""Text jobs that build the sorted anagram listing and maintain the stored word index."""

from pyspark.sql import DataFrame, SparkSession

from fourfold.operators.anagrams import count_words
from fourfold.sources.groups import write_groups
from fourfold.sources.lines import read_lines
from fourfold.sources.outputs import OutputPublisher
from fourfold.sources.store import Store, Table

WORD_INDEX = Table(
    "word_index",
    "word string, anagram_key string, n bigint",
    key=("word", "anagram_key"),
    merge=("sum(n) AS n",),
)


def sort_anagrams(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write the anagram groups in a directory of text files to `final`, largest first.

    Returns (anagram_key, group_size, size_rank, line).
    """
    word_counts = count_words(read_lines(spark, input_path), "line")
    return write_groups(word_counts, OutputPublisher(spark, output_path), "final")


def merge_into_index(
    texts: DataFrame, store: Store, batch: str, column: str = "line"
) -> DataFrame:
    """Merge one batch's word counts into the stored index and return (word, anagram_key, n).

    Only the new text is read. Rerunning an already committed `batch` is a no-op.
    """
    store.commit(batch, upsert={WORD_INDEX: count_words(texts, column)})
    return store.read(WORD_INDEX)
