"""Column expressions for tokenization, anagram keys and word arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
)

# Tokens are delimited only by space, tab, LF, CR or form feed; `\s` would also split on a vertical tab.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(text: Column | str) -> Column:
    """Split text into tokens, preserving order, case and punctuation."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def anagram_key(word: Column | str) -> Column:
    """Return the word with its code points sorted in ascending order."""
    return array_join(sort_array(split(word, "")), "")


def normalize_word(word: Column | str) -> Column:
    """Lowercase a word and remove all non-letter characters."""
    return regexp_replace(lower(word), r"\P{L}+", "")


def distinct_words(words: Column | str) -> Column:
    """Return the distinct non-null, non-empty words in an array, or an empty array for null input."""
    return coalesce(array_except(words, array(lit(""), lit(None))), array())


def word_count(words: Column | str) -> Column:
    """Return the size of a word array, or null for null input."""
    return array_size(words).cast("bigint")


def join_words(words: Column | str) -> Column:
    """Serialize a word array in the vertex file format: comma-separated, with nulls as empty strings."""
    return array_join(words, ",", "")
