"""Column expressions over full texts. Each runs in at most O(n log n) time in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def make_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it at each reference, and for each element inside a lambda.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with `combine`, doubling the stride at each step."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(get(acc, i - stride), value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        last_step = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), array, apply_step)

    return let_bind(values, scan)


def find_matches(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = length
) -> Column:
    """Find the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each match is a struct of its `value`, its `start` and exclusive `end` as measured by `length_fn`,
    and the unmatched text `before` and `after` it.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda value, i: length_fn(get(gaps, i)) + length_fn(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda end, i: make_struct(
                start=end - length_fn(get(matches, i)),
                end=end,
                value=get(matches, i),
                before=get(gaps, i),
                after=get(gaps, i + 1),
            ),
        )

    def with_gaps(matches: Column) -> Column:
        return let_bind(
            when(size(matches) > 0, split(text, pattern)),
            lambda gaps: build_spans(matches, gaps),
        )

    return let_bind(regexp_extract_all(text, pattern, 0), with_gaps)
