"""Line-level quality filtering: remove lines that fail a rule and reject documents that lose too much text.

All logic uses built-in per-row expressions, so there are no shuffles or Python UDFs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    flatten,
    get,
    greatest,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fourfold.llm.expressions import (
    WORD_PATTERN,
    let_bind,
    count_matches,
    make_struct,
    array_sum,
    text_or_empty,
    words,
)
from fourfold.llm.frames import other_columns, with_struct_fields, with_text

SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]|:\s*+$"""
REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}+"
MENU_SEPARATOR_PATTERN = r"\s[|>»›•·/](?=\s)"

# Link and button labels, matched against the whole line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "next(?: page)?",
    "previous(?: page)?",
    "back to top",
    "read more",
    "skip to (?:main )?content",
    "(?:log|sign) ?(?:in|out|up)",
    "register",
    "contact us",
    "about us",
    "share(?: this)?",
    "print",
    "click here",
    "add to (?:cart|basket)",
)

# Phrases from boilerplate notices that sites repeat on every page.
NOTICE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "(?:uses?|use of|accept) cookies",
    "terms (?:of use|of service|and conditions)",
    "enable javascript",
    "javascript is (?:disabled|required)",
    "subscribe to our newsletter",
    "follow us on",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)

REPORT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "lost_share",
    "failed_rules",
    "clean_text",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level rules, followed by the document-level thresholds."""

    max_symbol_share: float = 0.1
    max_stacked_marks_per_word: float = 0.2
    max_separators_per_word: float = 0.15
    max_notice_words: int = 30

    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the cleaned text, quality metrics and filter result to each row.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, code points in words, and symbol characters.
    - `n_dup_lines`: number of lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a trigram that occurs more than once in the text.
    - `base_failed`: whether the text has too few words or too many repeated words.
    - `clean_text`, `failed_rules`: the text with failing lines removed, and the rules they failed.
    - `lost_share`: fraction of line characters removed; 0 for empty text.
    - `kept`: whether the base checks pass and `lost_share` is at most `max_lost_share`.

    All metrics are computed on the original text. Rows are evaluated independently, so null and
    duplicate ids have no effect. Null or empty text has no words and is rejected. Blank lines are kept.
    """
    return with_struct_fields(
        docs, _build_quality_report(text_or_empty(), rules), REPORT_COLUMNS
    )


def keep_good_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with cleaned text and the same columns as `docs`."""
    rows = docs.select(struct(*other_columns(docs, ())).alias("row"), "text")
    passing_rows = assess_quality(rows, rules).filter("kept")
    cleaned = passing_rows.select(
        col("row").withField("text", col("clean_text")).alias("row")
    ).select("row.*")
    return with_text(cleaned, col("text"))


def _build_quality_report(text: Column, rules: QualityRules) -> Column:
    def build_report(counts: Column, lines: Column) -> Column:
        passed = F.filter(lines, lambda line: line.failure.isNull())
        failed = F.filter(lines, lambda line: line.failure.isNotNull())
        lost_share = _count_characters(failed) / greatest(
            _count_characters(lines), lit(1)
        )
        too_repetitive = (
            100 * counts.n_repeat_words > rules.max_repeat_percent * counts.n_words
        )
        base_failed = (counts.n_words < rules.min_words) | too_repetitive
        return struct(
            counts.n_words,
            counts.word_chars,
            count_matches(text, SYMBOL_PATTERN),
            size(F.filter(lines, lambda line: line.is_repeat)).cast("long"),
            counts.n_repeat_words,
            base_failed,
            ~base_failed & (lost_share <= rules.max_lost_share),
            lost_share,
            sort_array(array_distinct(failed.failure)),
            array_join(passed.line, "\n"),
        )

    bindings = make_struct(
        counts=let_bind(words(text), _word_counts),
        lines=_evaluate_line_rules(text, rules),
    )
    return let_bind(bindings, lambda bound: build_report(bound.counts, bound.lines))


def _count_characters(lines: Column) -> Column:
    return array_sum(transform(lines, lambda line: length(line.line)))


def _evaluate_line_rules(text: Column, rules: QualityRules) -> Column:
    """Return the lines in order, each with its first failed rule. Sorting makes duplicates adjacent."""

    def evaluate_line(entry: Column, previous: Column) -> Column:
        has_word = entry.line.rlike(WORD_PATTERN)
        is_duplicate = has_word & entry.line.eqNullSafe(previous.line)
        failed_rule = let_bind(
            count_matches(entry.line, WORD_PATTERN),
            lambda n_words: _first_failed_rule(entry.line, n_words, rules),
        )
        failure = when(is_duplicate, "boilerplate:repeat").when(has_word, failed_rule)
        return make_struct(
            place=entry.place, line=entry.line, is_repeat=is_duplicate, failure=failure
        )

    indexed_lines = transform(
        split(text, "\n"), lambda line, index: make_struct(line=line, place=index)
    )
    return let_bind(
        sort_array(indexed_lines),
        lambda lines: sort_array(
            transform(lines, lambda entry, i: evaluate_line(entry, get(lines, i - 1)))
        ),
    )


def _first_failed_rule(line: Column, n_words: Column, rules: QualityRules) -> Column:
    def exceeds_limit(pattern: str, limit: Column) -> Column:
        return count_matches(line, pattern) > greatest(limit, lit(1))

    is_menu_label = line.rlike(rf"(?i)^\W*+(?:{'|'.join(MENU_LABELS)})\W*+$")
    has_notice = line.rlike(rf"(?iu)\b(?:{'|'.join(NOTICE_PHRASES)})\b")
    return (
        when(
            exceeds_limit(
                MENU_SEPARATOR_PATTERN, rules.max_separators_per_word * n_words
            ),
            "navigation:menu",
        )
        .when(is_menu_label, "navigation:label")
        .when((n_words <= rules.max_notice_words) & has_notice, "boilerplate:notice")
        .when(
            exceeds_limit(SYMBOL_PATTERN, rules.max_symbol_share * length(line)),
            "punctuation:symbols",
        )
        .when(
            exceeds_limit(
                REPEATED_PUNCTUATION_PATTERN, rules.max_stacked_marks_per_word * n_words
            ),
            "punctuation:stacked",
        )
        .when(~line.rlike(SENTENCE_END_PATTERN), "punctuation:no_sentence")
    )


def _word_counts(tokens: Column) -> Column:
    return make_struct(
        n_words=size(tokens).cast("long"),
        word_chars=length(array_join(tokens, "")).cast("long"),
        n_repeat_words=_count_repeated_words(tokens).cast("long"),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a duplicate trigram. Trigrams are compared by 64-bit hash."""

    def count_covered_words(trigrams: Column) -> Column:
        duplicates = F.filter(
            trigrams,
            lambda trigram, i: (trigram.key == get(trigrams, i - 1).key)
            | (trigram.key == get(trigrams, i + 1).key),
        )
        positions = transform(
            duplicates, lambda trigram: sequence(trigram.start, trigram.start + 2)
        )
        return size(array_distinct(flatten(positions)))

    hashed_trigrams = transform(
        F.slice(tokens, 1, greatest(size(tokens) - 2, lit(0))),
        lambda token, i: make_struct(
            key=xxhash64(token, get(tokens, i + 1), get(tokens, i + 2)), start=i
        ),
    )
    return let_bind(sort_array(hashed_trigrams), count_covered_words)
