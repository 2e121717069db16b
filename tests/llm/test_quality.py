"""Test quality metrics against a pure-Python reference and each line filter on a synthetic page."""

import re
from collections import Counter

import pytest

from fourfold.llm.quality import REPORT_COLUMNS, assess_quality, keep_good_documents
from fourfold.llm.queries import quality_verdicts
from tests.llm.support import (
    make_documents_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support.checks import (
    assert_same_rows,
    get_executed_plan,
    read_stored_rows,
    collect_tuples,
)

BAD_LINES = {
    "Home | News | Sport | Weather": "navigation:menu",
    "Shop > Garden > Tools.": "navigation:menu",
    "  Read more...": "navigation:label",
    "This site uses cookies to improve your visit.": "boilerplate:notice",
    "buy$$$ now### cheap***.": "punctuation:symbols",
    "WOW!!! SO!!! GOOD!!!": "punctuation:stacked",
    "a heading without an end": "punctuation:no_sentence",
}


def reference_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference(spark, corpus_dir, corpus):
    rows = collect_tuples(quality_verdicts(spark, corpus_dir))
    assert_same_rows(
        [row[:7] for row in rows],
        [(doc_id, *reference_metrics(text)) for doc_id, text in corpus],
    )
    assert not any(
        base_failed and kept for *_, base_failed, kept in (row[:8] for row in rows)
    )


def test_filter_decisions_match_quality_labels(spark, data_root):
    quality_labels = {
        row["doc_id"]: row["quality"]
        for row in read_stored_rows(f"{data_root}/sf0.01", "labels")
    }
    rows = (
        quality_verdicts(spark, f"{data_root}/sf0.01")
        .filter("NOT base_failed")
        .collect()
    )
    assert all(
        row.kept == quality_labels[row.doc_id]
        for row in rows
        if row.doc_id in quality_labels
    )


def test_removes_only_lines_that_fail_a_rule(spark):
    prefix = generate_text(1, 20)
    suffix = 'He said: "It costs 5% more."\n\n终于完成了。\n' + generate_text(2, 60)
    rule_by_line = BAD_LINES | {prefix: "boilerplate:repeat"}
    docs_df = make_documents_df(
        spark,
        [(k, f"{prefix}\n{line}\n{suffix}") for k, line in enumerate(rule_by_line)],
    )
    result_df = (
        assess_quality(docs_df)
        .orderBy("doc_id")
        .select("failed_rules", "clean_text", "kept")
    )
    assert collect_tuples(result_df) == [
        ([rule], f"{prefix}\n{suffix}", True) for rule in rule_by_line.values()
    ]


@pytest.mark.parametrize(("lost", "kept"), [(300, True), (301, False)])
def test_drops_document_when_removed_fraction_exceeds_threshold(spark, lost, kept):
    docs_df = make_documents_df(
        spark, [(1, generate_text(1, 100)[:700] + "\n" + "x" * lost)]
    )
    assert assess_quality(docs_df).first().kept is kept


def test_filter_preserves_input_columns_despite_name_collisions(spark):
    text = generate_text(1, 60)
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(1, f"Menu\n{text}"), (2, None), (None, text)]),
        *REPORT_COLUMNS,
    )
    filtered_df = keep_good_documents(docs_df)
    assert filtered_df.schema.simpleString() == docs_df.schema.simpleString()
    assert_same_rows(
        collect_tuples(filtered_df.select("doc_id", "text", "n_chars", "kept")),
        [(k, text, len(text), "extra") for k in (1, None)],
    )
    assert assess_quality(docs_df).filter("kept").count() == 2


def test_rules_run_once_in_jvm_without_shuffle(spark, data_root):
    plan = get_executed_plan(
        keep_good_documents(
            spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
        )
    )
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("navigation:menu") == 1
    )
