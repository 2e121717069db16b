"""Test repeated span removal against a pure-Python reference that indexes every n-gram."""

import hashlib
import random

import pytest

from fourfold.llm.queries import repeated_span_removal
from fourfold.llm.substrings import RESULT_COLUMNS, remove_repeated_spans
from tests.llm.support import (
    make_documents_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support.checks import assert_same_rows, collect_tuples


def reference_retained_words(rows, width):
    """Return (doc_id, n_words, retained words) for each row after removing repeated n-grams."""

    def extract_ngrams(doc_id, words):
        starts = range(len(words) - width + 1) if doc_id is not None else ()
        return [
            (tuple(words[start : start + width]), (doc_id, start)) for start in starts
        ]

    first_occurrence, results = {}, []
    for doc_id, text in rows:
        for ngram, location in extract_ngrams(doc_id, split_words(text)):
            first_occurrence[ngram] = min(
                location, first_occurrence.get(ngram, location)
            )
    for doc_id, text in rows:
        words = split_words(text)
        removed_positions = {
            location[1] + k
            for ngram, location in extract_ngrams(doc_id, words)
            if first_occurrence[ngram] < location
            for k in range(width)
        }
        results.append(
            (
                doc_id,
                len(words),
                [word for k, word in enumerate(words) if k not in removed_positions],
            )
        )
    return results


def test_digests_match_reference(spark, corpus_dir, corpus):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, n_words, retained_words in reference_retained_words(corpus, 20)
    ]
    assert_same_rows(collect_tuples(repeated_span_removal(spark, corpus_dir)), expected)


@pytest.mark.parametrize(
    ("alphabet", "width", "broadcast"),
    [("ab", 14, True), ("abc", 8, False), ("abcdefgh", 1, True)],
)
def test_removes_overlapping_repeats_across_shards(
    spark, request, alphabet, width, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(width)
    rows = [
        (
            rng.randrange(-10, 20),
            " ".join(rng.choices(alphabet, k=rng.choice([0, 13, 14, 270, 700]))),
        )
        for _ in range(40)
    ]
    rows += [(50, "a " * 900), (None, rows[0][1]), *rows[:3]]
    actual = remove_repeated_spans(
        make_documents_df(spark, rows), width, sections_per_shard=3, visits_per_task=5
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.n_words, split_words(row.clean_text)) for row in actual],
        reference_retained_words(rows, width),
    )
    assert all(
        row.n_removed == row.n_words - len(split_words(row.clean_text))
        for row in actual
    )


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    passage = generate_text(-1, 60)
    rows = [(k, f"own{k}\tstart{k}  {passage}\n\nend{k} here") for k in range(300)]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows[::-1]), *RESULT_COLUMNS
    )
    first_row, *other_rows = (
        remove_repeated_spans(docs_df, visits_per_task=50).orderBy("doc_id").collect()
    )
    assert (first_row.clean_text, first_row.spans, first_row.key) == (
        rows[0][1],
        [],
        "extra",
    )
    for row in other_rows:
        assert (row.clean_text, row.spans) == (
            f"own{row.doc_id}\tstart{row.doc_id}  end{row.doc_id} here",
            [(2, 62)],
        )
