"""Tests that compare scaled sketch estimates with exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from fourfold.llm import fingerprints
from fourfold.llm.fingerprints import (
    compare_texts,
    containment_in_corpus,
    merge,
    build_sketch,
    downsample_sketch,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.checks import collect_tuples


def shingles(text):
    data = text.encode()
    return (
        {data[start : start + 16] for start in range(max(len(data) - 15, 1))}
        if data
        else set()
    )


def make_pairs_df(spark, *rows):
    return spark.createDataFrame(rows, "text string, other string")


def test_estimates_are_exact_without_sampling(spark):
    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS[:-1]] + [
        "a",
        "a\x00",
        "fifteen bytes..",
        "sixteen bytes...",
    ]
    rows = [(text, other) for text in texts for other in (*texts, text[:40] + " tail")]
    for row in compare_texts(
        make_pairs_df(spark, *rows), "other", fraction=1
    ).collect():
        left = shingles(row.text)
        right = shingles(row.other)
        assert len(row.fingerprint) == 16 * len(left) and (
            row.fingerprint == row.other_fingerprint
        ) == (left == right)
        assert row.near_other == (
            len(left & right) / len(left | right) if left | right else 1
        )
        assert row.within_other == (len(left & right) / len(left) if left else None)


def test_containment_detects_excerpt_despite_low_jaccard_similarity(spark):
    page = generate_text(1, 600)
    book = generate_text(2, 60_000)
    row = compare_texts(
        make_pairs_df(spark, (page, book + page[: len(page) // 2])), "other"
    ).first()
    assert row.within_other == pytest.approx(0.5, abs=0.1) and row.near_other < 0.02
    assert len(row.other_fingerprint) / 16 == pytest.approx(
        len(shingles(book)) * fingerprints.DEFAULT_SAMPLE_FRACTION, rel=0.05
    )


@pytest.mark.parametrize("n_words", [3, 400])
def test_merged_and_downsampled_sketches_match_direct_sketch(spark, n_words):
    text = generate_text(1, n_words)
    split_index = text.index(" ", len(text) // 4)
    parts = spark.createDataFrame(
        [(text, text[: split_index + 16], text[split_index:])],
        "whole string, head string, tail string",
    )
    sketches = parts.select(
        *(build_sketch(col(name)).alias(name) for name in parts.columns),
        build_sketch(col("whole"), 0.5).alias("dense"),
    )
    ((expected, merged, downsampled),) = collect_tuples(
        sketches.select(
            "whole",
            merge(col("head"), col("tail")),
            downsample_sketch(col("dense"), 1 / 32),
        )
    )
    assert expected and expected == merged == downsampled


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "fingerprint"
    )
    actual = collect_tuples(compare_texts(docs).select("text", "fingerprint"))
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        bool(text) == bool(fingerprint) for text, fingerprint in actual
    )
    assert len({fingerprint for _, fingerprint in actual}) == len(
        {text or "" for text, _ in actual}
    )
    assert compare_texts(make_documents_df(spark, [])).collect() == []


def test_computes_containment_across_corpus(spark):
    corpus = make_documents_df(spark, [(k, generate_text(k, 300)) for k in range(3)])
    docs = make_documents_df(
        spark,
        [
            (1, f"{generate_text(0, 300)} {generate_text(2, 300)}"),
            (2, "quite other words " * 9 + generate_text(9, 300).upper()),
            (3, None),
            (3, None),
        ],
    )
    actual = dict(
        collect_tuples(
            containment_in_corpus(docs, corpus).select("doc_id", "containment")
        )
    )
    assert actual == {1: pytest.approx(1, abs=0.03), 2: 0, 3: None}
