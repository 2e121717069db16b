"""Property-based tests that check invariants on generated input."""

import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fourfold.operators.anagrams import count_words
from fourfold.operators.learning.model import load_model
from fourfold.operators.learning.scoring import logistic_updates
from fourfold.plans.actions import summary_frame
from fourfold.sources.lines import (
    parse_edge_lines,
    parse_link_lines,
    parse_vertex_lines,
)
from tests.support.checks import collect_tuples

# Each Hypothesis example runs a Spark job, so use a few examples with many rows each.
FAST_SETTINGS = settings(max_examples=8, deadline=None, database=None, derandomize=True)

_FRAGMENTS = [
    "1",
    "07",
    "-",
    "+",
    " ",
    " ",
    "\t",
    "\x0b",
    "\r",
    ",",
    ",",
    "#",
    "a",
    ".",
    " ",
    str(2**63),
]
LINES = st.lists(
    st.lists(st.sampled_from(_FRAGMENTS), max_size=4), min_size=30, max_size=60
).map(
    lambda suffixes: [
        prefix + "".join(suffix)
        for suffix in suffixes
        for prefix in ("", "5", "5 ", "-5 6")
    ]
)


@FAST_SETTINGS
@given(LINES)
def test_line_parsers_match_python_split(spark, lines):
    lines_df = summary_frame(spark, [(line,) for line in lines], "line string")
    for line, *actual in collect_tuples(
        parse_edge_lines(lines_df).select("line", "status", "src", "dst")
    ):
        assert actual == _parse_endpoints(line.split(" "))
    for line, *actual in collect_tuples(
        parse_link_lines(lines_df).select("line", "status", "src", "dst")
    ):
        is_skipped = line[:1] in ("", "#")
        assert actual == (
            ["skipped", None, None]
            if is_skipped
            else _parse_endpoints(re.split("[ \t\x0b\r]+", line))
        )
    for line, *actual in collect_tuples(
        parse_vertex_lines(lines_df).select("line", "vertex_id", "words")
    ):
        raw_id, raw_words, *_ = [*line.split(" "), ""]
        words = raw_words.rstrip(",").split(",") if raw_words.rstrip(",") else []
        assert actual == (
            [_parse_integer(raw_id), words]
            if raw_words and _parse_integer(raw_id) is not None
            else [None, None]
        )


@FAST_SETTINGS
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \t\n\x0b")),
        min_size=20,
    )
)
def test_tokens_are_counted_and_keyed_by_sorted_code_points(spark, texts):
    counts_df = count_words(
        summary_frame(spark, [(text,) for text in texts], "text string"), "text"
    )
    expected_counts = Counter(
        word for text in texts for word in re.findall("[^ \t\n\r\f]+", text)
    )
    assert sorted(collect_tuples(counts_df)) == sorted(
        (word, n, "".join(sorted(word))) for word, n in expected_counts.items()
    )


@FAST_SETTINGS
@given(
    st.sampled_from([-1, 1]),
    st.lists(st.tuples(st.integers(0, 3), st.floats(-2, 2)), min_size=1),
)
def test_logistic_update_equals_negative_loss_gradient(spark, label, entries):
    weights = {0: 0.5, 1: -1.5}

    def loss(perturbed_feature, epsilon):
        margin = sum(
            (weights.get(f, 1.0) + epsilon * (f == perturbed_feature)) * value
            for f, value in entries
        )
        return math.log1p(math.exp(-label * margin))

    schema = "example_id bigint, label bigint, feat_index array<bigint>, feat_value array<double>"
    example_df = summary_frame(spark, [(1, label, *zip(*entries, strict=True))], schema)
    model = load_model(
        summary_frame(spark, list(weights.items()), "feature bigint, weight float")
    )
    deltas = {
        feature: delta
        for _, feature, delta in collect_tuples(
            logistic_updates(example_df, model, rate=1.0)
        )
    }
    assert deltas == pytest.approx(
        {f: (loss(f, -1e-5) - loss(f, 1e-5)) / 2e-5 for f, _ in entries}, abs=1e-6
    )


def _parse_integer(field):
    if re.fullmatch("[+-]?[0-9]+", field) and -(2**63) <= int(field) < 2**63:
        return int(field)
    return None


def _parse_endpoints(fields):
    endpoints = [_parse_integer(field) for field in [*fields, ""][:2]]
    return ["malformed", None, None] if None in endpoints else ["good", *endpoints]
