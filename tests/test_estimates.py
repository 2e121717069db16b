"""Approximate queries must match the exact results within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from fourfold.operators.learning.metrics import draw_sample
from fourfold.queries import graph, graph_sql, learning, text, text_sql
from tests.support import plain_learning as plain
from tests.support.checks import run_sql, collect_tuples


def test_vocabulary_by_file(spark, data_dir):
    exact_sql = f"""
    SELECT file_name, count(*), count(DISTINCT word), count(DISTINCT anagram_key)
    FROM ({text_sql.CORPUS_TOKENS}) GROUP BY file_name"""
    estimated = sorted(collect_tuples(text.approx_vocabulary_by_file(spark, data_dir)))
    for actual, expected in zip(
        estimated, sorted(collect_tuples(run_sql(data_dir, exact_sql))), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.1, abs=2)


def test_heavy_anagram_groups(spark, data_dir):
    exact_sql = f"SELECT anagram_key, count(*) FROM ({text_sql.CORPUS_TOKENS}) GROUP BY anagram_key"
    exact_sizes = dict(collect_tuples(run_sql(data_dir, exact_sql)))
    total = sum(exact_sizes.values())
    estimated = collect_tuples(text.approx_heavy_anagram_groups(spark, data_dir))
    assert {row[0] for row in estimated} >= {
        key for key, n in exact_sizes.items() if n >= 0.002 * total
    }
    for key, size, n_tokens in estimated:
        assert n_tokens == total and exact_sizes[key] >= 0.001 * total
        assert abs(size - exact_sizes[key]) <= 0.001 * total


def test_two_hop_reach(spark, data_dir):
    sources = defaultdict(set)
    for src, dst in collect_tuples(
        run_sql(data_dir, f"WITH {graph_sql.STORED_GRAPH} FROM edges")
    ):
        sources[src].add(src)
        sources[dst] |= {src, dst}
    exact = [
        (v, len(set().union(*(sources[u] for u in neighbors))))
        for v, neighbors in sources.items()
    ]
    _assert_mostly_close(
        collect_tuples(graph.approx_two_hop_reach(spark, data_dir)), exact
    )


def test_neighborhood_vocabulary(spark, data_dir):
    exact_sql = f"""
    WITH {graph_sql.STORED_GRAPH}, numbered AS (SELECT *, row_number() OVER () AS k FROM edges)
    SELECT dst, count(DISTINCT k), count(DISTINCT word)
    FROM numbered LEFT JOIN holds ON vertex_id = src GROUP BY dst"""
    estimated = collect_tuples(graph.approx_neighborhood_vocabulary(spark, data_dir))
    _assert_mostly_close(estimated, collect_tuples(run_sql(data_dir, exact_sql)))


def test_margin_quantiles(spark, data_dir):
    weights = plain.read_stored_weights(data_dir)
    margins = defaultdict(list)
    for example in plain.table_examples(data_dir):
        margins[example.label].append(plain.margin(example, weights))
    rows = sorted(collect_tuples(learning.approx_margin_quantiles(spark, data_dir)))
    percentiles = (1, 5, 25, 50, 75, 95, 99)
    assert [row[:2] for row in rows] == [
        (label, p) for label in sorted(margins) for p in percentiles
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for label, percentile, n, estimate in rows:
        values = np.array(margins[label])
        assert n == len(values)
        assert 100 * np.mean(values < estimate - 1e-6) <= percentile + 0.5
        assert 100 * np.mean(values > estimate + 1e-6) <= 100.5 - percentile


def test_small_holdout_is_fully_sampled(spark, data_dir):
    holdout = plain.holdout(plain.table_examples(data_dir))
    n_errors = plain.count_errors(holdout, plain.read_stored_weights(data_dir))
    error_pct = pytest.approx(100 * n_errors / len(holdout)) if holdout else None
    assert collect_tuples(learning.sampled_holdout_error(spark, data_dir)) == [
        (len(holdout), len(holdout), error_pct)
    ]


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    first, second = (
        sorted(
            row[0]
            for row in collect_tuples(
                draw_sample(spark.range(0, 500_000, 1, n), "id", 10_000, 500_000)
            )
        )
        for n in (3, 11)
    )
    assert first == second and len(set(first)) == 10_000
    assert np.histogram(first, 10, (0, 500_000))[0] == pytest.approx(
        [1000] * 10, abs=150
    )


def _assert_mostly_close(estimated, exact):
    pairs = list(zip(sorted(estimated), sorted(exact), strict=True))
    for actual, expected in pairs:
        assert actual[:-1] == expected[:-1] and (actual[-1] == 0) == (expected[-1] == 0)
        assert abs(actual[-1] - expected[-1]) <= max(5, 0.5 * expected[-1])
    n_close = sum(
        abs(actual[-1] - expected[-1]) <= max(2, 0.1 * expected[-1])
        for actual, expected in pairs
    )
    assert n_close >= 0.95 * len(pairs)
