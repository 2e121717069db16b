"""Test matrix operators against NumPy."""

import numpy as np
import pytest

from fourfold.jobs.matrix import report_random_trace
from fourfold.operators.matrix import blocks
from fourfold.operators.matrix.generate import random_matrix, random_product_traces
from fourfold.queries import matrix, matrix_sql, primitives
from tests.support.checks import (
    assert_same_rows,
    run_sql,
    settings,
    read_stored_rows,
    collect_tuples,
    read_output_lines,
)

_noise = np.random.default_rng(5).standard_normal((160, 160))
SPECTRA = {
    "flat": _noise,
    "one large and many equal": 1 + _noise,
    "rank two": _noise[:, :2] @ _noise[:2],
    "identity": np.eye(160),
    "nilpotent": np.eye(160, k=90),
    "huge": 1e30 * _noise,
}


def test_traces_match_hand_computed_values(spark):
    blocks_df = _dense_to_blocks(spark, np.arange(1.0, 17.0).reshape(4, 4), side=2)
    pairs_df = blocks.mirror_block_pairs(blocks_df)
    expected = [(0, 0, 57.0), (0, 1, 261.0), (1, 0, 261.0), (1, 1, 737.0)]
    assert_same_rows(
        collect_tuples(blocks.block_traces(blocks.block_products(pairs_df))), expected
    )
    assert_same_rows(collect_tuples(blocks.product_traces(pairs_df)), expected)
    assert collect_tuples(blocks.trace_of_square(blocks_df)) == [
        (4, 34.0, 1316.0, 1496.0)
    ]


@pytest.mark.parametrize("side", [1, 3, 7, 10])
def test_any_block_size_preserves_matrix_and_trace(spark, side):
    dense = _noise[:7, :7]
    blocks_df = _dense_to_blocks(spark, dense, side)
    assert np.array_equal(
        _cells_to_dense(
            collect_tuples(blocks.to_entries(blocks_df, side).select("i", "j", "v"))
        ),
        dense,
    )
    assert blocks.trace_of_square(blocks_df).first().trace_of_square == pytest.approx(
        np.trace(dense @ dense)
    )


def test_random_cells_depend_only_on_seed(spark):
    def generate_dense(side, seed):
        entries_df = blocks.to_entries(random_matrix(spark, 50, side, seed), side)
        return _cells_to_dense(collect_tuples(entries_df.select("i", "j", "v")))

    dense = generate_dense(side=16, seed=1)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert np.array_equal(generate_dense(side=7, seed=1), dense)
    assert not np.any(generate_dense(side=16, seed=2) == dense)
    products = dense * dense.T
    expected = [
        (bi, bj, products[16 * bi : 16 * bi + 16, 16 * bj : 16 * bj + 16].sum())
        for bi in range(4)
        for bj in range(4)
    ]
    assert_same_rows(
        collect_tuples(random_product_traces(spark, 50, 16, seed=1)), expected
    )


def test_random_trace_is_written_to_report(spark, tmp_path):
    trace = report_random_trace(spark, str(tmp_path), n=30, block_size=8).first().trace
    (line,) = read_output_lines(tmp_path / "report")
    assert float(line.removeprefix("RESULT: trace = ")) == trace


def test_random_matrix_trace_job(spark, data_dir):
    block_size = _count_block_rows(data_dir)
    rows = sorted(collect_tuples(matrix.random_matrix_trace_job(spark, data_dir)))
    assert len(rows) == (10_000 if block_size else 0)
    if rows:
        traces = np.reshape([row[3] for row in rows], (100, 100))
        n = 100 * block_size
        assert {(row[2], row[4]) for row in rows} == {(n, rows[0][4])}
        assert rows[0][4] == pytest.approx(traces.sum()) and np.allclose(
            traces, traces.T
        )
        assert abs(traces.sum() - n * (n - 1) / 4 - n / 3) <= 2 * n
        assert np.abs(traces - block_size * block_size / 4).max() <= 3 * block_size
        assert traces[~np.eye(100, dtype=bool)].std() == pytest.approx(
            0.2205 * block_size, rel=0.1
        )


def test_random_matrix_blocks(spark, data_dir):
    n = 20 * _count_block_rows(data_dir)
    rows = collect_tuples(matrix.random_matrix_blocks(spark, data_dir))
    cells = collect_tuples(primitives.random_matrix(spark, data_dir))
    assert len(rows) == n * n == len(cells)
    assert all((bi, bj) == (i // 48, j // 48) for i, j, bi, bj, _ in rows)
    if rows:
        dense = _cells_to_dense([(i, j, v) for i, j, _, _, v in rows])
        assert 0 <= dense.min() and dense.max() < 1 and abs(dense.mean() - 0.5) <= 2 / n
        assert np.abs(np.histogram(dense, 10, (0, 1))[0] - n * n / 10).max() <= 2 * n
        assert len(np.unique(np.vstack([dense, dense.T]), axis=0)) == 2 * n
        assert all(dense[48 * bi + r, 48 * bj + c] == v for bi, bj, r, c, v in cells)


def test_stored_matrix_estimates_are_within_tolerance(spark, data_dir):
    dense = _cells_to_dense(
        collect_tuples(run_sql(data_dir, matrix_sql.BLOCKS_TO_ENTRIES))
    )
    _assert_trace_of_cube(matrix.approx_trace_of_cube(spark, data_dir), dense)
    _assert_singular_values(matrix.approx_singular_values(spark, data_dir), dense)


def _assert_trace_of_cube(df, dense):
    ((norm, estimate),) = collect_tuples(df)
    assert norm == pytest.approx(np.linalg.norm(dense))
    assert abs(estimate - np.trace(dense @ dense @ dense)) <= 0.01 * norm**3


def _assert_singular_values(df, dense):
    exact = np.linalg.svd(dense, compute_uv=False)[:5]
    rows = sorted(collect_tuples(df))
    assert [row[1] for row in rows] == sorted((row[1] for row in rows), reverse=True)
    for (_, value, sum_of_squares), expected in zip(rows, exact, strict=True):
        assert abs(value - expected) <= max(0.02 * expected, 0.001 * exact[0])
        assert sum_of_squares == pytest.approx(np.sum(dense**2))


def _count_block_rows(data_dir):
    return len({row["bi"] for row in read_stored_rows(data_dir, "matrix_blocks")})


def _dense_to_blocks(spark, dense, side):
    cells = [(i, j, float(v)) for (i, j), v in np.ndenumerate(dense)]
    return blocks.to_blocks(
        spark.createDataFrame(cells, "i long, j long, v double"), len(dense), side
    )


def _cells_to_dense(cells):
    n = 1 + max((max(i, j) for i, j, _ in cells), default=-1)
    dense = np.zeros((n, n))
    for i, j, v in cells:
        dense[i, j] = v
    return dense
