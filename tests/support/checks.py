"""Helpers for comparing results and inspecting query plans and output files."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from fourfold.sources.tables import SCHEMAS, table_path


def run_sql(data_dir, sql):
    """Run `sql` in DuckDB against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def read_stored_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def collect_tuples(table):
    """Collect the rows of a DataFrame or Arrow table as a list of tuples."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual, expected, rel=1e-9, tiny=1e-9):
    """Assert multiset equality, comparing floats with relative tolerance `rel` and absolute tolerance `tiny`."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(actual_value, expected_value):
        if isinstance(actual_value, float) and isinstance(expected_value, float):
            return math.isclose(actual_value, expected_value, rel_tol=rel, abs_tol=tiny)
        return actual_value == expected_value

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def read_output_bytes(folder):
    """Concatenate the contents of the part files in `folder` in filename order."""
    return b"".join(part.read_bytes() for part in sorted(Path(folder).glob("part-*")))


def read_output_lines(folder):
    *lines, trailing_text = read_output_bytes(folder).decode().split("\n")
    assert not trailing_text, "the last line has no line break"
    return lines


def write_text(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate the application being killed."""


def fail_on_nth_call(monkeypatch, target, name, call_number):
    """Patch `target.name` to raise `Stopped` on call `call_number` (1-based) and return the call log."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_number:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls
