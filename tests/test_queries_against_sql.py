"""Test that each query returns the same columns, types and rows as its reference SQL, if it has any."""

import pytest

from fourfold.queries import (
    graph,
    graph_sql,
    learning,
    learning_sql,
    matrix,
    matrix_sql,
    primitives,
    primitives_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)
from fourfold.queries.catalog import get_module_queries
from tests.support.checks import (
    assert_same_rows,
    get_executed_plan,
    run_sql,
    collect_tuples,
)

MODULES = {
    text: text_sql,
    graph: graph_sql,
    learning: learning_sql,
    matrix: matrix_sql,
    streams: streams_sql,
    primitives: primitives_sql,
}
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in MODULES.items()
    for name, query in get_module_queries(module).items()
    if hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    expected = run_sql(data_dir, sql)
    result_df = query(spark, data_dir)
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "NestedLoop" not in get_executed_plan(result_df)
