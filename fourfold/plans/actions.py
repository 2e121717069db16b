"""Helpers for running Spark actions."""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results, propagating any exception."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def summary_frame(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of metrics with one row per iteration."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def fingerprint(inputs: Sequence[DataFrame], *parameters: Any) -> str:
    """Compute a run ID that changes with the parameters or the (distinct) input rows.

    Saved progress is keyed by this ID so that a job never resumes from another job's state.
    """
    digests = [
        tuple(df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first())
        for df in inputs
    ]
    return hashlib.sha256(repr((digests, parameters)).encode()).hexdigest()[:16]
