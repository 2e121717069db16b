"""Publish result tables, text reports and quarantined rows to a job's output directory."""

import time
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import format_string

from fourfold.plans.actions import run_concurrently
from fourfold.sources.folders import Folder


class RejectedInputError(ValueError):
    """Raised when a strict job encounters input that would otherwise be quarantined."""


def raise_on_rejects(rejects: DataFrame, name: str) -> None:
    """Raise `RejectedInputError` with a sample row if `rejects` is not empty."""
    sample_row = rejects.first()
    if sample_row is not None:
        raise RejectedInputError(
            f"unusable input in {name}: {str(sample_row.asDict())[:500]}"
        )


class OutputPublisher:
    """Publishes named results under one output directory.

    Each result is written to a staging directory and renamed only when complete, so a failed run
    leaves the last successful result in place and a rerun never duplicates rows. Nothing is deleted:
    replaced results are moved to `_previous`.
    """

    def __init__(self, spark: SparkSession, path: str, strict: bool = False):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.strict = strict

    def path(self, name: str) -> str:
        return f"{self.folder.path}/{name}"

    def write_table(
        self, name: str, df: DataFrame, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a Parquet table partitioned by `split_by` and return a DataFrame that reads it back."""
        self.publish(name, df.write.format("parquet").partitionBy(*split_by))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_text(self, name: str, lines: DataFrame) -> None:
        """Publish a single string column as text. Reading the files in name order preserves row order."""
        self.publish(name, lines.write.format("text"))

    def write_report(
        self, name: str, df: DataFrame, template: str, *columns: str
    ) -> None:
        """Publish one line per row, formatting `columns` with the printf-style `template`."""
        self.write_text(name, df.select(format_string(template, *columns)))

    def quarantine(self, name: str, rejects: DataFrame) -> DataFrame:
        """Publish rejected rows as the table `quarantine/<name>`. In strict mode, raise if there are any."""
        if self.strict:
            raise_on_rejects(rejects, name)
            rejects = rejects.limit(0)
        return self.write_table(f"quarantine/{name}", rejects)

    def load(
        self, name: str, df: DataFrame, rejects: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Publish a table and its rejected rows concurrently. In strict mode, check for rejects first."""
        quarantine = partial(self.quarantine, name, rejects)
        write = partial(self.write_table, name, df)
        rejected, written = (
            (quarantine(), write())
            if self.strict
            else run_concurrently(self.spark, quarantine, write)
        )
        return written, rejected

    def publish(self, name: str, *writers: DataFrameWriter) -> None:
        """Publish the output of one or more writers as a single result."""
        attempt_id = f"{name}-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        staging_dir = self.folder / f"_staging/{attempt_id}"
        target_dir = self.folder / name
        for writer in writers:
            writer.mode("append").save(staging_dir.path)
        backup_dir = self.folder / f"_previous/{attempt_id}"
        if target_dir.exists():
            target_dir.move_to(backup_dir)
        try:
            staging_dir.move_to(target_dir)
        finally:
            if not target_dir.exists() and backup_dir.exists():
                backup_dir.move_to(target_dir)


def quarantine_or_raise(
    rejects: DataFrame, name: str, quarantine: OutputPublisher | None
) -> None:
    """Quarantine rejected rows, or raise on them if `quarantine` is None. They are never silently dropped."""
    if quarantine is None:
        raise_on_rejects(rejects, name)
    else:
        quarantine.quarantine(name, rejects)
