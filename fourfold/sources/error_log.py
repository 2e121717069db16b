"""Read and write the holdout error logs of a training run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from fourfold.plans.actions import summary_frame
from fourfold.sources.folders import Folder

# The format of a log line: the error percentage, then the iteration.
LOG_LINE_FORMAT = "%s after %d"

_FILE_NUMBER_WIDTH = 9


def append_error_log(curve: DataFrame, path: str) -> None:
    """Append a learning curve to the `kind=full` and `kind=small` logs under `path`.

    Each append writes a new file, and file names sort in append order. Lines already in a log are
    skipped, so a resumed run can safely pass its entire curve again.
    """
    log_root = Folder(curve.sparkSession, path)
    _number_new_files(log_root)
    line = format_string(LOG_LINE_FORMAT, "error_pct", "iteration").alias("value")
    existing_lines = _read_lines(curve.sparkSession, path)
    new_lines = curve.select("kind", "iteration", line).join(
        existing_lines, ["kind", "value"], "anti"
    )
    sorted_lines = new_lines.repartition("kind").sortWithinPartitions(
        "kind", "iteration"
    )
    sorted_lines.drop("iteration").write.mode("append").partitionBy("kind").text(path)
    _number_new_files(log_root)


def read_error_log(spark: SparkSession, path: str) -> DataFrame:
    """Read both logs under `path` as (kind, iteration, error_pct)."""
    return _read_lines(spark, path).selectExpr(
        "kind",
        "bigint(substring_index(value, ' ', -1)) AS iteration",
        "double(substring_index(value, ' ', 1)) AS error_pct",
    )


def _number_new_files(log_root: Folder) -> None:
    """Rename Spark's randomly named part files sequentially, including any left by an interrupted append."""
    for path in list(log_root.glob_descending("kind=*/part-*-*")):
        partition_dir = Folder(log_root.spark, path.rpartition("/")[0])
        next_file_no = len(
            list(
                partition_dir.glob_descending(
                    f"part-{'[0-9]' * _FILE_NUMBER_WIDTH}.txt"
                )
            )
        )
        Folder(log_root.spark, path).move_to(
            partition_dir / f"part-{next_file_no:0{_FILE_NUMBER_WIDTH}d}.txt"
        )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    schema = "value string, kind string"
    if not any(Folder(spark, path).glob_descending("kind=*")):
        return summary_frame(spark, [], schema)
    return spark.read.schema(schema).text(path)
