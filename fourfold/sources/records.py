"""Read and write TFRecord files of sparse examples, decoding them on the executors.

A scan returns one row per record with its `pos` in the file and a `status`: the example's validation
status if it decoded, otherwise 'bad_checksum' or 'undecodable'. A final row holds the end-of-file
status: 'clean', 'bad_length' or 'cut' (truncated).
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    get,
    lit,
    raise_error,
    regexp_extract_all,
    substring_index,
    when,
)

from fourfold.kernels import records
from fourfold.kernels.records import (
    BAD_CHECKSUM,
    BAD_LENGTH,
    CLEAN,
    CUT,
    DECODED,
    UNDECODABLE,
)
from fourfold.operators.learning.examples import VALID, example_status
from fourfold.plans.lineage import checkpoint, materialize
from fourfold.plans.sizing import partitions_for
from fourfold.sources.folders import Folder, select_file_metadata, read_files
from fourfold.sources.outputs import OutputPublisher, quarantine_or_raise

SPLIT_BYTES = 64 << 20
MIN_BYTES_PER_TASK = 512 << 10

# Match the numbers in a file name; a minus sign counts only immediately after '='.
_NAME_NUMBER_PATTERN = r"(?<==)-[0-9]+|[0-9]+"
_RECORD_SCHEMA = "pos bigint, outcome string, label bigint, feat_index array<bigint>, feat_value array<float>"


def decode_records(files: DataFrame) -> DataFrame:
    """Decode the TFRecord files in the binary `content` column, preserving the other columns."""
    metadata = files.drop("content")
    contents = files.select(
        *metadata.columns, lit(0).cast("bigint").alias("first_pos"), "content"
    )
    schema = f"{metadata.schema.toDDL()}, {_RECORD_SCHEMA}"
    return _with_status(contents.mapInArrow(records.decode_contents, schema))


def read_records(
    spark: SparkSession, path: str, run_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the TFRecord files under `path`, adding each file's `path`, `shard` and `file_id`.

    The first number in a file name is its shard; an optional second number orders files within the
    shard. Files larger than `run_bytes` are split on record boundaries so that no task has to read a
    whole one. Tasks open these files with PyArrow, which does not use the session's Hadoop
    configuration; this function fails fast if PyArrow cannot access them.
    """
    files = read_files(spark, path)
    metadata = select_file_metadata(files)
    is_large = col("length") > run_bytes
    total_bytes = dict(metadata.groupBy(is_large).sum("length").collect())
    small_files = files.filter(~is_large).select("path", "content")
    decoded = decode_records(
        small_files.coalesce(
            partitions_for(spark, total_bytes.get(False, 0), MIN_BYTES_PER_TASK)
        )
    )
    if True in total_bytes:
        n_partitions = partitions_for(spark, total_bytes[True], run_bytes)
        large_files = metadata.filter(is_large).select("path", "length")
        records.require_direct_access(large_files.first().path)
        splits = _compute_splits(large_files, run_bytes, n_partitions)
        repartitioned = splits.repartition(n_partitions, "path", "start")
        decoded_splits = repartitioned.mapInArrow(
            records.decode_runs, f"path string, {_RECORD_SCHEMA}"
        )
        decoded = decoded.unionByName(_with_status(decoded_splits))
    name_numbers = regexp_extract_all(
        substring_index("path", "/", -1), lit(_NAME_NUMBER_PATTERN), 0
    )
    missing_shard_error = raise_error(
        concat(lit("no shard number in the name of "), "path")
    )
    return decoded.filter(col("status") != CLEAN).withColumns(
        {
            "shard": coalesce(get(name_numbers, 0), missing_shard_error).cast("int"),
            "file_id": coalesce(get(name_numbers, 1), lit("0")).cast("bigint"),
        }
    )


def read_examples(
    spark: SparkSession, path: str, quarantine: OutputPublisher | None = None
) -> DataFrame:
    """Read the valid examples from the TFRecord files under `path`; see `validate_records`."""
    return validate_records(read_records(spark, path), quarantine)


def validate_records(
    decoded: DataFrame, quarantine: OutputPublisher | None
) -> DataFrame:
    """Materialize a scan and return its valid examples. Invalid records go to `quarantine`, or raise if it is None."""
    materialized = materialize(decoded)
    quarantine_or_raise(select_invalid_records(materialized), "records", quarantine)
    return select_valid_records(materialized)


def select_valid_records(decoded: DataFrame) -> DataFrame:
    """Select the records that contain a valid example."""
    return decoded.filter(col("status") == VALID).drop("status")


def select_invalid_records(decoded: DataFrame) -> DataFrame:
    """Select the location and `reason` of each corrupt record, invalid example or end-of-file error."""
    invalid = decoded.filter(~col("status").isin(VALID, CLEAN))
    return invalid.drop("label", "feat_index", "feat_value").withColumnRenamed(
        "status", "reason"
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Decode `content` and return the end-of-file status and record counts by outcome for each `file_id`."""
    status = col("status")
    is_eof = status.isin(CLEAN, BAD_LENGTH, CUT)
    is_invalid = ~is_eof & ~status.isin(BAD_CHECKSUM, UNDECODABLE, VALID)
    return (
        decode_records(files.select("file_id", "content"))
        .groupBy("file_id")
        .agg(
            F.max(when(is_eof, status)).alias("ending"),
            count_if(~is_eof).alias("n_records"),
            count_if(status == BAD_CHECKSUM).alias("n_bad_checksum"),
            count_if(status == UNDECODABLE).alias("n_undecodable"),
            count_if(is_invalid).alias("n_invalid"),
            count_if(status == VALID).alias("n_valid"),
        )
    )


def write_record_files(files: DataFrame, path: str) -> str:
    """Write (shard, file_id, content) rows as files under a new `path`, named as `read_records` expects."""
    file_name = format_string("shard=%d_file=%d.tfrecord", "shard", "file_id").alias(
        "name"
    )
    output_dir = Folder(files.sparkSession, path)
    output_dir.create()
    write_files = partial(records.write_files, folder=output_dir.qualified_path())
    files.select(file_name, "content").mapInArrow(write_files, "name string").count()
    return path


def _compute_splits(files: DataFrame, run_bytes: int, n_partitions: int) -> DataFrame:
    """Compute record-aligned (path, first_pos, start, stop) splits for (path, length) files.

    Each byte range is searched independently for its first record header. Payload bytes can look like
    a header, so a file's splits are accepted only if they are contiguous; otherwise the file is
    rescanned sequentially from the start. The window functions process only one row per split.
    """
    find_splits = partial(records.find_runs, run_bytes=run_bytes)
    schema = "path string, start bigint, stop bigint, n_records bigint, is_last boolean"
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    byte_ranges = files.selectExpr(
        "*", f"explode(sequence(0L, length - 1, {run_bytes}L)) AS low"
    )
    byte_ranges = byte_ranges.selectExpr(
        "*", f"low + {run_bytes}L AS high"
    ).repartition(n_partitions, "path", "low")
    candidate_splits = checkpoint(
        byte_ranges.mapInArrow(find_splits, schema)
        .withColumn(
            "is_past_end",
            coalesce(bool_or("is_last").over(preceding_window), lit(False)),
        )
        .withColumn(
            "joins_up",
            col("start") == coalesce(F.max("stop").over(preceding_window), lit(0)),
        )
        .filter("NOT is_past_end")
    ).frame
    misaligned_paths = candidate_splits.filter("NOT joins_up").select("path")
    rescan_ranges = files.join(misaligned_paths, "path", "semi").selectExpr(
        "*", "0L AS low", "length AS high"
    )
    splits = candidate_splits.join(misaligned_paths, "path", "anti").unionByName(
        rescan_ranges.mapInArrow(find_splits, schema), allowMissingColumns=True
    )
    first_pos = coalesce(F.sum("n_records").over(preceding_window), lit(0)).alias(
        "first_pos"
    )
    return splits.select("path", first_pos, "start", "stop")


def _with_status(decoded: DataFrame) -> DataFrame:
    outcome = col("outcome")
    status = when(outcome == DECODED, example_status()).otherwise(outcome)
    return decoded.withColumn("status", status).drop("outcome")
