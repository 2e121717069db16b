"""Text file I/O and parsers for plain lines, edge lists and vertex word lists.

The parsers accept any batch or streaming DataFrame with a `line` column and tag every row with a
`status`. The caller decides whether to quarantine malformed rows or raise an error.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    rtrim,
    split,
    struct,
    when,
)

from fourfold.plans.lineage import materialize
from fourfold.sources.outputs import OutputPublisher, quarantine_or_raise

GOOD = "good"
SKIPPED = "skipped"
MALFORMED = "malformed"

_LINE_COLUMNS = "_metadata.file_path AS file_name", "value AS line"
_BYTE_ORDER_MARK = "\ufeff"

# Match the first two fields of each format. Any further fields are ignored.
_INTEGER_PATTERN = r"([+-]?[0-9]++)"
_LINK_LINE_PATTERN = rf"\A{_INTEGER_PATTERN}\s++{_INTEGER_PATTERN}(?:\s|\z)"
_EDGE_LINE_PATTERN = rf"\A{_INTEGER_PATTERN} {_INTEGER_PATTERN}(?: |\z)"
_VERTEX_LINE_PATTERN = rf"\A{_INTEGER_PATTERN} ([^ ]++)"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or all text files under a directory, as (file_name, line)."""
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(*_LINE_COLUMNS)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream text files arriving under `path`, with the columns of `read_lines` and a null `line_id`."""
    text_stream = spark.readStream.text(path, recursiveFileLookup=True)
    return text_stream.selectExpr("bigint(NULL) AS line_id", *_LINE_COLUMNS)


def write_lines(lines: DataFrame, path: str) -> str:
    """Write (file_name, line) rows as text under a new `path`, partitioned by file name.

    Each task writes its own part file, so a very large file needs neither a shuffle nor a single
    writer. Null lines are dropped. Readers strip a leading byte order mark (BOM) from a file, so a
    line that starts with one is written to a separate file with an extra BOM prepended.
    """
    has_bom = F.col("line").startswith(_BYTE_ORDER_MARK)
    file_suffix = when(has_bom, monotonically_increasing_id())
    output_lines = lines.filter(F.col("line").isNotNull()).select(
        concat_ws("-", "file_name", file_suffix).alias("file_name"),
        concat_ws("", when(has_bom, _BYTE_ORDER_MARK), "line"),
    )
    output_lines.write.partitionBy("file_name").text(path)
    return path


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """Add status, src and dst for a whitespace-delimited edge list with `#` comments."""
    line = F.col("line")
    status = when((line == "") | line.startswith("#"), SKIPPED).otherwise(
        F.col("status")
    )
    return _parse_endpoints(lines, _LINK_LINE_PATTERN).withColumn("status", status)


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Add status, src and dst for `src dst` lines with exactly one space and no comments."""
    return _parse_endpoints(lines, _EDGE_LINE_PATTERN)


def parse_vertex_lines(lines: DataFrame) -> DataFrame:
    """Add status, vertex_id and words for `id w1,w2,...` lines.

    Trailing empty words are dropped; other empty words and duplicates are preserved.
    """
    parsed = _with_fields(
        lines,
        _extract_integer(_VERTEX_LINE_PATTERN, 1).alias("vertex_id"),
        rtrim(regexp_extract("line", _VERTEX_LINE_PATTERN, 2), lit(",")).alias("words"),
    )
    is_valid = F.col("vertex_id").isNotNull()
    words = when(F.col("words") == "", array()).otherwise(split("words", ","))
    return parsed.withColumns(
        {"words": when(is_valid, words), "status": _status_column(is_valid)}
    )


def select_valid_rows(parsed: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from the successfully parsed lines."""
    return parsed.filter(F.col("status") == GOOD).select(*columns)


def select_malformed_rows(parsed: DataFrame) -> DataFrame:
    """Select the malformed lines, along with `line_id` and `file_name` if present."""
    source_columns = [
        name for name in ("line_id", "file_name") if name in parsed.columns
    ]
    return parsed.filter(F.col("status") == MALFORMED).select(*source_columns, "line")


def validate_lines(
    parsed: DataFrame, name: str, quarantine: OutputPublisher | None, *columns: str
) -> DataFrame:
    """Materialize the parsed lines so parsing runs only once, and return `columns` from the valid rows.

    Malformed lines are written to `quarantine` under `name`, or raise `RejectedInputError` if it is None.
    """
    is_malformed = F.col("status") == MALFORMED
    reject_columns = [
        when(is_malformed, F.col(col)).alias(col)
        for col in select_malformed_rows(parsed).columns
    ]
    materialized = materialize(parsed.select("status", *columns, *reject_columns))
    quarantine_or_raise(select_malformed_rows(materialized), name, quarantine)
    return select_valid_rows(materialized, *columns)


def read_edge_list(
    spark: SparkSession, path: str, quarantine: OutputPublisher | None = None
) -> DataFrame:
    """Read edge-list files that may contain comments as (src, dst); see `validate_lines`."""
    return validate_lines(
        parse_link_lines(read_lines(spark, path)), "edges", quarantine, "src", "dst"
    )


def read_edges(
    spark: SparkSession, path: str, quarantine: OutputPublisher | None = None
) -> DataFrame:
    """Read edge files delimited by a single space as (src, dst); see `validate_lines`."""
    return validate_lines(
        parse_edge_lines(read_lines(spark, path)), "edges", quarantine, "src", "dst"
    )


def read_vertices(
    spark: SparkSession, path: str, quarantine: OutputPublisher | None = None
) -> DataFrame:
    """Read vertex files as (vertex_id, words) without deduplicating vertex IDs."""
    return validate_lines(
        parse_vertex_lines(read_lines(spark, path)),
        "vertices",
        quarantine,
        "vertex_id",
        "words",
    )


def _parse_endpoints(lines: DataFrame, pattern: str) -> DataFrame:
    endpoints = _with_fields(
        lines,
        _extract_integer(pattern, 1).alias("src"),
        _extract_integer(pattern, 2).alias("dst"),
    )
    src, dst = F.col("src"), F.col("dst")
    is_valid = src.isNotNull() & dst.isNotNull()
    return endpoints.withColumns(
        {
            "src": when(is_valid, src),
            "dst": when(is_valid, dst),
            "status": _status_column(is_valid),
        }
    )


def _with_fields(lines: DataFrame, *fields: Column) -> DataFrame:
    """Add columns through a single-row generator so downstream filters do not re-evaluate the regex."""
    return lines.select("*", inline(array(struct(*fields))))


def _extract_integer(pattern: str, group: int) -> Column:
    """Extract a capture group as a bigint, or null if the line does not match or the value overflows."""
    return nullif(regexp_extract("line", pattern, group), lit("")).try_cast("bigint")


def _status_column(is_valid: Column) -> Column:
    return when(is_valid, GOOD).otherwise(MALFORMED)
