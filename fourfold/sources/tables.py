"""Schemas and readers for the input tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import StructType

from fourfold.sources.folders import list_files
from fourfold.sources.outputs import RejectedInputError

LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "corpus_lines": LINES_SCHEMA,
    "link_lines": LINES_SCHEMA,
    "vertex_lines": LINES_SCHEMA,
    "edge_lines": LINES_SCHEMA,
    "documents": "doc_id bigint, text string",
    "graph_vertices": "vertex_id bigint, words array<string>",
    "graph_edges": "src bigint, dst bigint, seen_at timestamp_ntz",
    "example_files": "file_id bigint, shard int, file_name string, content binary",
    "sparse_examples": (
        "example_id bigint, shard int, label bigint, feat_index array<bigint>, "
        "feat_value array<float>, logged_at timestamp_ntz"
    ),
    "model_weights": "feature bigint, weight float",
    "weight_updates": "update_id bigint, iteration bigint, worker int, feature bigint, delta float",
    "matrix_blocks": "bi bigint, bj bigint, cells array<float>",
    "matrix_entries": "i bigint, j bigint, v float",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# These columns identify rows and must be non-null, or jobs would silently merge the rows with null keys.
_KEY_COLUMNS = ("example_id", "update_id")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name`, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_table_schema(
    spark: SparkSession,
    path: str,
    table_name: str,
    optional: Collection[str] = (),
    streaming: bool = False,
) -> DataFrame:
    """Read the Parquet files at `path`, as a batch or a stream, and cast them to the schema of `table_name`.

    Float columns stored as doubles remain doubles. A missing column raises `RejectedInputError` unless
    it is listed in `optional`. A null key fails the job at execution time.
    """
    declared_schema = StructType.fromDDL(SCHEMAS[table_name])
    is_empty_stream = streaming and list_files(spark, path).isEmpty()
    source_schema = (
        declared_schema if is_empty_stream else spark.read.parquet(path).schema
    )
    if missing := [
        name
        for name in declared_schema.names
        if name not in (*source_schema.names, *optional)
    ]:
        raise RejectedInputError(
            f"{path} lacks the required columns {', '.join(missing)}"
        )
    columns = []
    for field in declared_schema:
        data_type = field.dataType.simpleString()
        column = lit(None)
        if field.name in source_schema.names:
            column = col(field.name)
            if "double" in source_schema[field.name].dataType.simpleString():
                data_type = data_type.replace("float", "double")
        if field.name in _KEY_COLUMNS:
            column = coalesce(
                column, raise_error(f"a row of {path} has no {field.name}")
            )
        columns.append(column.cast(data_type).alias(field.name))
    return (
        (spark.readStream if streaming else spark.read)
        .schema(source_schema)
        .parquet(path)
        .select(*columns)
    )
