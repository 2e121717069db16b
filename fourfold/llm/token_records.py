"""Store token ids as length-delimited binary records, with a separate offset index for shuffled reads.

A dataset is a directory with three parts:

- `records`: files of framed records (see `kernels.framing`), one record per document or packed
  sequence, sorted by `doc_id`.
- `index`: Parquet table of each record's `doc_id`, `file`, byte `offset`, `n_bytes`, `n_tokens` and
  `start`, its global token offset.
- `files`: Parquet manifest of each file's `n_bytes`, `n_tokens` and `start`. It is written last, so
  it also serves as a completion marker.

All I/O goes through Spark's built-in writers and readers, so any Hadoop file system is supported
and task retries leave no orphaned files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from fourfold.llm.frames import (
    document_key,
    select_id_and_text,
    estimate_partition_count,
    limit_arrow_batch_bytes,
)
from fourfold.llm.kernels.framing import (
    TERMINATOR,
    frame_batches,
    frame_sequences,
    index_files,
    read_entries,
    read_whole_files,
)
from fourfold.llm.vocabulary import broadcast_tokenizer
from fourfold.plans.lineage import checkpoint, materialize
from fourfold.plans.ordering import with_exclusive_prefix_sum
from fourfold.plans.sizing import broadcast_if_small

RECORDS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, n_bytes bigint, start bigint, n_tokens bigint"
FILES_SCHEMA = "file string, n_bytes bigint, n_tokens bigint, start bigint"

# Maximum number of file names to push down to the scan as a filter.
MAX_NAMED_FILES = 1000

# Estimated size of a `files` row, including the file name, in numeric values.
_VALUES_PER_FILE = 12


@dataclass(frozen=True)
class TokenRecords:
    """A written dataset. Readers return `doc_id`, `start`, `n_tokens`, and `ids` as little-endian
    unsigned 32-bit integers. They raise on a wrong checksum and on a file that is cut short.
    """

    spark: SparkSession
    path: str

    def index(self) -> DataFrame:
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index")

    def files(self) -> DataFrame:
        return self.spark.read.schema(FILES_SCHEMA).parquet(f"{self.path}/files")

    def contents(self) -> DataFrame:
        """Return the name (`file`) and `content` of each non-empty record file."""
        record_files = (
            self.spark.read.format("binaryFile")
            .load(f"{self.path}/records")
            .filter("length > 0")
        )
        return record_files.select(col("_metadata.file_name").alias("file"), "content")

    def read(self) -> DataFrame:
        """Read all records, file by file. Raises if a file is missing."""
        contents, n_files = self._all_contents()
        joined = contents.join(
            broadcast_if_small(self.files(), n_files * _VALUES_PER_FILE), "file", "left"
        )
        return joined.mapInArrow(read_whole_files, RECORDS_SCHEMA)

    def read_at(self, entries: DataFrame) -> DataFrame:
        """Read the records for the given index entries. Raises if a file is missing.

        Only the requested records are decoded. If they span few files, the other files are pruned.
        """
        contents, _ = self._all_contents()
        entries_by_file = entries.groupBy("file").agg(
            collect_list(struct("offset", "start")).alias("entries")
        )
        requested = checkpoint(
            entries_by_file,
            n_values=f"coalesce(sum(2 * size(entries) + {_VALUES_PER_FILE}), 0)",
        )
        if requested.rows <= MAX_NAMED_FILES:
            contents = contents.filter(
                col("file").isin(
                    [row.file for row in requested.frame.select("file").collect()]
                )
            )
        joined = contents.join(
            broadcast_if_small(requested.frame, requested.totals["n_values"]), "file"
        )
        return joined.mapInArrow(read_entries, RECORDS_SCHEMA)

    def read_shuffled(
        self, seed: int, reader: int = 0, n_readers: int = 1
    ) -> DataFrame:
        """Read one reader's shard of an epoch, shuffled deterministically by `seed`."""
        shuffle_key = xxhash64(lit(seed), "start")
        return self.read_at(
            self.index().filter(pmod(shuffle_key, lit(n_readers)) == reader)
        ).orderBy(shuffle_key)

    def _all_contents(self) -> tuple[DataFrame, int]:
        contents = self.contents()
        n_files = self.files().count()
        if contents.count() != n_files:
            raise ValueError(
                f"{self.path} does not hold the {n_files} record files that were written"
            )
        return contents, n_files


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    input_bytes_per_file: int = 16 << 20,
    max_records_per_file: int = 2048,
) -> TokenRecords:
    """Tokenize each document, append `end_id`, and write to `path`, which must not contain a dataset.

    Every row becomes a record; empty text produces only `end_id`. Null ids sort last, and rows with
    the same id are ordered by text hash.

    A read task keeps a few copies of one file in memory, so the default sizes suit small executors.
    With more memory, increase both to write fewer files.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    tokenizer_json = broadcast_tokenizer(spark, tokenizer_file)
    keyed = texts.withColumn("key", document_key())
    ordered = keyed.repartitionByRange(
        estimate_partition_count(docs, input_bytes_per_file), "key"
    ).sortWithinPartitions("key")
    records = ordered.drop("key").mapInArrow(
        lambda batches: frame_batches(batches, tokenizer_json.value, end_id),
        "record binary",
    )
    return _write(records, path, max_records_per_file)


def write_sequence_records(
    sequences: DataFrame, path: str, max_records_per_file: int = 2048
) -> TokenRecords:
    """Write packed sequences from `assemble_sequences` to `path`, which must not contain a dataset.

    Every row becomes a record whose `doc_id` is its `sequence_id`. Null sequence ids sort last, ties
    are broken by a hash of `ids`, and null `ids` produce a record with no tokens.
    """
    doc_id = col("sequence_id").cast("long").alias("doc_id")
    rows = sequences.select(doc_id, coalesce("ids", lit(b"")).alias("ids"))
    ordered = rows.orderBy(asc_nulls_last("doc_id"), xxhash64("ids"))
    return _write(
        ordered.mapInArrow(frame_sequences, "record binary"), path, max_records_per_file
    )


def _write(records: DataFrame, path: str, max_records_per_file: int) -> TokenRecords:
    dataset = TokenRecords(records.sparkSession, path)
    # The text writer outputs a string's bytes unchanged, even if they are not valid UTF-8.
    writer = records.select(col("record").cast("string")).write.option(
        "maxRecordsPerFile", max_records_per_file
    )
    with limit_arrow_batch_bytes(dataset.spark):
        writer.text(f"{path}/records", compression="none", lineSep=TERMINATOR)
        _write_index(dataset)
    return dataset


def _write_index(dataset: TokenRecords) -> None:
    """Build the index from the committed files, so it is correct whichever task attempt wrote them."""
    entries = materialize(dataset.contents().mapInArrow(index_files, INDEX_SCHEMA))
    partition_id, file_no = (
        regexp_extract("file", pattern, 1).cast("long")
        for pattern in (r"^part-(\d+)", r"c(\d+)\.txt$")
    )
    sizes = entries.groupBy("file").agg(
        F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens")
    )
    with_offsets = with_exclusive_prefix_sum(
        sizes.withColumn("place", array(partition_id, file_no)),
        "place",
        "n_tokens",
        "start",
    )
    manifest = checkpoint(with_offsets.drop("place"))
    file_starts = manifest.frame.select("file", col("start").alias("file_start"))
    index = entries.join(
        broadcast_if_small(file_starts, manifest.rows * _VALUES_PER_FILE), "file"
    )
    index = index.withColumn("start", col("start") + col("file_start")).drop(
        "file_start"
    )
    index.write.parquet(f"{dataset.path}/index")
    manifest.frame.write.parquet(f"{dataset.path}/files")
