"""Test token record files: exact round trips, independently verified byte layout and corruption detection."""

import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fourfold.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from fourfold.llm.queries import RECORDS_TOKENIZER, token_record_checksums
from fourfold.llm.token_records import write_sequence_records, write_token_records
from fourfold.llm.vocabulary import tokenizer_path
from tests.llm.support import make_documents_df, generate_text, with_clashing_columns
from tests.support import record_files
from tests.support.checks import assert_same_rows, collect_tuples, read_output_bytes

ROWS = [(k * 7 % 60, generate_text(k, k % 11)) for k in range(60)]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path(RECORDS_TOKENIZER))
    return lambda text, end_id=2: np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, end_id], dtype="<u4"
    )


def write(spark, path, end_id=2):
    docs_df = with_clashing_columns(make_documents_df(spark, ROWS), "record", "file")
    return write_token_records(
        docs_df,
        str(path),
        tokenizer_path(RECORDS_TOKENIZER),
        end_id,
        max_records_per_file=3,
    )


def test_documents_round_trip_in_order(spark, corpus_dir, corpus, encode):
    rows = sorted(
        collect_tuples(token_record_checksums(spark, corpus_dir)),
        key=lambda row: row[1],
    )
    expected = [
        (doc_id, len(ids := encode(text)), zlib.crc32(ids)) for doc_id, text in corpus
    ]
    assert_same_rows([(doc_id, *rest) for doc_id, _, *rest in rows], expected)
    assert [row[1] for row in rows] == np.cumsum([0, *(row[2] for row in rows)])[
        :-1
    ].tolist()
    assert [row[0] for row in rows] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )


@pytest.mark.parametrize(("end_id", "width"), [(2, 2), (70_000, 4)])
def test_bytes_and_index_match_documented_format(
    spark, tmp_path, no_broadcasts, encode, end_id, width
):
    dataset = write(spark, tmp_path, end_id)
    expected_records = {
        doc_id: record_files.encode_record(
            struct.pack("<qBB", doc_id, 1, width)
            + encode(text, end_id).astype(f"<u{width}").tobytes()
        )
        + b"\n"
        for doc_id, text in sorted(ROWS)
    }
    assert read_output_bytes(tmp_path / "records") == b"".join(
        expected_records.values()
    )
    for entry in dataset.index().collect():
        assert (tmp_path / "records" / entry.file).read_bytes()[entry.offset :][
            : entry.n_bytes
        ] == expected_records[entry.doc_id]
    assert_same_rows(
        collect_tuples(dataset.index().select("doc_id", "start", "n_tokens")),
        collect_tuples(dataset.read().drop("ids")),
    )


def test_shuffled_read_partitions_epoch_across_readers(spark, tmp_path):
    dataset = write(spark, tmp_path)
    first_shard, second_shard = (
        collect_tuples(dataset.read_shuffled(seed=1, reader=reader, n_readers=2))
        for reader in (0, 1)
    )
    assert_same_rows(first_shard + second_shard, collect_tuples(dataset.read()))
    assert first_shard == collect_tuples(
        dataset.read_shuffled(1, 0, 2)
    ) != collect_tuples(dataset.read_shuffled(2, 0, 2)) and first_shard != sorted(
        first_shard
    )
    with pytest.raises(Exception, match="already exists"):
        write(spark, tmp_path)


def test_indexed_read_prunes_files_and_detects_missing_files(spark, tmp_path):
    dataset = write(spark, tmp_path)
    last_file = max((tmp_path / "records").glob("part-*"))
    # Simulate corruption so that opening this file would fail Hadoop's checksum verification.
    last_file.write_bytes(bytes(last_file.stat().st_size))
    assert [
        row.doc_id
        for row in dataset.read_at(dataset.index().filter("doc_id = 0")).collect()
    ] == [0]
    assert not dataset.read_at(dataset.index().filter("doc_id < 0")).collect()
    last_file.unlink()
    with pytest.raises(ValueError, match="does not hold the"):
        dataset.read_shuffled(seed=1)


def test_packed_sequences_round_trip_in_order(spark, tmp_path):
    pieces_df = tokenize_and_split(
        make_documents_df(spark, ROWS), tokenizer_path(RECORDS_TOKENIZER), 2, 64
    )
    edge_cases_df = spark.createDataFrame(
        [(None, None), (-1, b"\xff" * 4), (-1, b"\xff" * 4)],
        "sequence_id long, ids binary",
    )
    sequences_df = (
        assemble_sequences(pack_pieces(pieces_df, 64))
        .select(*edge_cases_df.columns)
        .union(edge_cases_df)
    )
    dataset = write_sequence_records(
        with_clashing_columns(sequences_df, "doc_id"), f"{tmp_path}/full", 5
    )
    actual = [
        (row.doc_id, row.ids) for row in dataset.read().orderBy("start").collect()
    ]
    assert actual == [*sorted(collect_tuples(sequences_df.dropna())), (None, b"")]
    assert (
        not write_sequence_records(edge_cases_df.limit(0), f"{tmp_path}/empty")
        .read()
        .collect()
    )


def test_read_detects_corruption(spark, tmp_path):
    dataset = write(spark, tmp_path)
    file = min((tmp_path / "records").glob("part-*"))
    original_bytes = file.read_bytes()
    # Delete Hadoop's checksum file, or Hadoop would detect the simulated corruption before our reader does.
    file.with_name(f".{file.name}.crc").unlink()
    corruption_cases = {
        "wrong checksum": original_bytes[:22]
        + bytes([original_bytes[22] ^ 1])
        + original_bytes[23:],
        "do not add up": b"\xff\xff" + original_bytes[2:],
        "does not have the size": original_bytes[:-1],
        "does not hold the": b"",
    }
    for message, content in corruption_cases.items():
        file.write_bytes(content)
        with pytest.raises(Exception, match=message):
            dataset.read().collect()
