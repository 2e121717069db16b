"""Test record file parsing against an independent reference writer and reader."""

import struct
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from fourfold.kernels.checksum import masked_checksums
from fourfold.queries import learning, primitives
from fourfold.queries.inputs import export_record_files as exported_files
from fourfold.sources.outputs import OutputPublisher, RejectedInputError
from fourfold.sources.records import read_examples, read_records
from tests.support import plain_learning as plain
from tests.support import record_files
from tests.support.checks import assert_same_rows, read_stored_rows, collect_tuples


def test_reference_crc32c_matches_standard_check_value():
    assert record_files.crc32c(b"123456789") == 0xE3069283


@settings(database=None, deadline=None)
@given(st.lists(st.binary(max_size=200), max_size=8))
def test_vectorized_checksums_match_reference(payloads):
    actual = [struct.pack("<I", checksum) for checksum in masked_checksums(payloads)]
    assert actual == [record_files.masked_checksum(payload) for payload in payloads]


def test_load_example_files(spark, data_dir):
    expected = [
        (
            *example.order,
            example.shard,
            example.label,
            len(example.entries),
            ",".join(str(feature) for feature, _ in example.entries),
            float(sum(value for _, value in example.entries)),
        )
        for example in plain.file_examples(data_dir)
    ]
    assert_same_rows(
        collect_tuples(learning.load_example_files(spark, data_dir)), expected
    )


def test_read_examples(spark, data_dir):
    expected = [
        (example.shard, *example.order, example.label, entry_no, *entry)
        for example in plain.file_examples(data_dir)
        for entry_no, entry in enumerate(example.entries or [(None, 0.0)])
    ]
    assert_same_rows(
        collect_tuples(primitives.read_examples(spark, data_dir)), expected
    )


def test_audit_example_files(spark, data_dir):
    expected = []
    for file in read_stored_rows(data_dir, "example_files"):
        records, end_status = record_files.read(file["content"])
        counts = Counter(
            "valid" if plain.is_valid(*fields) else status
            for status, *fields in records
        )
        statuses = "bad_checksum", "undecodable", "decoded", "valid"
        expected.append(
            (
                file["file_id"],
                end_status,
                len(records),
                *(counts[status] for status in statuses),
            )
        )
    assert_same_rows(
        collect_tuples(learning.audit_example_files(spark, data_dir)), expected
    )


@pytest.mark.parametrize("run_bytes", [1, 37, 150])
def test_split_reads_match_whole_file_reads(spark, odd_dir, run_bytes):
    input_dir = exported_files(spark, odd_dir)
    columns = "shard", "file_id", "pos", "status", "label", "feat_index"
    unsplit_df = read_records(spark, input_dir).select(*columns)
    assert_same_rows(
        collect_tuples(read_records(spark, input_dir, run_bytes).select(*columns)),
        collect_tuples(unsplit_df),
    )


def test_file_splitting_ignores_records_embedded_in_payload(spark, tmp_path):
    inner_record = record_files.example(-1, [9], [9.0])
    note_feature = record_files.field(1, record_files.field(1, inner_record * 6))
    outer_record = record_files.encode_record(
        record_files.encode_payload(
            ("label", record_files.integers([1])), ("note", note_feature)
        )
    )
    (tmp_path / "shard0").write_bytes(outer_record * 5)
    records_df = read_records(spark, str(tmp_path), run_bytes=200).select(
        "pos", "status", "label"
    )
    assert sorted(collect_tuples(records_df)) == [(pos, "valid", 1) for pos in range(5)]


def test_shard_and_file_id_are_parsed_from_file_name(spark, tmp_path):
    input_dir = tmp_path / "day 9"
    input_dir.mkdir()
    for name in ("tfrecords22", "records03-000017", "part-00004"):
        (input_dir / name).write_bytes(record_files.example(1, [5], [0.5]))
    for run_bytes in (1, 1000):
        records_df = read_records(spark, str(input_dir), run_bytes).select(
            "shard", "file_id"
        )
        assert sorted(collect_tuples(records_df)) == [(3, 17), (4, 0), (22, 0)]
    (input_dir / "unnumbered").write_bytes(record_files.example(1, [5], [0.5]))
    with pytest.raises(PySparkException, match="no shard number"):
        read_records(spark, str(input_dir)).collect()


def test_strict_read_rejects_truncated_file(spark, tmp_path):
    # Deliberately truncate the last record to simulate a corrupt file.
    (tmp_path / "shard0").write_bytes((record_files.example(1, [5], [0.5]) * 2)[:-3])
    assert (
        read_examples(
            spark, str(tmp_path), OutputPublisher(spark, tmp_path / "_out")
        ).count()
        == 1
    )
    with pytest.raises(RejectedInputError, match="cut"):
        read_examples(spark, str(tmp_path))


def test_large_file_on_hadoop_only_file_system_fails_fast(spark, tmp_path):
    (tmp_path / "shard0").write_bytes(record_files.example(1, [5], [0.5]))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shards.link./all", tmp_path.as_uri()
    )
    assert read_records(spark, "viewfs://shards/all").count() == 1
    with pytest.raises(OSError, match="raise run_bytes"):
        read_records(spark, "viewfs://shards/all", run_bytes=10)
