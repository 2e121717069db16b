"""Framing and decoding of TFRecord files that hold sparse examples."""

import io
import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from fourfold.kernels.checksum import masked_checksums

# Decode outcomes for complete records, followed by end-of-file statuses.
DECODED = "decoded"
BAD_CHECKSUM = "bad_checksum"
UNDECODABLE = "undecodable"
CLEAN = "clean"
BAD_LENGTH = "bad_length"
CUT = "cut"

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_HEADER_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
_BATCH_BYTES = 4 << 20
_SEARCH_BYTES = 4 << 10


class FrameScanner:
    """Iterates over the records of a stream between two offsets.

    Each iteration positions the stream at a payload and yields its length. Afterwards, `ending`
    holds the reason the scan stopped.
    """

    _length_checksums: dict[int, int] = {}

    def __init__(self, stream: BinaryIO, start: int, stop: int):
        self.stream = stream
        self.offset = start
        self.stop = stop
        self.ending = CLEAN

    def __iter__(self) -> Iterator[int]:
        while self.offset < self.stop:
            self.ending = CUT
            if self.offset + _HEADER_BYTES > self.stop:
                return
            self.stream.seek(self.offset)
            length, checksum = struct.unpack("<QI", self.stream.read(_HEADER_BYTES))
            if checksum != self._checksum_of(length):
                self.ending = BAD_LENGTH
                return
            end = self.offset + _HEADER_BYTES + length + _CHECKSUM_BYTES
            if end > self.stop:
                return
            self.offset, self.ending = end, CLEAN
            yield length

    def _checksum_of(self, length: int) -> int:
        if length not in self._length_checksums:
            nearby_lengths = range(length & ~0xFF, (length | 0xFF) + 1)
            checksums = masked_checksums([struct.pack("<Q", n) for n in nearby_lengths])
            self._length_checksums.update(
                zip(nearby_lengths, checksums.tolist(), strict=True)
            )
        return self._length_checksums[length]


def decode_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each row ending in (first_pos, content) into one row per record plus an end-status row.

    The leading columns are preserved, followed by pos, outcome, label, feat_index and feat_value.
    """
    decode = _build_example_decoder()
    for batch in batches:
        metadata = batch.drop_columns(["first_pos", "content"])
        records, n_bytes = [], 0
        for row_index, first_pos in enumerate(batch["first_pos"].to_pylist()):
            content = batch["content"][row_index].as_py() or b""
            scanner = FrameScanner(io.BytesIO(content), 0, len(content))
            pos = first_pos
            for length in scanner:
                payload = scanner.stream.read(length)
                checksum = scanner.stream.read(_CHECKSUM_BYTES)
                records.append(
                    (row_index, pos, None, payload, int.from_bytes(checksum, "little"))
                )
                pos = pos + 1
                n_bytes = n_bytes + _HEADER_BYTES + length
                if n_bytes >= _BATCH_BYTES:
                    yield _decode_batch(records, metadata, decode)
                    records, n_bytes = [], 0
            records.append((row_index, pos, scanner.ending, b"", 0))
        if records:
            yield _decode_batch(records, metadata, decode)


def find_runs(
    batches: Iterable[pa.RecordBatch], run_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split the records starting in each (path, length, low, high) byte range into contiguous runs.

    Yields (path, start, stop, n_records, is_last). The last run of a corrupt file includes the
    header at which scanning stopped.
    """
    for batch in batches:
        for path, length, low, high in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            filesystem, location = _resolve_filesystem(path)
            with filesystem.open_input_file(location) as raw:
                stream = io.BufferedReader(raw, _BATCH_BYTES)
                start = _find_first_header(stream, low, high) if low else 0
                runs = (
                    []
                    if start is None
                    else list(
                        _iter_record_ranges(
                            FrameScanner(stream, start, length), high, run_bytes
                        )
                    )
                )
            if runs:
                columns = [[path] * len(runs), *map(list, zip(*runs, strict=True))]
                yield pa.record_batch(
                    columns, names=["path", "start", "stop", "n_records", "is_last"]
                )


def decode_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch each run from `find_runs` with a ranged read and decode it with `decode_contents`."""

    def fetch_run(run: dict) -> pa.RecordBatch:
        filesystem, location = _resolve_filesystem(run["path"])
        with filesystem.open_input_file(location) as stream:
            content = stream.read_at(run["stop"] - run["start"], run["start"])
        return pa.record_batch(
            [[run["path"]], [run["first_pos"]], [content]],
            names=["path", "first_pos", "content"],
        )

    return decode_contents(
        fetch_run(run) for batch in batches for run in batch.to_pylist()
    )


def write_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write each (name, content) row as a file in `folder`. Task retries are idempotent."""
    filesystem, location = _resolve_filesystem(folder)
    for batch in batches:
        for name, content in zip(
            batch["name"].to_pylist(), batch["content"], strict=True
        ):
            with filesystem.open_output_stream(f"{location}/{name}") as stream:
                stream.write(content.as_py() or b"")
        yield batch.select(["name"])


def _find_first_header(stream: BinaryIO, low: int, high: int) -> int | None:
    """Return the first offset in the range that holds a length followed by its checksum, or None."""
    for base in range(low, high, _SEARCH_BYTES):
        stream.seek(base)
        window = stream.read(min(_SEARCH_BYTES, high - base) + _HEADER_BYTES - 1)
        headers = [
            struct.unpack_from("<8sI", window, offset)
            for offset in range(len(window) - _HEADER_BYTES + 1)
        ]
        is_header = masked_checksums([length for length, _ in headers]) == [
            checksum for _, checksum in headers
        ]
        if is_header.any():
            return base + int(np.argmax(is_header))
    return None


def _iter_record_ranges(
    scanner: FrameScanner, high: int, run_bytes: int
) -> Iterator[tuple[int, int, int, bool]]:
    start = stop = scanner.offset
    n_records = 0
    for _ in scanner:
        if stop >= high or stop - start >= run_bytes:
            yield start, stop, n_records, False
            if stop >= high:
                return
            start, n_records = stop, 0
        stop, n_records = scanner.offset, n_records + 1
    yield start, min(stop + _HEADER_BYTES, scanner.stop), n_records, True


def require_direct_access(path: str) -> None:
    """Raise an actionable OSError if PyArrow cannot open the file for ranged reads."""
    try:
        filesystem, location = _resolve_filesystem(path)
        filesystem.open_input_file(location).close()
    except (OSError, ValueError, ImportError) as error:
        raise OSError(
            f"{path} is large enough to be read in runs, but PyArrow cannot open it. Give PyArrow access "
            "through the environment, or raise run_bytes so that Spark reads the file whole (up to 2 GB)."
        ) from error


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, host = urlsplit(path)[:2]
    location = path.removeprefix(f"{scheme}:").removeprefix(f"//{host}")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), location
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return filesystem, root.rstrip("/") + location


def _decode_batch(
    records: list[tuple], metadata: pa.RecordBatch, decode
) -> pa.RecordBatch:
    row_indices, positions, end_statuses, payloads, checksums = zip(
        *records, strict=True
    )
    checksum_matches = (masked_checksums(payloads) == checksums).tolist()
    decoded = [
        (
            decode(payload)
            if is_valid and not end_status
            else (end_status or BAD_CHECKSUM, None, None, None)
        )
        for end_status, payload, is_valid in zip(
            end_statuses, payloads, checksum_matches, strict=True
        )
    ]
    outcomes, labels, indices, values = zip(*decoded, strict=True)
    columns = {
        "pos": pa.array(positions, pa.int64()),
        "outcome": pa.array(outcomes, pa.string()),
        "label": pa.array(labels, pa.int64()),
        "feat_index": pa.array(indices, pa.list_(pa.int64())),
        "feat_value": pa.array(values, pa.list_(pa.float32())),
    }
    row_metadata = metadata.take(pa.array(row_indices))
    return pa.record_batch(
        [*row_metadata.columns, *columns.values()],
        names=[*row_metadata.schema.names, *columns],
    )


def _build_example_decoder():
    """Return a function that decodes a payload into (outcome, label, indices, values)."""
    try:
        from google.protobuf import (
            descriptor_pb2,
            descriptor_pool,
            message_factory,
            text_format,
        )
        from google.protobuf.message import DecodeError
    except ImportError as error:
        raise ImportError(
            "reading record files needs the protobuf package on executors"
        ) from error

    pool = descriptor_pool.DescriptorPool()
    pool.Add(
        text_format.Parse(
            _EXAMPLE_PROTO_DESCRIPTOR, descriptor_pb2.FileDescriptorProto()
        )
    )
    parse = message_factory.GetMessageClass(
        pool.FindMessageTypeByName("Example")
    ).FromString
    empty_feature = message_factory.GetMessageClass(
        pool.FindMessageTypeByName("Feature")
    )()

    def decode(payload: bytes) -> tuple:
        try:
            features = {
                entry.name: entry.feature for entry in parse(payload).features.entries
            }
        except DecodeError:
            return UNDECODABLE, None, None, None
        labels = features.get("label", empty_feature).integers.values
        return (
            DECODED,
            labels[0] if len(labels) == 1 else None,
            features.get("index", empty_feature).integers.values[:],
            features.get("value", empty_feature).floats.values[:],
        )

    return decode


# The payload's protobuf message types. Field numbers and types are fixed by the format.
_EXAMPLE_PROTO_DESCRIPTOR = """
name: "example.proto" syntax: "proto3"
message_type { name: "Example" field { name: "features" number: 1 type_name: ".Features" } }
message_type {
  name: "Features"
  field { name: "entries" number: 1 type_name: ".Entry" label: LABEL_REPEATED }
}
message_type {
  name: "Entry"
  field { name: "name" number: 1 type: TYPE_STRING }
  field { name: "feature" number: 2 type_name: ".Feature" }
}
message_type {
  name: "Feature" oneof_decl { name: "kind" }
  field { name: "strings" number: 1 type_name: ".Strings" oneof_index: 0 }
  field { name: "floats" number: 2 type_name: ".Floats" oneof_index: 0 }
  field { name: "integers" number: 3 type_name: ".Integers" oneof_index: 0 }
}
message_type {
  name: "Strings" field { name: "values" number: 1 type: TYPE_BYTES label: LABEL_REPEATED }
}
message_type {
  name: "Floats" field { name: "values" number: 1 type: TYPE_FLOAT label: LABEL_REPEATED }
}
message_type {
  name: "Integers" field { name: "values" number: 1 type: TYPE_INT64 label: LABEL_REPEATED }
}
"""
