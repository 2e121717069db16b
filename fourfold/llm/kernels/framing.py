"""Binary format of token record files. All integers are little-endian.

    record  = length (uint64), checksum of length, payload, checksum of payload, LF
    payload = doc_id (int64), doc_id presence flag (uint8), bytes per token id (uint8: 2 or 4), token ids

Checksums are masked CRC-32C (uint32). Spark's writer appends the LF; readers never scan for it.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from fourfold.kernels.checksum import masked_checksums
from fourfold.llm.kernels.texts import to_binary_array, counts_to_offsets, flat_bytes
from fourfold.llm.kernels.tokens import encode_chunks

LENGTH, CHECKSUM, LABEL = "<Q", "<I", "<q?B"
TERMINATOR = "\n"
RECORDS_PER_BATCH = 1024

_CHECKSUM_BYTES = struct.calcsize(CHECKSUM)
_HEADER_BYTES = struct.calcsize(LENGTH) + _CHECKSUM_BYTES
_OVERHEAD_BYTES = _HEADER_BYTES + _CHECKSUM_BYTES + len(TERMINATOR)


def frame_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and frame it as one `record`, without the terminator."""
    for doc_ids, token_ids, token_offsets in encode_chunks(
        batches, tokenizer_json, end_id
    ):
        yield from _frame_records(doc_ids, token_ids, token_offsets)


def frame_sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Frame each row's 32-bit `ids` as one `record`, without the terminator."""
    for batch in batches:
        packed_ids, offsets = flat_bytes(batch["ids"])
        if (offsets % 4).any():
            raise ValueError("ids must hold four bytes for each token")
        yield from _frame_records(batch["doc_id"], packed_ids.view("<u4"), offsets // 4)


def index_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index each file's records from their headers, including each record's token offset within the file."""
    for file in _iter_files(batches):
        file_name, content = file["file"].as_py(), memoryview(
            file["content"].as_buffer()
        )
        offsets = _scan_record_offsets(file_name, content)
        doc_ids, token_ids = zip(
            *(
                _decode_payload(_read_record_body(content, offset)[:-_CHECKSUM_BYTES])
                for offset in offsets
            )
        )
        token_counts = np.array([len(ids) for ids in token_ids])
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "file": [file_name] * len(offsets),
                "offset": offsets,
                "n_bytes": np.diff([*offsets, len(content)]),
                "start": counts_to_offsets(token_counts)[:-1],
                "n_tokens": token_counts,
            }
        )


def read_whole_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode all records in each file, given its expected size (`n_bytes`) and first token offset (`start`)."""
    for file in _iter_files(batches):
        file_name = file["file"].as_py()
        content = memoryview(file["content"].as_buffer())
        if len(content) != file["n_bytes"].as_py():
            raise ValueError(
                f"{file_name} does not have the size that its index states"
            )
        offsets = _scan_record_offsets(file_name, content)
        start = file["start"].as_py()
        for batch_start in range(0, len(offsets), RECORDS_PER_BATCH):
            records = _decode_records(
                file_name,
                content,
                offsets[batch_start : batch_start + RECORDS_PER_BATCH],
            )
            token_offsets = start + counts_to_offsets(records["n_tokens"].to_numpy())
            yield records.add_column(1, "start", pa.array(token_offsets[:-1]))
            start = token_offsets[-1]


def read_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode only the records that each file's index `entries` point to."""
    for file in _iter_files(batches):
        file_name = file["file"].as_py()
        content = memoryview(file["content"].as_buffer())
        for batch_start in range(0, len(file["entries"]), RECORDS_PER_BATCH):
            entries = file["entries"].values.slice(batch_start, RECORDS_PER_BATCH)
            records = _decode_records(
                file_name, content, entries.field("offset").to_pylist()
            )
            yield records.add_column(1, "start", entries.field("start"))


def _iter_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _frame_records(
    doc_ids: pa.Array, token_ids: np.ndarray, token_offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    documents = list(zip(doc_ids.to_pylist(), np.split(token_ids, token_offsets[1:-1])))
    for batch_start in range(0, len(documents), RECORDS_PER_BATCH):
        payloads = [
            _encode_payload(*document)
            for document in documents[batch_start : batch_start + RECORDS_PER_BATCH]
        ]
        headers = _append_checksums(
            [struct.pack(LENGTH, len(payload)) for payload in payloads]
        )
        yield pa.record_batch(
            {
                "record": [
                    header + body
                    for header, body in zip(headers, _append_checksums(payloads))
                ]
            }
        )


def _encode_payload(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    bytes_per_id = 2 if token_ids.max(initial=0) < 1 << 16 else 4
    return (
        struct.pack(LABEL, doc_id or 0, doc_id is not None, bytes_per_id)
        + token_ids.astype(f"<u{bytes_per_id}").tobytes()
    )


def _decode_payload(payload: memoryview) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, bytes_per_id = struct.unpack_from(LABEL, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, dtype=f"<u{bytes_per_id}", offset=struct.calcsize(LABEL)
    )


def _append_checksums(blocks: Sequence[bytes]) -> list[bytes]:
    return [
        block + struct.pack(CHECKSUM, checksum)
        for block, checksum in zip(blocks, masked_checksums(blocks))
    ]


def _verify_and_strip_checksums(
    file_name: str, offsets: Sequence[int], checksummed_blocks: Sequence[memoryview]
) -> list[memoryview]:
    blocks = [block[:-_CHECKSUM_BYTES] for block in checksummed_blocks]
    stored_checksums = [
        int.from_bytes(block[-_CHECKSUM_BYTES:], "little")
        for block in checksummed_blocks
    ]
    if (
        mismatches := np.flatnonzero(masked_checksums(blocks) != stored_checksums)
    ).size:
        raise ValueError(
            f"wrong checksum in {file_name}, in the record at byte {offsets[mismatches[0]]}"
        )
    return blocks


def _read_record_body(content: memoryview, offset: int) -> memoryview:
    start = offset + _HEADER_BYTES
    return content[
        start : start + struct.unpack_from(LENGTH, content, offset)[0] + _CHECKSUM_BYTES
    ]


def _scan_record_offsets(file_name: str, content: memoryview) -> list[int]:
    offsets, offset = [], 0
    while offset + _OVERHEAD_BYTES <= len(content):
        offsets.append(offset)
        offset += struct.unpack_from(LENGTH, content, offset)[0] + _OVERHEAD_BYTES
    if offset != len(content):
        raise ValueError(f"the record lengths in {file_name} do not add up to its size")
    return offsets


def _decode_records(
    file_name: str, content: memoryview, offsets: Sequence[int]
) -> pa.RecordBatch:
    _verify_and_strip_checksums(
        file_name,
        offsets,
        [content[offset : offset + _HEADER_BYTES] for offset in offsets],
    )
    payloads = _verify_and_strip_checksums(
        file_name, offsets, [_read_record_body(content, offset) for offset in offsets]
    )
    doc_ids, token_ids = zip(*map(_decode_payload, payloads))
    token_counts = np.array([len(ids) for ids in token_ids])
    packed_ids = to_binary_array(
        np.concatenate(token_ids, dtype="<u4"), counts_to_offsets(token_counts)
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "n_tokens": token_counts,
            "ids": packed_ids,
        }
    )
