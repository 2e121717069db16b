"""Find candidate duplicate sections of documents, extract their passages, and remove repeated spans.

Section k of a document contains the word windows that start in its k-th block of `SECTION_WINDOWS`
words. Window hashes and routes (candidate section pairs) are shuffled as packed arrays, a few bytes
per entry, rather than as individual rows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from fourfold.llm.kernels.texts import (
    to_binary_array,
    counts_to_offsets,
    enumerate_runs,
    find_words,
    flat_bytes,
    mix64,
    chunk_batches,
    window_hashes,
    word_hashes,
)

SECTION_WINDOWS = 256
INDEX_CHUNK_BYTES = 8 << 20

# Run-length encoding: a section and the number of consecutive packed hashes that belong to it.
RUN_DTYPE = np.dtype([("doc_id", "<i8"), ("section", "<i4"), ("count", "<i4")])
# Candidate pair: a section and an earlier (or the same) section with a matching window hash.
ROUTE_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("section", "<i4"),
        ("earlier_id", "<i8"),
        ("earlier_section", "<i4"),
    ]
)


def partition_window_hashes(
    batches: Iterable[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate and bucket each chunk's window hashes, emitting duplicates within a chunk directly as routes."""
    for batch in chunk_batches(batches, INDEX_CHUNK_BYTES):
        hashes, runs = map(
            np.concatenate,
            zip(
                *(
                    _hash_section_windows(chunk, width)
                    for chunk in chunk_batches([batch])
                )
            ),
        )
        if not len(hashes):
            continue
        hashes, first_sections, sections, routes = _find_first_occurrences(hashes, runs)
        sort_keys = (hashes % n_buckets).view(np.int64) * len(sections) + first_sections
        order = np.argsort(sort_keys)
        group_starts = _run_starts(sort_keys := sort_keys[order])
        bucket, section_idx = np.divmod(sort_keys[group_starts], len(sections))
        runs = sections[section_idx]
        runs["count"] = np.diff(group_starts, append=len(sort_keys))
        bucket_offsets = np.append(_run_starts(bucket), len(runs))
        yield pa.record_batch(
            {
                "bucket": bucket[bucket_offsets[:-1]],
                "hashes": to_binary_array(
                    hashes[order], counts_to_offsets(runs["count"])[bucket_offsets]
                ),
                "runs": to_binary_array(runs, bucket_offsets),
                "routes": to_binary_array(
                    routes, np.linspace(0, len(routes), len(bucket_offsets))
                ),
            }
        )


def partition_routes(parcels: pa.Table, n_buckets: int) -> pa.Table:
    """Build routes from one bucket's matching hashes and repartition them by their later section."""
    *_, routes = _find_first_occurrences(
        _unpack(parcels["hashes"], np.uint64), _unpack(parcels["runs"], RUN_DTYPE)
    )
    routes = np.concatenate([routes, _unpack(parcels["routes"], ROUTE_DTYPE)])
    bucket = (
        mix64(
            mix64(routes["doc_id"].astype(np.uint64))
            + routes["section"].astype(np.uint64)
        )
        % n_buckets
    )
    order = np.argsort(bucket)
    bucket_starts = _run_starts(bucket := bucket[order].view(np.int64))
    return pa.table(
        {
            "bucket": bucket[bucket_starts],
            "routes": to_binary_array(
                routes[order], np.append(bucket_starts, len(routes))
            ),
        }
    )


def distinct_routes(parcels: pa.Table) -> pa.Table:
    routes = _unpack(parcels["routes"], ROUTE_DTYPE)
    table = pa.table(
        {name: np.ascontiguousarray(routes[name]) for name in ROUTE_DTYPE.names}
    )
    return table.group_by(ROUTE_DTYPE.names, use_threads=False).aggregate([])


def extract_passages(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Explode each document's `roles` into one row per role, with the `words` of that role's section."""
    for batch in chunk_batches(batches):
        words, roles = find_words(batch["text"]), batch["roles"].flatten()
        doc_idx, _ = enumerate_runs(batch["roles"].value_lengths().to_numpy())
        start = roles.field("section").to_numpy().astype(np.int64) * SECTION_WINDOWS
        # The section may be out of range if the role came from a longer row with the same id.
        has_section = start + width <= np.diff(words.bounds)[doc_idx]
        roles = roles.filter(has_section)
        doc_idx = doc_idx[has_section]
        start = start[has_section]
        first_word = words.bounds[doc_idx] + start
        last_word = (
            np.minimum(
                first_word + SECTION_WINDOWS + width - 1, words.bounds[doc_idx + 1]
            )
            - 1
        )
        passages = [
            words.data[lo:hi].tobytes()
            for lo, hi in zip(words.starts[first_word], words.ends[last_word])
        ]
        yield pa.record_batch(
            {
                "shard": roles.field("shard"),
                "is_reference": roles.field("is_reference"),
                "doc_id": batch["doc_id"].take(doc_idx),
                "text_hash": batch["text_hash"].take(doc_idx),
                "start": start,
                "words": pa.array(passages, pa.binary()),
            }
        )


def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove sorted, possibly overlapping word spans from each text and return the cleaned text and merged spans.

    Whitespace following a span is also removed. Rows without spans return null.
    """
    results = []
    for row_idx, row_spans in enumerate(spans.to_pylist()):
        merged = []
        for span in row_spans or ():
            if merged and merged[-1]["end"] >= span["start"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        results.append(
            {
                "clean_text": _remove_text_spans(texts.slice(row_idx, 1), merged),
                "spans": merged,
            }
            if merged
            else None
        )
    return pa.array(
        results, pa.struct({"clean_text": pa.string(), "spans": spans.type})
    )


def _remove_text_spans(text: pa.Array, spans: list[dict]) -> bytes:
    words = find_words(text)
    split_points = np.append(words.starts, len(words.data))[
        [bound for span in spans for bound in (span["start"], span["end"])]
    ]
    return b"".join(np.split(words.data, split_points)[::2])


def _hash_section_windows(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all window hashes in order, with their run-length encoded section assignments."""
    words = find_words(batch["text"])
    n_windows = np.maximum(np.diff(words.bounds) - width + 1, 0)
    doc_idx, window_idx = enumerate_runs(n_windows)
    hashes = window_hashes(word_hashes(words), width)[
        words.bounds[doc_idx] + window_idx
    ]
    doc_idx, section_idx = enumerate_runs(-(-n_windows // SECTION_WINDOWS))
    runs = np.empty(len(section_idx), dtype=RUN_DTYPE)
    runs["doc_id"], runs["section"] = batch["doc_id"].to_numpy()[doc_idx], section_idx
    runs["count"] = np.minimum(
        n_windows[doc_idx] - section_idx * SECTION_WINDOWS, SECTION_WINDOWS
    )
    return hashes, runs


def _find_first_occurrences(
    hashes: np.ndarray, runs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct hashes, the index of the first section containing each, the sorted sections, and routes."""
    section_order = np.lexsort((runs["section"], runs["doc_id"]))
    group_starts = np.union1d(
        _run_starts(runs["doc_id"][section_order]),
        _run_starts(runs["section"][section_order]),
    )
    sections = runs[section_order[group_starts]]
    rank = np.empty(len(runs), dtype=np.int64)
    rank[section_order] = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(runs))
    )

    hash_order = np.argsort(hashes)
    hashes = hashes[hash_order]
    section_idx = np.repeat(rank, runs["count"])[hash_order]
    group_starts = _run_starts(hashes)
    first_sections = np.minimum.reduceat(section_idx, group_starts)
    earliest_idx = np.repeat(first_sections, np.diff(group_starts, append=len(hashes)))
    is_first = section_idx == earliest_idx
    self_matches = first_sections[
        np.add.reduceat(is_first, group_starts, dtype=np.int32) > 1
    ]
    pair_keys = np.append(
        section_idx[~is_first] * len(sections) + earliest_idx[~is_first],
        self_matches * (len(sections) + 1),
    )
    later, earlier = (
        sections[index] for index in np.divmod(np.unique(pair_keys), len(sections))
    )
    routes = np.rec.fromarrays(
        [later["doc_id"], later["section"], earlier["doc_id"], earlier["section"]],
        dtype=ROUTE_DTYPE,
    )
    return (
        hashes[group_starts],
        first_sections,
        sections,
        routes.view(ROUTE_DTYPE, np.ndarray),
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _unpack(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.concatenate([flat_bytes(chunk)[0] for chunk in column.chunks]).view(dtype)
