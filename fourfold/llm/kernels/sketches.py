"""Scaled sketches and MinHash signatures of texts."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fourfold.llm.kernels.texts import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    counts_to_offsets,
    find_words,
    flat_bytes,
    mix64,
    sliding_uint64,
    chunk_batches,
    window_hashes,
    word_hashes,
)

SHINGLE_BYTES = 16
PARITY_WORDS = 16

_SHINGLES_PER_BLOCK = 1024


def scaled_sketches(texts: pa.Array, threshold: int) -> pa.Array:
    """Return each text's sorted, distinct 63-bit shingle hashes up to `threshold`, or its minimum hash if none qualify."""
    sketches = [np.empty(0, dtype=np.uint64)]
    for chunk in chunk_batches([pa.record_batch({"text": texts})]):
        data, offsets = flat_bytes(chunk["text"])
        windows = sliding_uint64(data, 8)
        hashes = _hash_halves(windows[:-8], windows[8:])
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            if 0 < (length := end - start) < SHINGLE_BYTES:
                low, high = (
                    windows[[start, start + 8]]
                    | ~LOW_BYTE_MASKS[[min(length, 8), max(length - 8, 0)]]
                )
                text_hashes = _hash_halves(np.array([low]), np.array([high]))
            else:
                text_hashes = hashes[start : max(start, end - SHINGLE_BYTES + 1)]
            sketches.append(
                np.unique(text_hashes[text_hashes <= max(threshold, text_hashes.min())])
                if text_hashes.size
                else text_hashes
            )
    sketch_offsets = np.cumsum([len(sketch) for sketch in sketches], dtype=np.int32)
    return pa.ListArray.from_arrays(
        sketch_offsets, np.concatenate(sketches).view(np.int64)
    )


def _hash_halves(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return mix64(mix64(low + GOLDEN_GAMMA) + high) >> 1


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words is treated as one shingle. A text with no words has no shingles.
    """
    for chunk in chunk_batches([pa.record_batch({"text": texts})]):
        words = find_words(pc.ascii_lower(chunk["text"]))
        hashes = word_hashes(words)
        shingles = window_hashes(hashes, width)
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            if end - start >= width:
                sorted_shingles = np.sort(shingles[start : end - width + 1])
                yield sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            else:
                yield window_hashes(hashes[start:end], max(end - start, 1))


def count_common_shingles(
    left_texts: pa.Array, right_texts: pa.Array, width: int
) -> pa.Array:
    """Return the intersection size of the full shingle sets for each pair of texts."""
    pairs = zip(shingle_sets(left_texts, width), shingle_sets(right_texts, width))
    return pa.array(
        [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs], pa.int64()
    )


def sign_batches(
    batches: Iterable[pa.RecordBatch], width: int, n_halves: int, hashes_per_half: int
) -> Iterator[pa.RecordBatch]:
    """Compute the signature of each text's shingle set.

    `digest` is a 128-bit fingerprint of the set. Each entry in `halves` hashes a separate group of MinHash values.
    `parity` has one bit per hash bucket, set if the bucket contains an odd number of the text's shingles.
    """
    multipliers = (
        mix64(
            np.arange(1, n_halves * hashes_per_half + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )[:, None]
        | 1
    )
    for batch in chunk_batches(batches):
        text_shingles = list(shingle_sets(batch["text"], width))
        minhashes = np.array(
            [_minhashes(shingles, multipliers) for shingles in text_shingles]
        )
        digests = np.array(
            [(shingles.sum(), mix64(shingles).sum()) for shingles in text_shingles]
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": pa.array(map(len, text_shingles), pa.int64()),
                "digest": _matrix_to_list_array(digests),
                "halves": _matrix_to_list_array(
                    mix64(minhashes)
                    .reshape(len(text_shingles), n_halves, hashes_per_half)
                    .sum(axis=2)
                ),
                "parity": _matrix_to_list_array(
                    np.array([_parity_sketch(shingles) for shingles in text_shingles])
                ),
            }
        )


def _minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    minhashes = np.full(len(multipliers), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), _SHINGLES_PER_BLOCK):
        np.minimum(
            minhashes,
            (multipliers * shingles[start : start + _SHINGLES_PER_BLOCK]).min(axis=1),
            out=minhashes,
        )
    return minhashes


def _parity_sketch(shingles: np.ndarray) -> np.ndarray:
    n_bits = 64 * PARITY_WORDS
    return np.packbits(
        np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits) & 1
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    values = matrix.view(np.int64)
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.full(len(values), values.shape[1])), values.ravel()
    )
