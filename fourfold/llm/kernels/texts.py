"""Utilities for viewing texts as flat byte arrays and computing 64-bit hashes of words and word windows."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_BYTES = 1 << 19

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


class WordOffsets(NamedTuple):
    """Byte offsets of the words in `data`. Text i contains words `bounds[i]` to `bounds[i + 1]` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CACHE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized chunks of up to roughly `max_bytes` of `text`. Rows are never split."""
    for batch in batches:
        if batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            target_offsets = np.linspace(
                0, cumulative_bytes[-1], cumulative_bytes[-1] // max_bytes + 2
            )[1:-1]
            split_points = np.unique(
                [0, *np.searchsorted(cumulative_bytes, target_offsets), batch.num_rows]
            )
            for start, end in zip(split_points, split_points[1:]):
                yield batch.slice(start, end - start)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array, which must not contain nulls."""
    _, offsets, data = (large_array := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[
        large_array.offset : large_array.offset + len(large_array) + 1
    ]
    return (
        np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of `values` between consecutive `offsets`, without copying the data."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    large_array = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
    return large_array.cast(pa.binary())


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(run_lengths)), run_lengths)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(run_lengths)[run_idx]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit permutation in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at each byte offset of `data` and at `padding` offsets past its end."""
    padded = np.concatenate([data, np.zeros(8 + padding, dtype=np.uint8)])
    return np.ndarray(len(data) + padding, dtype="<u8", buffer=padded, strides=(1,))


def find_words(texts: pa.Array) -> WordOffsets:
    """Return the word offsets of each text, splitting on ASCII whitespace."""
    data, offsets = flat_bytes(texts)
    in_word = np.concatenate(
        [[False], (data != 0x20) & ((data < 0x09) | (data > 0x0D)), [False]]
    )
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    return WordOffsets(data, starts, ends, np.searchsorted(starts, offsets))


def word_hashes(words: WordOffsets) -> np.ndarray:
    lengths = words.ends - words.starts
    n_blocks = (lengths + 7) >> 3
    word_idx, block_idx = enumerate_runs(n_blocks)
    blocks = (
        sliding_uint64(words.data)[words.starts[word_idx] + 8 * block_idx]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * block_idx, 8)]
    )
    block_hashes = mix64(mix64(blocks) + block_idx.astype(np.uint64) * GOLDEN_GAMMA)
    return mix64(
        np.add.reduceat(block_hashes, counts_to_offsets(n_blocks)[:-1])
        + lengths.astype(np.uint64)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive `hashes`."""
    n_windows = max(len(hashes) - width + 1, 0)
    acc = np.zeros(n_windows, dtype=np.uint64)
    for offset in range(width):
        acc *= GOLDEN_GAMMA
        acc += hashes[offset : offset + n_windows]
    return mix64(acc)
