"""Vectorized masked CRC-32C of byte strings, as stored in record files.

The CRC is linear: it is the XOR of a string's 32-bit words, each shifted (modulo the polynomial) past
the words that follow it. Adjacent words can therefore be folded in a tree reduction, which takes only
a few array passes regardless of the longest string's length. Each shift uses one lookup table per
byte of a word.
"""

from collections.abc import Sequence

import numpy as np

# The reflected Castagnoli polynomial, and the rotation and offset that mask a stored checksum.
POLYNOMIAL = 0x82F63B78
MASK_ROTATION = 15
MASK_OFFSET = 0xA282EAD8

_GROUP_SIZE = 8
_MAX_LEVELS = 11


def _xor_lookup(tables: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Split `words` into chunks of `len(tables)` bytes and XOR the per-byte table lookups in each chunk."""
    chunks = words.view(np.uint8).reshape(-1, len(tables))
    result = np.zeros(len(chunks), dtype="<u4")
    for table, column in zip(tables, chunks.T):
        result ^= table.take(column)
    return result


def _build_folding_tables() -> list[np.ndarray]:
    """Build the lookup tables that shift each word to the end of its group, for every reduction level."""
    identity = shift = (
        np.arange(256, dtype="<u4") << np.arange(0, 32, 8, dtype="<u4")[:, None]
    )
    for _ in range(32):
        shift = (shift >> 1) ^ ((shift & 1) * np.uint32(POLYNOMIAL))
    levels = []
    for _ in range(_MAX_LEVELS):
        powers = [identity]
        for _ in range(_GROUP_SIZE):
            powers.append(_xor_lookup(shift, powers[-1]).reshape(identity.shape))
        shift = powers.pop()
        levels.append(np.concatenate(powers[::-1]))
    return levels


_FOLDING_TABLES = _build_folding_tables()


def masked_checksums(payloads: Sequence[bytes]) -> np.ndarray:
    """Return the masked CRC-32C of each payload.

    Payloads are left-padded with zeros to a whole number of groups, which does not affect the result.
    """
    lengths = np.fromiter(map(len, payloads), dtype=np.int64, count=len(payloads)) + 4
    padding = -lengths % (4 * _GROUP_SIZE)
    parts = (
        part
        for payload, n_pad in zip(payloads, padding.tolist())
        for part in (bytes(n_pad), payload, bytes(4))
    )
    data = np.frombuffer(bytearray().join(parts), dtype=np.uint8)
    data[(np.cumsum(padding + lengths) - lengths)[:, None] + np.arange(4)] ^= 0xFF

    words = _xor_lookup(_FOLDING_TABLES[0], data)
    counts = (padding + lengths) // (4 * _GROUP_SIZE)
    for tables in _FOLDING_TABLES[1:]:
        if len(words) > len(payloads):
            padded = np.insert(
                words, np.repeat(np.cumsum(counts) - counts, -counts % _GROUP_SIZE), 0
            )
            words = _xor_lookup(tables, padded)
            counts = -(-counts // _GROUP_SIZE)
    crc = ~words
    return ((crc >> MASK_ROTATION) | (crc << (32 - MASK_ROTATION))) + np.uint32(
        MASK_OFFSET
    )
