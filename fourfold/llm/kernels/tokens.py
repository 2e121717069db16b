"""Tokenize texts, using a per-task cache to avoid re-encoding repeated words."""

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fourfold.llm.kernels.texts import (
    to_binary_array,
    enumerate_runs,
    flat_bytes,
    chunk_batches,
)

CHUNK_BYTES = 3 << 19
MAX_CACHE_BYTES = 32 << 20

# The second-to-last UTF-8 bytes of all non-ASCII whitespace characters.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PROBE_TEXT = "It's one of the 12,345 cafés, isn't it?  Yes.\n\nSo ÉTÉ is... \t(e.g. U.S.A., x.y) camelCase Straße "


class Encoder:
    """A caching encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Most tokenizers never merge across word boundaries and preprocess alphabetic words one character at
    a time. For these, texts are encoded word by word, and plain words are passed directly to the
    tokenizer's model. If that changes the ids of a probe text, the encoder falls back to whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._spelling = [self._prepared(chr(code_point)) for code_point in range(256)]
        self._cache = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()
        probe = pa.array([_PROBE_TEXT])
        self.by_word = self._encode_by_word(probe) == self._encode_each(probe)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the text offsets."""
        encoded = (
            self._encode_by_word(texts) if self.by_word else self._encode_each(texts)
        )
        packed_ids, byte_offsets = flat_bytes(encoded)
        token_offsets = byte_offsets // 4
        return np.insert(
            packed_ids.view(np.uint32), token_offsets[1:], end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(texts)
        is_boundary = _word_ends(data)
        is_boundary[offsets] = True
        split_points = np.flatnonzero(is_boundary)
        words = to_binary_array(data, split_points).dictionary_encode()
        packed_ids, packed_offsets = flat_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            packed_ids, packed_offsets[np.searchsorted(split_points, offsets)]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, encoding any cache misses.

        The cache has no eviction: it fills with the first words seen, which tend to be the most frequent.
        """
        matches = pc.index_in(self._cache["word"], value_set=words)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        uncached_words = words.take(miss_indices)
        new_ids = self._encode_each(uncached_words.cast(pa.string()), are_words=True)
        all_ids = pa.concat_arrays(
            [*self._cache["ids"].filter(matches.is_valid()).chunks, new_ids]
        )
        if self._cache.nbytes < MAX_CACHE_BYTES:
            self._cache = pa.concat_tables(
                [self._cache, pa.table({"word": uncached_words, "ids": new_ids})]
            )
        return all_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_each(self, strings: pa.Array, are_words: bool = False) -> pa.Array:
        plain_mask = pc.and_(
            pc.match_substring_regex(strings, _PLAIN_WORD_PATTERN), are_words
        )
        tokenize = self.tokenizer.model.tokenize
        token_ids = array("I")
        token_offsets = [0]
        for string, is_plain in zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in (strings, plain_mask)
            )
        ):
            if is_plain:
                token_ids.fromlist(
                    [token.id for token in tokenize(string.translate(self._spelling))]
                )
            else:
                token_ids.fromlist(
                    self.tokenizer.encode(string, add_special_tokens=False).ids
                )
            token_offsets.append(len(token_ids))
        return to_binary_array(
            np.frombuffer(token_ids, dtype=np.uint32), np.array(token_offsets)
        )

    def _prepared(self, character: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a character."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = (
            character if normalizer is None else normalizer.normalize_str(character)
        )
        return (
            normalized
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
        )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries: spaces after non-whitespace, and periods or commas after a-z."""
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    space_idx = np.flatnonzero(data[2:] == 0x20) + 2
    prev_byte = data[space_idx - 1]
    second_prev_byte = data[space_idx - 2]
    is_boundary[space_idx] = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~np.isin(second_prev_byte, WIDE_SPACE_BYTES)
    )
    punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punct_idx] = (data[punct_idx - 1] >= ord("a")) & (
        data[punct_idx - 1] <= ord("z")
    )
    return is_boundary


def encode_chunks(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize the input in chunks, yielding each chunk's document ids, token ids and offsets."""
    encoder = None
    for batch in chunk_batches(batches, CHUNK_BYTES):
        encoder = encoder or Encoder(tokenizer_json)
        yield batch["doc_id"], *encoder.encode(batch["text"], end_id)
        pa.default_memory_pool().release_unused()


def encode_and_split_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split each into pieces of `capacity` tokens. The last piece may be shorter."""
    for doc_ids, token_ids, token_offsets in encode_chunks(
        batches, tokenizer_json, end_id
    ):
        doc_idx, piece_idx = enumerate_runs(-(-np.diff(token_offsets) // capacity))
        split_points = np.append(
            token_offsets[doc_idx] + piece_idx * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": np.diff(split_points),
                "ids": to_binary_array(token_ids, split_points),
            }
        )
