"""Term features for text classification: whole words, plus word prefixes as approximate stems."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fourfold.llm.kernels.lattice import SYMBOLS
from fourfold.llm.kernels.texts import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    to_binary_array,
    counts_to_offsets,
    find_words,
    flat_bytes,
    sliding_uint64,
    chunk_batches,
    word_hashes,
)

STEM_BYTES = (3, 4, 5, 6, 7, 8)
PARAGRAPH_BYTES = 600

_PREFILTER_BITS = 20
_NON_LETTER_TO_SPACE = np.where(SYMBOLS > 0, np.arange(256), ord(" ")).astype(np.uint8)


class TermModel(NamedTuple):
    """A logistic regression model over counts of the terms in the sorted `vocabulary`.

    Counts are divided by the text's `length_norm`, so that incidental matches carry no more weight in
    a long text than in a short one. The norm is also a feature, weighted by `spread_weight`.
    """

    vocabulary: np.ndarray
    weights: np.ndarray
    spread_weight: float
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text_idx, term_idx, frequencies = term_counts(texts, self.vocabulary)
        scores = np.bincount(text_idx, frequencies * self.weights[term_idx], len(texts))
        norms = length_norm(texts)
        return sigmoid(scores / norms + self.spread_weight * norms + self.bias)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def length_norm(texts: pa.Array) -> np.ndarray:
    """Return each text's length normalization factor, sqrt(1 + byte length / `PARAGRAPH_BYTES`)."""
    return np.sqrt(1 + pc.binary_length(texts).to_numpy() / PARAGRAPH_BYTES)


def sum_terms_by_class(
    batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum each term's square-root-scaled counts by `label` (1 or 0) over one task's input."""
    totals = np.zeros((2, len(vocabulary)), dtype=np.int64)
    for batch in batches:
        text_idx, term_idx, frequencies = term_counts(batch["text"], vocabulary)
        np.add.at(
            totals,
            (batch["label"].to_numpy()[text_idx], term_idx),
            np.sqrt(4 * frequencies).round().astype(np.int64),
        )
    observed_idx = np.flatnonzero(totals.any(axis=0))
    yield pa.record_batch(
        {
            "index": observed_idx,
            "positive": totals[1, observed_idx] / 2,
            "negative": totals[0, observed_idx] / 2,
        }
    )


def vectorize_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each text's `label`, length norm (`spread`) and sparse count vector (`terms`, `counts`)."""
    for batch in batches:
        text_idx, term_idx, frequencies = term_counts(batch["text"], vocabulary)
        offsets = counts_to_offsets(np.bincount(text_idx, minlength=batch.num_rows))
        terms, counts = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (term_idx, frequencies)
        )
        columns = [batch["label"], length_norm(batch["text"]), terms, counts]
        yield pa.record_batch(columns, names=["label", "spread", "terms", "counts"])


def document_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for the terms in each chunk."""
    for batch in chunk_batches(batches):
        text_idx, hashes = map(np.concatenate, zip(*_iter_term_hashes(batch["text"])))
        distinct_hashes, term_idx = np.unique(hashes, return_inverse=True)
        posting_terms = (
            np.unique(term_idx * batch.num_rows + text_idx) // batch.num_rows
        )
        yield pa.record_batch(
            {
                "term": distinct_hashes.view(np.int64),
                "n_texts": np.bincount(posting_terms),
            }
        )


def term_counts(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term counts in sparse COO format: (text index, index in the sorted `vocabulary`, count)."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, dtype=bool)
    prefilter[vocabulary >> 64 - _PREFILTER_BITS] = True
    flat_indices = [np.empty(0, dtype=np.int64)]
    row_offset = 0
    for batch in chunk_batches([pa.record_batch({"text": texts})]):
        for text_idx, hashes in _iter_term_hashes(batch["text"]):
            candidates = np.flatnonzero(
                prefilter[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
            )
            term_idx = np.minimum(
                np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
            )
            flat_indices.append(
                ((row_offset + text_idx[candidates]) * len(vocabulary) + term_idx)[
                    vocabulary[term_idx] == hashes[candidates]
                ]
            )
        row_offset += batch.num_rows
    distinct_indices, counts = np.unique(
        np.concatenate(flat_indices), return_counts=True
    )
    return *np.divmod(distinct_indices, max(len(vocabulary), 1)), counts


def _iter_term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all term occurrences, first for whole words, then per stem length."""
    data, offsets = flat_bytes(texts)
    words = find_words(to_binary_array(_NON_LETTER_TO_SPACE[data], offsets))
    text_idx = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    yield text_idx, word_hashes(words)
    lengths = words.ends - words.starts
    prefixes = sliding_uint64(words.data)[words.starts]
    for stem_length in STEM_BYTES:
        eligible_idx = np.flatnonzero(lengths >= stem_length)
        text_idx = text_idx[eligible_idx]
        lengths = lengths[eligible_idx]
        prefixes = prefixes[eligible_idx]
        yield text_idx, (prefixes & LOW_BYTE_MASKS[stem_length]) * GOLDEN_GAMMA
