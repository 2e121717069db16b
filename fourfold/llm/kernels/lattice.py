"""Restore obfuscated words with a noisy-channel model.

The source text is modelled by character 4-grams within words. The channel may replace a letter with a
homoglyph, repeat it, or insert a space or punctuation between letters. Each observed byte therefore has
a few lattice *arcs*, one per candidate output, and Viterbi decoding finds the lowest-cost path. Costs are
negative log probabilities, in nats. A word with only one arc per byte decodes to itself.
"""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fourfold.llm.kernels.texts import (
    WordOffsets,
    to_binary_array,
    counts_to_offsets,
    enumerate_runs,
    find_words,
    flat_bytes,
    chunk_batches,
)

# Candidate letters for each leetspeak character, most likely first.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "*": "uiaoe",
}
SEPARATOR_CHARS = " .-_*~"

LOOK_ALIKE_COST, NEXT_CHOICE_COST = 1.0, 0.3
SPACER_COST, MARK_COST = 1.0, 2.0
DOUBLED_COST = 8.0
STRETCHED_COST = 0.7
THIRD_LETTER_COST = 4.0

ORDER, SYMBOL_BITS = 4, 5
N_NGRAMS = 1 << ORDER * SYMBOL_BITS
CHUNK_BYTES = 4 << 20

_N_CONTEXTS = N_NGRAMS >> SYMBOL_BITS
_DROP = -1
_SPANS_PER_PASS = 20_000
_PLAIN, _DOUBLED, _SECOND_OF_MANY, _THIRD_OR_LATER = range(4)


def _build_byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), [ord(character) for character in characters])


_IS_LETTER = _build_byte_mask(ascii_lowercase)
_IS_LOOK_ALIKE = _build_byte_mask(HOMOGLYPHS)
_IS_INNER_SPACER = _build_byte_mask(SEPARATOR_CHARS.strip())
_IS_WORD_CHAR = _IS_LETTER | _IS_LOOK_ALIKE

# Model alphabet: 0 = word boundary, 1-26 = a-z, 27 = any digit, 28 = UTF-8 continuation byte, 29 = UTF-8 lead byte.
SYMBOLS = np.zeros(256, dtype=np.int32)
(
    SYMBOLS[_IS_LETTER],
    SYMBOLS[_build_byte_mask(digits)],
    SYMBOLS[0x80:0xC0],
    SYMBOLS[0xC0:],
) = (np.arange(1, 27), 27, 28, 29)


def _build_arcs(byte: int, repeat_type: int) -> list[tuple[int, float]]:
    """Return a byte's candidate outputs and their channel costs, given how it repeats the previous byte."""
    character = chr(byte)
    is_punctuation = (
        not SYMBOLS[byte] and not character.isspace() and repeat_type == _PLAIN
    )
    repeat_penalty = THIRD_LETTER_COST * (repeat_type == _THIRD_OR_LATER)
    arcs = [(byte, MARK_COST * is_punctuation + repeat_penalty * _IS_LETTER[byte])]
    for rank, letter in enumerate(HOMOGLYPHS.get(character, "")):
        arcs.append(
            (ord(letter), LOOK_ALIKE_COST + rank * NEXT_CHOICE_COST + repeat_penalty)
        )
    if repeat_type != _PLAIN and _IS_WORD_CHAR[byte]:
        arcs.append(
            (_DROP, DOUBLED_COST if repeat_type == _DOUBLED else STRETCHED_COST)
        )
    elif character in SEPARATOR_CHARS:
        arcs.append((_DROP, SPACER_COST + MARK_COST * is_punctuation))
    return arcs


_ARCS = [
    _build_arcs(byte, repeat_type) for repeat_type in range(4) for byte in range(256)
]
_ARC_COUNTS = np.array([len(arcs) for arcs in _ARCS])
_ARC_STARTS = counts_to_offsets(_ARC_COUNTS)
_ARC_OUTPUTS, _ARC_COSTS = map(np.array, zip(*(arc for arcs in _ARCS for arc in arcs)))


def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the within-word symbol 4-grams in one task's input."""
    counts = np.zeros(N_NGRAMS, dtype=np.int64)
    for batch in chunk_batches(batches):
        symbols = SYMBOLS[flat_bytes(_to_lowercase_lines(batch["text"]))[0]]
        ngram_ids = symbols.copy()
        in_word = np.ones(len(symbols), dtype=bool)
        for lag in range(1, ORDER):
            in_word[lag:] &= symbols[:-lag] > 0
            ngram_ids[lag:] += symbols[:-lag] * in_word[lag:] << lag * SYMBOL_BITS
        np.add.at(counts, ngram_ids, 1)
    observed_ids = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"cell": observed_ids, "count": counts[observed_ids]})


def ngram_costs(counts: np.ndarray) -> np.ndarray:
    """Compute each n-gram's cost with Witten-Bell smoothing. A repeated word boundary has zero cost."""
    alphabet_size = 1 << SYMBOL_BITS
    probs = np.full(alphabet_size, 1 / alphabet_size)
    for order in range(1, ORDER + 1):
        order_counts = counts.reshape(-1, *[alphabet_size] * order).sum(axis=0)
        n_continuations = np.maximum(
            np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
        )
        probs = (order_counts + n_continuations * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + n_continuations
        )
    costs = -np.log(probs.ravel()).astype(np.float32)
    costs[0] = 0
    return costs


def restore_texts(texts: pa.Array, costs: np.ndarray) -> pa.Array:
    """Lowercase the texts and replace each suspicious span with its most likely decoding."""
    chunks = [pa.array([], pa.string())]
    for batch in chunk_batches([pa.record_batch({"text": texts})], CHUNK_BYTES):
        lines = _to_lowercase_lines(batch["text"])
        words = find_words(lines)
        offsets = flat_bytes(lines)[1]
        starts, ends = _find_suspicious_spans(words)
        split_points = np.unique(np.concatenate([offsets, starts, ends]))
        segments = to_binary_array(words.data, split_points)
        suspicious_indices = np.searchsorted(split_points, starts)
        spans = segments.take(suspicious_indices).dictionary_encode()
        pass_starts = range(0, len(spans.dictionary), _SPANS_PER_PASS)
        decoded_spans = [
            decode(spans.dictionary.slice(start, _SPANS_PER_PASS), costs)
            for start in pass_starts
        ]
        take_indices = np.arange(len(segments))
        take_indices[suspicious_indices] = len(segments) + spans.indices.to_numpy()
        data, segment_offsets = flat_bytes(
            pa.concat_arrays([segments, *decoded_spans]).take(take_indices)
        )
        restored = to_binary_array(
            data, segment_offsets[np.searchsorted(split_points, offsets)]
        )
        chunks.append(pc.binary_slice(restored, 0, -1).cast(pa.string()))
    return pa.concat_arrays(chunks)


def decode(spans: pa.Array, costs: np.ndarray) -> pa.Array:
    """Viterbi-decode all spans together, one byte per step. Each span must end in whitespace."""
    data, offsets = flat_bytes(spans)
    lengths = np.diff(offsets)
    observations = _encode_observations(data)
    # Treat the trailing whitespace as a line feed so that it cannot be dropped.
    observations[offsets[1:] - 1] = ord("\n")
    span_idx = np.arange(len(lengths))
    context = np.zeros(len(lengths), dtype=np.int64)
    path_cost = np.zeros(len(lengths))
    backpointers = []
    for step in range(lengths.max()):
        active_paths = np.flatnonzero(lengths[span_idx] > step)
        observation = observations[offsets[span_idx[active_paths]] + step]
        source, arc_offset = enumerate_runs(_ARC_COUNTS[observation])
        parent = active_paths[source]
        arc = _ARC_STARTS[observation][source] + arc_offset
        output = _ARC_OUTPUTS[arc]
        ngram_id = context[parent] << SYMBOL_BITS | SYMBOLS[output]
        span_idx = span_idx[parent]
        context = np.where(
            output == _DROP,
            context[parent],
            ngram_id % _N_CONTEXTS * (SYMBOLS[output] > 0),
        )
        path_cost = (
            path_cost[parent] + _ARC_COSTS[arc] + costs[ngram_id] * (output != _DROP)
        )
        best = _best_path_per_state(span_idx * _N_CONTEXTS + context, path_cost)
        span_idx = span_idx[best]
        context = context[best]
        path_cost = path_cost[best]
        backpointers.append((span_idx, parent[best], output[best]))

    decoded = np.empty(len(data), dtype=np.int64)
    path = np.empty(0, dtype=np.int64)
    for step, (span_idx, parent, output) in reversed(list(enumerate(backpointers))):
        path = np.append(path, np.flatnonzero(lengths[span_idx] == step + 1))
        decoded[offsets[span_idx[path]] + step] = output[path]
        path = parent[path]
    decoded[offsets[1:] - 1] = data[offsets[1:] - 1]
    return to_binary_array(
        decoded[decoded != _DROP].astype(np.uint8),
        counts_to_offsets(decoded != _DROP)[offsets],
    )


def _best_path_per_state(states: np.ndarray, path_cost: np.ndarray) -> np.ndarray:
    """Return the index of the lowest-cost path into each state."""
    order = np.argsort(states, kind="stable")
    group_starts = np.flatnonzero(np.diff(states[order], prepend=-1))
    min_cost = np.repeat(
        np.minimum.reduceat(path_cost[order], group_starts),
        np.diff(group_starts, append=len(order)),
    )
    best_indices = np.flatnonzero(path_cost[order] == min_cost)
    return order[best_indices[np.searchsorted(best_indices, group_starts)]]


def _encode_observations(data: np.ndarray) -> np.ndarray:
    repeats = np.concatenate([[False, False], data[1:] == data[:-1], [False]])
    prev_is_repeat = repeats[:-2]
    is_repeat = repeats[1:-1]
    next_is_repeat = repeats[2:]
    return (
        256
        * is_repeat
        * np.where(
            prev_is_repeat,
            _THIRD_OR_LATER,
            np.where(next_is_repeat, _SECOND_OF_MANY, _DOUBLED),
        )
        + data
    )


def _to_lowercase_lines(texts: pa.Array) -> pa.Array:
    """Lowercase each text and append a line feed to keep adjacent texts separate."""
    return pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), "", "\n")


def _find_suspicious_spans(words: WordOffsets) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of spans that may be obfuscated.

    These are words with a homoglyph, repeated letter or internal separator, and runs of three or more
    space-separated single characters. Each span includes its trailing whitespace byte.
    """
    data = words.data
    starts = words.starts
    ends = words.ends
    is_letter = _IS_LETTER[data]
    is_homoglyph = _IS_LOOK_ALIKE[data]
    is_word_char = is_letter | is_homoglyph
    is_suspicious_byte = is_letter[:-1] & (
        (data[:-1] == data[1:]) | is_homoglyph[1:] & (data[1:] != ord("!"))
    )
    is_suspicious_byte |= is_homoglyph[:-1] & is_letter[1:]
    is_suspicious_byte[:-1] |= (
        is_word_char[:-2]
        & _IS_INNER_SPACER[data[1:-1]]
        & is_word_char[2:]
        & (is_letter[:-2] | is_letter[2:])
    )
    is_suspicious_word = np.zeros(len(starts), dtype=bool)
    is_suspicious_word[
        np.searchsorted(starts, np.flatnonzero(is_suspicious_byte), side="right") - 1
    ] = True

    is_single_char = (
        is_word_char[starts] & (ends - starts <= 2) & (SYMBOLS[data[starts + 1]] == 0)
    )
    is_spaced_pair = np.zeros(len(starts) + 3, dtype=bool)
    is_spaced_pair[2:-2] = (
        is_single_char[:-1]
        & is_single_char[1:]
        & (starts[1:] - starts[:-1] == 2)
        & (data[ends[:-1]] == ord(" "))
    )
    in_spaced_run = is_spaced_pair[1:-1] & (is_spaced_pair[:-2] | is_spaced_pair[2:])
    is_suspicious_word |= in_spaced_run[:-1] | in_spaced_run[1:]
    return (
        starts[is_suspicious_word & ~in_spaced_run[:-1]],
        ends[is_suspicious_word & ~in_spaced_run[1:]] + 1,
    )
