"""Build word-level suffix automata (Blumer et al., 1985) and use them to find repeated spans in passages."""

import pickle
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa

SPANS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)

_WORD_BITS = 32


def build_automaton(shard: pa.Table, width: int) -> pa.Table:
    """Return a single-row table containing the serialized suffix automaton of a shard's passages.

    Each state stores its transitions, suffix link and maximum length. States that represent at least
    `width` words also track the earliest corpus position at which those words end.
    """
    transitions = [{}]
    links = [-1]
    lengths = [0]
    first_positions = [0]
    vocabulary, last_state = {}, 0
    for separator, passage in enumerate(
        shard.sort_by([("doc_id", "ascending"), ("start", "ascending")]).to_pylist()
    ):
        words = [vocabulary.setdefault(word, word) for word in passage["words"].split()]
        for position, word in enumerate([separator, *words], _corpus_position(passage)):
            new_state = len(transitions)
            state = last_state
            link = 0
            transitions.append({})
            links.append(0)
            lengths.append(lengths[last_state] + 1)
            first_positions.append(position)
            while (
                state >= 0
                and (link := transitions[state].setdefault(word, new_state))
                == new_state
            ):
                state, link = links[state], 0
            if link and lengths[link] != lengths[state] + 1:
                split_state, link = link, len(transitions)
                transitions.append(transitions[split_state].copy())
                links.append(links[split_state])
                lengths.append(lengths[state] + 1)
                first_positions.append(first_positions[split_state])
                links[split_state] = link
                while state >= 0 and transitions[state][word] == split_state:
                    transitions[state][word] = link
                    state = links[state]
            links[new_state], last_state = link, new_state
            # Positions only arrive out of order when multiple rows share a document id.
            while lengths[link] >= width and first_positions[link] > position:
                first_positions[link] = position
                link = links[link]
    serialized = zlib.compress(
        pickle.dumps((transitions, links, lengths, first_positions)), 1
    )
    return pa.table({"shard": shard["shard"][:1], "automaton": [serialized]})


def match_passage_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Match each row's `passages` against its `automaton` and yield spans that also occur earlier in the corpus."""
    for batch in batches:
        for serialized, passages in zip(batch["automaton"], batch["passages"]):
            automaton = pickle.loads(zlib.decompress(serialized.as_buffer()))
            spans = [
                passage | {"start": start, "end": end}
                for passage in passages.as_py()
                for start, end in _find_repeated_spans(automaton, passage, width)
            ]
            yield pa.RecordBatch.from_pylist(spans, SPANS_SCHEMA)


def _find_repeated_spans(
    automaton: tuple[list, ...], passage: dict, width: int
) -> list[list[int]]:
    """Return the maximal word spans covered by `width`-word matches that end earlier in the corpus.

    `match_length` is the matching statistic: the length of the longest suffix of the input so far that
    occurs in the shard. It is capped at `width` because a longer match could be the passage matching
    itself, which would mask an earlier, shorter match.
    """
    transitions, links, lengths, first_positions = automaton
    doc_offset = _corpus_position(passage) - passage["start"]
    spans = []
    state = match_length = 0
    for end, word in enumerate(passage["words"].split(), passage["start"] + 1):
        while not (next_state := transitions[state].get(word, 0)) and state:
            state = links[state]
            match_length = lengths[state]
        state = next_state
        match_length = match_length + 1 if next_state else 0
        if match_length >= width:
            match_length = width
            if lengths[links[state]] >= width:
                state = links[state]
            if first_positions[state] < doc_offset + end:
                if spans and spans[-1][1] >= end - width:
                    spans[-1][1] = end
                else:
                    spans.append([end - width, end])
    return spans


def _corpus_position(passage: dict) -> int:
    """Encode a passage's start as an integer that sorts by document id, then by word offset."""
    return (passage["doc_id"] << _WORD_BITS) + passage["start"]
