"""Test token IDs against the reference tokenizer and packed sequence counts against their lower bound."""

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from fourfold.llm.kernels.tokens import Encoder
from fourfold.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from fourfold.llm.packing_layouts import PieceInventory, best_fit, choose_layouts
from fourfold.llm.queries import PACKING_TOKENIZER, RECORDS_TOKENIZER, packed_pieces
from fourfold.llm.vocabulary import tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns
from tests.support.checks import assert_same_rows, collect_tuples

_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\u0085",
    ".",
    ",",
    "'s",
    "it",
    "Été",
    "ß",
    "é",
    "Σ",
    "42",
    "<|endoftext|>",
    "中",
    "…",
]
TEXTS = st.lists(
    st.sampled_from(_FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, RECORDS_TOKENIZER])
def encoder(request):
    return Encoder(Path(tokenizer_path(request.param)).read_text(encoding="utf-8"))


@settings(max_examples=400, database=None, deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    expected = [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert (
        encoder.by_word
        and [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path(RECORDS_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array(["well, then."]), end_id=0)
    assert ids.tolist() == [*tokenizer.encode("well, then.").ids, 0]


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(1, 30), st.integers(1, 4) | st.integers(1, 10**12), max_size=12
    )
)
def test_layouts_pack_each_piece_exactly_once(histogram):
    for layouts in (choose_layouts(histogram, 30), best_fit(histogram, 30)):
        packed_counts = Counter()
        for layout, n_sequences in layouts:
            assert 0 < sum(layout) <= 30 and n_sequences > 0
            for length in layout:
                packed_counts[length] += n_sequences
        assert packed_counts == histogram


def test_inventory_updates_sum_index_after_take():
    inventory = PieceInventory({2: 1, 3: 2, 7: 1, 10: 4}, 10)
    inventory.take((3, 3, 2), 1)
    rebuilt = PieceInventory({7: 1, 10: 4}, 10)
    assert all(
        np.array_equal(inventory.ways[size], rebuilt.ways[size]) for size in (1, 2, 3)
    )


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    histogram = {51: 6, 27: 6, 26: 6, 23: 12}
    assert [
        sum(count for _, count in strategy(histogram, 100))
        for strategy in (choose_layouts, best_fit)
    ] == [9, 11]


def test_large_corpus_packs_with_few_layouts_and_high_utilization():
    rng = random.Random(0)
    histogram = {
        length: int(
            1e9 * rng.uniform(0.5, 1) * math.exp(-(math.log(length / 400) ** 2) / 2)
        )
        + 1
        for length in range(1, 2049)
    }
    layouts = choose_layouts(histogram, 2048)
    lower_bound = sum(length * count for length, count in histogram.items()) / 2048
    assert (
        len(layouts) < 3 * 2048
        and sum(count for _, count in layouts) < 1.001 * lower_bound
    )


def test_pieces_fill_sequences_without_gaps(spark, corpus_dir, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    expected = []
    for doc_id, text in corpus:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], dtype="<u4"
        )
        pieces = [ids[start : start + 2048] for start in range(0, len(ids), 2048)]
        expected += [
            (doc_id, k, 2048 * k, len(piece), zlib.crc32(piece))
            for k, piece in enumerate(pieces)
        ]
    rows = collect_tuples(packed_pieces(spark, corpus_dir))
    assert_same_rows([row[:5] for row in rows], expected)
    sequence_lengths = defaultdict(int)
    for _, _, _, length, _, sequence_id, offset in sorted(
        rows, key=lambda row: row[-1]
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 2048
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 2048) + 1


def test_assembled_sequences_contain_piece_token_ids(spark):
    pieces_df = tokenize_and_split(
        make_documents_df(spark, EDGE_CASE_ROWS[:-1] + EDGE_CASE_ROWS[:1] * 40),
        tokenizer_path(PACKING_TOKENIZER),
        0,
        64,
    )
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df, "offset", "sequence_id"), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    assert len(rows) == pieces_df.count() and sum(map(len, sequences.values())) == sum(
        len(row.ids) for row in rows
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_packing_with_duplicate_ids_is_independent_of_input_order(spark):
    rows = [(None, 0, 3, crc) for crc in range(40)]
    schema = "doc_id long, piece int, length long, ids_crc32 long"
    assert_same_rows(
        *(
            collect_tuples(pack_pieces(spark.createDataFrame(input_rows, schema), 8))
            for input_rows in (rows, rows[::-1])
        )
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            8,
        )
