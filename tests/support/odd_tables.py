"""Small tables of edge-case rows. All data, including the corrupt files, is synthetic."""

import random
from datetime import datetime
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.record_files import (
    example,
    field,
    floats,
    integers,
    encode_payload,
    encode_record,
)

_random = random.Random(7)
INT64_MAX = 2**63 - 1
MAX_FEATURE_INDEX = 33_762_577

_LINES_SCHEMA = pa.schema(
    {"line_id": pa.int64(), "file_name": pa.string(), "line": pa.string()}
)
_FLOAT_LIST_TYPE = pa.list_(pa.float32())
ARROW_SCHEMAS = {
    **dict.fromkeys(
        ["corpus_lines", "link_lines", "vertex_lines", "edge_lines"], _LINES_SCHEMA
    ),
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "graph_vertices": pa.schema(
        {"vertex_id": pa.int64(), "words": pa.list_(pa.string())}
    ),
    "graph_edges": pa.schema(
        {"src": pa.int64(), "dst": pa.int64(), "seen_at": pa.timestamp("us")}
    ),
    "example_files": pa.schema(
        {
            "file_id": pa.int64(),
            "shard": pa.int32(),
            "file_name": pa.string(),
            "content": pa.binary(),
        }
    ),
    "sparse_examples": pa.schema(
        {
            "example_id": pa.int64(),
            "shard": pa.int32(),
            "label": pa.int64(),
            "feat_index": pa.list_(pa.int64()),
            "feat_value": _FLOAT_LIST_TYPE,
            "logged_at": pa.timestamp("us"),
        }
    ),
    "model_weights": pa.schema({"feature": pa.int64(), "weight": pa.float32()}),
    "weight_updates": pa.schema(
        {
            "update_id": pa.int64(),
            "iteration": pa.int64(),
            "worker": pa.int32(),
            "feature": pa.int64(),
            "delta": pa.float32(),
        }
    ),
    "matrix_blocks": pa.schema(
        {"bi": pa.int64(), "bj": pa.int64(), "cells": _FLOAT_LIST_TYPE}
    ),
    "matrix_entries": pa.schema({"i": pa.int64(), "j": pa.int64(), "v": pa.float32()}),
    "embeddings": pa.schema({"vec_id": pa.int64(), "embedding": _FLOAT_LIST_TYPE}),
}


def make_arrow_table(table_name, rows):
    schema = ARROW_SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(folder, tables):
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), f"{folder}/{table_name}.parquet"
        )
    return str(folder)


def _make_line_rows(*lines):
    file_names = ["a.txt", "sub/b c.txt", "_hidden", "", "100%.gz"]
    return [
        (3 * k - 4, file_names[k % len(file_names)], line)
        for k, line in enumerate(lines)
    ]


def _random_timestamp():
    return datetime(
        2025, 3, _random.randint(1, 4), _random.choice([0, 2, 23]), 59, 59, 999_999
    )


def _random_example():
    indices = [
        _random.choice([0, 1, 2, 3, _random.randrange(30)])
        for _ in range(_random.randrange(6))
    ]
    return (
        _random.choice([-1, -1, 1]),
        indices,
        [_random.uniform(-1, 1) for _ in indices],
    )


def _random_cells(count=400):
    return [_random.uniform(-0.5, 1) for _ in range(count)]


_EDGE_TEXTS = (
    *(
        "1 2",
        "1 2",
        "1 3",
        "2 3",
        "2 4",
        "2 1",
        "3 3",
        "5 1",
        "+7 007",
        "-0 -9",
        "9 1 extra",
        "4 8 ",
    ),
    *(
        f"{INT64_MAX} {-INT64_MAX - 1}",
        f"{INT64_MAX + 1} 1",
        f"1 {INT64_MAX + 1}",
        "0" * 30 + "6 2",
        "2 " + "0" * 30,
    ),
    *("1\t2", "1  2", "1 2\t", "1\x0b2", "1\x0c 5", " 1 2", "1 2", "1 2\u0085", "1 2 "),
    *(
        "",
        " ",
        "# 1 2",
        "#",
        "7",
        "7 ",
        "7 8.0",
        "1e3 2",
        "0x1 2",
        "١ ٢",
        "+ 1",
        "1 +-2",
        "1 2L",
        None,
    ),
)

_LINKS = [
    *[
        (1, 2),
        (1, 2),
        (1, 3),
        (2, 3),
        (2, 4),
        (2, 1),
        (3, 3),
        (3, 3),
        (5, 1),
        (3, 1),
        (4, 3),
    ],
    *[
        (INT64_MAX, -INT64_MAX - 1),
        (-INT64_MAX - 1, INT64_MAX),
        (50, 50),
        (60, 61),
        (None, 1),
        (77, None),
        (None, None),
    ],
    *[(100 + k, 100 + (k + 1) % 12) for k in range(12)],
    *[(200 + k, 201 + k) for k in range(8)],
    *[(2, 200), (208, 100)],
    *[(k, 2) for k in range(300, 330)],
    *[(1, k) for k in range(300, 345, 2)],
]

_VALID_RECORD = example(1, [3, 1], [0.5, -2.0])
_RECORD_FILES = [
    (0, None),
    (1, b""),
    (2, _VALID_RECORD + _VALID_RECORD[:11]),
    (3, _VALID_RECORD + _VALID_RECORD[:-1]),
    (4, _VALID_RECORD + b"\x01" + _VALID_RECORD[1:] + _VALID_RECORD),
    (
        5,
        _VALID_RECORD[:-1]
        + b"\x00"
        + encode_record(b"\xff\xff")
        + encode_record(b"\x0a\x05ab")
        + encode_record(b"")
        + _VALID_RECORD,
    ),
    (
        6,
        example(-1, [MAX_FEATURE_INDEX, 0, 0], [1, 2, 3], packed=False)
        + example(-1, [], []),
    ),
    (
        7,
        example(0, [1], [1])
        + example(1, [1, 2], [1])
        + example(1, [-1], [1])
        + example(1, [1], [nan]),
    ),
    (
        10,
        encode_record(encode_payload(("label", integers([1, 1]))))
        + encode_record(encode_payload(("label", integers([-1])))),
    ),
    (
        21,
        encode_record(
            encode_payload(
                ("label", integers([0])),
                ("note", field(1, field(1, b"ignored"))),
                ("label", integers([1])),
                ("index", floats([1.0])),
            )
        ),
    ),
    (-1, _VALID_RECORD),
    (23, _VALID_RECORD),
    *[
        (shard, b"".join(example(*_random_example()) for _ in range(9)))
        for shard in (0, 0, 4, 9, 22, 22, 22)
    ],
]

_EXAMPLES = [
    *[
        (
            _random.choice([0, 1, 4, 4, 5, 9, 16, 22, 22]),
            *_random_example(),
            _random_timestamp(),
        )
        for _ in range(90)
    ],
    (21, 1, [5, 5, MAX_FEATURE_INDEX], [1.0, -1.0, 0.0], None),
    (0, 1, [40], [2000.0], _random_timestamp()),
    (22, -1, [41], [3000.0], _random_timestamp()),
    (22, 1, [42, 43], [1.0, -1.0], _random_timestamp()),
    (23, 1, [44], [1.0], _random_timestamp()),
    (-1, -1, [45], [1.0], _random_timestamp()),
    *[(1, label, [1], [1.0], _random_timestamp()) for label in (0, 2, None)],
    *[
        (22, 1, indices, [1.0], _random_timestamp())
        for indices in (None, [], [None], [-1], [MAX_FEATURE_INDEX + 1])
    ],
    *[
        (2, -1, [1, 2], values, _random_timestamp())
        for values in (None, [1, None], [nan, 1], [1, inf], [-inf, 1])
    ],
]

_UPDATES = [
    *[
        (
            k,
            _random.randint(99_750, 100_520),
            k % 5,
            _random.choice([0, 0, k]),
            _random.uniform(-1, 1),
        )
        for k in range(60)
    ],
    *[
        (100 + k, 100_000, 0, feature, 0.25)
        for k, feature in enumerate([None, -1, MAX_FEATURE_INDEX + 1, 1])
    ],
    *[
        (200 + k, 99_000 + k, 1, 2, delta)
        for k, delta in enumerate([None, nan, inf, -inf])
    ],
    (300, 99_700, 2, MAX_FEATURE_INDEX, 0.0),
]

_BLOCKS = [
    *[
        (bi, bj, _random_cells())
        for bi in range(9)
        for bj in range(9)
        if (3 * bi + bj) % 7 != 2 and bi != 4
    ],
    *[
        (11, 0, _random_cells()),
        (0, 12, [0.0] * 400),
        (-1, 0, _random_cells()),
        (0, -2, _random_cells()),
    ],
    *[
        (4, bj, cells)
        for bj, cells in enumerate([None, [], _random_cells(399), _random_cells(401)])
    ],
    *[
        (4, 5 + k, [*_random_cells(399), invalid_value])
        for k, invalid_value in enumerate([None, nan, inf])
    ],
]

ROWS = {
    "corpus_lines": _make_line_rows(
        "listen silent enlist listen",
        "cat act\tCat tac, CAT",
        "",
        "dog god dog\rodg\x0cgod\r",
        "a\x0bb b\x0ba a b é é ́e",
        "\U0001f600￮ ￮\U0001f600 \U0001f600 ￮ кот ток ТОК",
        "  \t ",
        None,
        "the " * 300 + "het",
        "123 321 ... !!! ab\x01 \x01ab ab",
        "listen silent enlist listen",
        " ".join("zyxwvutsrqponm"),
        "x" * 3000 + "y",
    ),
    "documents": list(
        enumerate(
            ["dog god\ndog", "dog god\ndog", None, "", "Cat act \U0001f600b only"]
        )
    ),
    "link_lines": _make_line_rows(*_EDGE_TEXTS),
    "edge_lines": _make_line_rows(*_EDGE_TEXTS),
    "vertex_lines": _make_line_rows(
        *(
            "1 a,b,c",
            "2 a,b",
            "3 a,,b,c",
            "4 a,,",
            "5 x,y,z",
            "6 q",
            "2 a",
            "+2 a,b extra",
            "8 ,,",
        ),
        *(
            "9 ,a",
            "-9 ￮",
            "-9 \U0001f600,b",
            "10 a\tb,c ",
            "11 a,\u0085",
            "60 z",
            "61 a,,b",
        ),
        *(
            "12",
            "12 ",
            "12  a",
            " 12 a",
            "x a",
            "1.0 a",
            f"{INT64_MAX + 1} a",
            f"{INT64_MAX} é",
            "",
            None,
        ),
    ),
    "graph_vertices": [
        (1, ["a", "b", "c"]),
        (2, ["a", "b", "b", "", None]),
        (3, ["act", "god", "a", "tinsel", "the"]),
        (4, []),
        (5, None),
        (6, ["q"]),
        (8, []),
        (50, ["￮", "\U0001f600"]),
        (60, None),
        (61, ["a", None, "b"]),
        (77, ["A"]),
        *[
            (k, _random.sample(["a", "b", "dog", "é", "кот", ""], 3))
            for k in range(300, 340)
        ],
    ],
    "graph_edges": [(*edge, _random_timestamp()) for edge in _LINKS + _LINKS[::3]]
    + [(1, 5, None)],
    "example_files": [
        (20 - 3 * k, shard, "same name", content)
        for k, (shard, content) in enumerate(_RECORD_FILES)
    ],
    "sparse_examples": [((37 * k) % 211 - 50, *row) for k, row in enumerate(_EXAMPLES)],
    "model_weights": [
        *[(feature, _random.uniform(-1, 1)) for feature in (0, 1, *range(10, 20), 999)],
        *[
            (2, nan),
            (3, None),
            (4, 0.0),
            (5, inf),
            (-7, 0.5),
            (MAX_FEATURE_INDEX + 5, None),
        ],
    ],
    "weight_updates": _UPDATES + _UPDATES[::2],
    "matrix_blocks": _BLOCKS + _BLOCKS[::4],
    "matrix_entries": [
        *[
            (
                _random.randrange(37),
                _random.choice([3, _random.randrange(37)]),
                _random.uniform(-2, 2),
            )
            for _ in range(150)
        ],
        *[(3, j, 0.5) for j in range(30)],
        *[(38, 2, 1.5), (38, 2, -1.5), (40, 0, 0.0), (37, 37, 2.0), (37, 37, 2.0)],
        *[
            (-1, 99, 1.0),
            (None, 1, 1.0),
            (1, None, 1.0),
            (99, 1, None),
            (99, 1, nan),
            (1, 99, inf),
        ],
    ],
    "embeddings": list(
        enumerate(
            [
                _random_cells(64),
                *[_random_cells(64)] * 2,
                None,
                _random_cells(63),
                [*_random_cells(63), nan],
                [None] * 64,
            ]
        )
    ),
}
