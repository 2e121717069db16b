"""Tests for license scanning against naive matching, pairwise suppression and well-known notices."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from fourfold.llm.license_rules import FIRM_PHRASES, RULES, Rule
from fourfold.llm.licenses import SCAN_COLUMNS, scan_licenses
from fourfold.llm.queries import license_labels
from tests.llm.support import make_documents_df, generate_text, with_clashing_columns
from tests.support.checks import assert_same_rows, get_executed_plan, collect_tuples

_BSD_NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted. "
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
NOTICES = {
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Affero General Public License v3.0": ["agpl-3"],
    "the GNU General Public License as published by the Free Software Foundation; either version 2 of the "
    "License, or (at your option) any later version.": ["gpl-2-or-later"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3-or-later"],
    "Dual: GPLv2 / MPL 2.0": ["gpl-2", "mpl-2"],
    _BSD_NOTICE: ["bsd-2-clause"],
    f"{_BSD_NOTICE} 3. The name may not be used to endorse or promote products.": [
        "bsd-3-clause"
    ],
    "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa-4"],
    "https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd-3"],
    "CC BY-NC-SA 2.5": ["cc-by-nc", "cc-by-nc-sa-2.5"],
    "It is not licensed under the LGPL.": [],
    "It is not released under the MIT license.": ["mit"],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "Wir fahren mit dem Zug; the general public saw an Apache helicopter.": [],
}


def test_firm_phrases_match_naive_search(spark, corpus_dir, corpus):
    expected = []
    for doc_id, text in corpus:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text),
        )
        phrases = [(phrase.split(), label) for phrase, label in FIRM_PHRASES.items()]
        matches = [
            (k, label)
            for k in range(len(words))
            for phrase, label in phrases
            if words[k : k + len(phrase)] == phrase
        ]
        offset_bounds = (matches[0][0], matches[-1][0]) if matches else (None, None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *offset_bounds,
                ",".join(sorted({label for _, label in matches})),
            )
        )
    rows = collect_tuples(license_labels(spark, corpus_dir))
    assert_same_rows([row[:6] for row in rows], expected)
    for *_, firm_labels, labels, score in rows:
        assert (
            set(firm_labels.split(",")) - {""} <= set(labels.split(","))
            and 0 <= score <= 1
            and bool(score) == bool(labels)
        )


def test_assigns_most_specific_label_to_notices(spark):
    docs = make_documents_df(
        spark,
        [(k, f"{generate_text(k, 20)}\n{notice}") for k, notice in enumerate(NOTICES)],
    )
    scanned = scan_licenses(with_clashing_columns(docs, *SCAN_COLUMNS)).orderBy(
        "doc_id"
    )
    assert dict(zip(NOTICES, (row.labels for row in scanned.collect()))) == NOTICES


def test_suppression_matches_pairwise_reference(spark):
    rng = random.Random(0)
    patterns = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(14)]
    rules = [
        Rule(f"rule{k}", [pattern[0]], pattern, rng.randint(1, 3))
        for k, pattern in enumerate(patterns * 2)
    ]
    docs = make_documents_df(
        spark, [(k, " ".join(rng.choices("abcd", k=30))) for k in range(200)]
    )
    for row in scan_licenses(docs, rules).collect():
        candidates = [
            (
                match.start() // 2,
                (match.end() + 1) // 2,
                rule.label,
                rule.priority,
                rule_index,
            )
            for rule_index, rule in enumerate(rules)
            for match in re.finditer(rule.pattern, row.text)
        ]
        expected = [
            candidate[:4]
            for candidate in candidates
            if not any(_suppresses(other, candidate) for other in candidates)
        ]
        assert sorted(map(tuple, row.detections)) == sorted(expected)


def _suppresses(other, candidate):
    if other[3] == candidate[3]:
        return (
            other[0] <= candidate[0]
            and candidate[1] <= other[1]
            and (other[:2] != candidate[:2] or other[4] < candidate[4])
        )
    return (
        other[3] > candidate[3] and other[0] < candidate[1] and candidate[0] < other[1]
    )


def test_keyword_prefilter_has_no_false_negatives():
    for rule in RULES:

        @settings(max_examples=6, database=None, deadline=None, derandomize=True)
        @given(
            st.just(rule),
            st.from_regex(rule.pattern.replace("[^ ]+", "word"), fullmatch=True),
        )
        def assert_match_contains_keywords(rule, match):
            assert set(rule.keywords) <= set(match.split())

        assert_match_contains_keywords()


def test_detects_thousands_of_notices_in_one_document(spark):
    row = scan_licenses(
        make_documents_df(spark, [(1, "Released under the MIT License. " * 4000)])
    ).first()
    assert [detection.start for detection in row.firm_detections] == list(
        range(1, 20_000, 5)
    ) and len(row.detections) == 4000


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, data_root):
    plan = get_executed_plan(
        scan_licenses(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"))
    )
    assert not re.search("EvalPython|InArrow|Exchange", plan) and len(RULES) > 400


def test_tokenizes_on_non_alphanumeric_ascii_characters(spark):
    chars = [chr(code) for code in (*range(0x180), 0x2003, 0x212A, 0x1F600)]
    scanned = scan_licenses(
        make_documents_df(
            spark, [(k, f"{char}a{char}{char}B{char}") for k, char in enumerate(chars)]
        )
    )
    expected = [
        (k, 2 if char.isascii() and not char.isalnum() else 1)
        for k, char in enumerate(chars)
    ]
    assert_same_rows(collect_tuples(scanned.select("doc_id", "n_words")), expected)


def test_handles_edge_case_rows_and_non_ascii_uppercase(spark):
    # All text here is synthetic, including the invalid UTF-8 bytes.
    rows = [
        (None, None, 0, []),
        (1, b"", 0, []),
        (1, b" ... ", 0, []),
        (2, b"GPLv2", 1, ["gpl-2"]),
        (2, b"GPLv2", 1, ["gpl-2"]),
        (3, "TOUS DROITS RéSERVéS".encode(), 3, ["all-rights-reserved"]),
        (4, "TOUS DROITS RÉSERVÉS".encode(), 3, []),
        (5, "Public Domain Mar\N{KELVIN SIGN}".encode(), 3, []),
        (6, b"\x80\xff MIT License \xc3", 4, ["mit"]),
    ]
    binary_docs = spark.createDataFrame(
        [row[:2] for row in rows], "doc_id long, text binary"
    )
    scanned = scan_licenses(
        binary_docs.selectExpr("doc_id", "string(text) AS text")
    ).select("doc_id", "n_words", "labels")
    assert [tuple(row) for row in scanned.collect()] == [
        (doc_id, *expected) for doc_id, _, *expected in rows
    ]


def test_rule_runs_once_when_all_keywords_are_present(spark):
    rules = [
        Rule("ungated", [], "a", 1),
        Rule("anchored", ["b"], "^b", 1),
        Rule("repeated", ["c", "c"], "c", 1),
        Rule("lacking", ["long", "z"], "long", 1),
    ]
    docs = make_documents_df(spark, [(1, "B a a, b c long c")])
    actual = [
        (detection.start, detection.label)
        for detection in scan_licenses(docs, rules).first().detections
    ]
    assert actual == [
        (0, "anchored"),
        (1, "ungated"),
        (2, "ungated"),
        (4, "repeated"),
        (6, "repeated"),
    ]
    assert scan_licenses(docs, []).first().detections == []


def test_scan_plan_uses_ascii_fast_path_and_constant_keyword_set(spark):
    plan = get_executed_plan(
        scan_licenses(spark.range(1).selectExpr("string(id) AS text"))
    )
    assert (
        re.search(r"THEN lower\(.*ELSE translate\(", plan)
        and "INSET" in plan
        and "array_intersect" not in plan
    )
