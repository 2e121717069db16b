"""Tests that check mix targets against a water-filling reference and positions against schedule integrals."""

from collections import Counter

import numpy as np
import pytest

from fourfold.llm.mixing import (
    PLAN_COLUMNS,
    mix_documents,
    plan_mix,
    assign_schedules_round_robin,
)
from fourfold.llm.queries import CURRICULUM, curriculum_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_clashing_columns,
    split_words,
)
from tests.support.checks import (
    assert_same_rows,
    settings,
    read_stored_rows,
    collect_tuples,
)


def make_schedules_df(spark, **schedules):
    return spark.createDataFrame(
        list(schedules.items()), "source string, schedule array<double>"
    )


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[k % 3] for k, source in enumerate(sorted_sources)
    }, {}
    while weights:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_targets = {
            source: 3.0 * sizes[source]
            for source, weight in weights.items()
            if weight * level > 3 * sizes[source]
        }
        targets |= capped_targets or {
            source: weight * level for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, corpus_dir):
    docs = [
        (row["doc_id"], row["source"], len(split_words(row["text"])))
        for row in read_stored_rows(corpus_dir, "documents")
    ]
    sizes = {
        source: sum(size for _, doc_source, size in docs if doc_source == source)
        for _, source, _ in docs
    }
    targets = reference_targets(sizes)
    rows = curriculum_mix(spark, corpus_dir).collect()
    assert_same_rows(
        [tuple(row[:4]) for row in rows],
        [
            (doc_id, size, sizes[source], targets[source])
            for doc_id, source, size in docs
        ],
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken in (0, row.size, 2 * row.size, 3 * row.size)
            for row in source_rows
        )


def test_mix_order_follows_schedules(spark):
    schedules = {"rising": [0.0, 2.0], "flat": [1.0], "early": [4.0, 0.0, 0.0]}
    rows = [(k, "two words", [*schedules, "unlisted"][k % 4]) for k in range(4000)]
    mixed_sources = [
        row.source
        for row in mix_documents(
            make_documents_df(spark, rows),
            make_schedules_df(spark, **schedules),
            budget=1.5,
        ).collect()
    ]
    assert Counter(mixed_sources) == dict.fromkeys(schedules, 2000)
    for progress in np.linspace(0.1, 0.9, 9):
        expected = {
            "rising": 2000 * progress**2,
            "flat": 2000 * progress,
            "early": 2000 * (1 - max(1 - 2 * progress, 0) ** 2),
        }
        assert dict(
            Counter(mixed_sources[: round(sum(expected.values()))])
        ) == pytest.approx(expected, abs=2)


def test_mix_plan_is_independent_of_partition_count(spark, no_broadcasts):
    rows = [
        (k, "word " * (k % 7), "hot" if k % 2 else f"source{k % 5}") for k in range(600)
    ] + EDGE_CASE_ROWS
    plans = []
    for n_partitions in (1, 13):
        with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            docs = make_documents_df(spark, rows, n_partitions)
            plans.append(
                collect_tuples(
                    plan_mix(
                        docs, assign_schedules_round_robin(docs, CURRICULUM)
                    ).select("doc_id", *PLAN_COLUMNS)
                )
            )
    assert_same_rows(*plans)


def test_mix_preserves_schema_and_repeats_rows_as_planned(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS[:-1]), *PLAN_COLUMNS
    )
    plan, mixed = (
        operator(docs, assign_schedules_round_robin(docs, CURRICULUM))
        for operator in (plan_mix, mix_documents)
    )
    assert mixed.schema.simpleString() == docs.schema.simpleString()
    assert Counter(row.doc_id for row in mixed.collect()) == Counter(
        row.doc_id for row in plan.collect() for _ in row.positions
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="weights of 0 or more"):
        plan_mix(
            make_documents_df(spark, [(1, "a")]),
            make_schedules_df(spark, web=[1.0, -1.0]),
        )
