"""End-to-end tests that each corpus pipeline stage's results propagate to the next stage."""

from collections import Counter

import corpus_pipeline
from fourfold.plans.lineage import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)


def test_stage_results_propagate_downstream(spark):
    clean_rows = [
        (100 + k, generate_text(100 + k, 120), f"source{k % 3}") for k in range(30)
    ]
    # The email address is synthetic test data.
    dirty_rows = [
        (200, "Home | News | Sport\n" + clean_rows[0][1], "source0"),
        (201, clean_rows[1][1] + " One more.", "source1"),
        (202, "buy### now### " * 60, "source0"),
        (203, generate_text(203, 120) + " Write to jo@example.com today.", "source0"),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, clean_rows + dirty_rows + EDGE_CASE_ROWS[:-1]),
        "kept",
        "spans",
        "size",
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = docs.collect()
        assert name == "sequence_packing" or docs.dtypes == input_dtypes

    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }
    assert id_counts["quality_rules"] == Counter(
        [*range(100, 130), 200, 201, 203, 1, 1, 2, 2, None, -(2**63)]
    )
    assert (
        id_counts["near_duplicates"]
        == id_counts["quality_rules"] - Counter([200, 201, 1])
        == id_counts["personal_data"]
    )
    texts = {row.doc_id: row.text for row in outputs["personal_data"]}
    assert texts[203].endswith("Write to [EMAIL] today.") and all(
        texts[doc_id] == text for doc_id, text, _ in clean_rows
    )
    assert (
        set(outputs["curriculum_mix"]) < set(outputs["personal_data"])
        and max(id_counts["curriculum_mix"].values()) > 1
    )
    assert (
        Counter(row.doc_id for row in outputs["sequence_packing"] if row.piece == 0)
        == id_counts["curriculum_mix"]
    )


def test_end_to_end_run_produces_densely_packed_sequences(spark, corpus_dir, corpus):
    sequence_lengths = Counter()
    for row in corpus_pipeline.run(spark, corpus_dir).collect():
        sequence_lengths[row.sequence_id] += row.length
    assert (
        bool(sequence_lengths) == bool(corpus)
        and max(sequence_lengths.values(), default=0) <= 2048
    )
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 2048 + 3
