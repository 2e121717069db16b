"""Test the lattice decoder against exhaustive path search and the classifier on held-out labels.

The insults and their obfuscated variants are synthetic test data.
"""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from fourfold.llm.kernels import lattice
from fourfold.llm.queries import read_documents, toxicity_scores
from fourfold.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import make_documents_df, with_clashing_columns
from tests.support.checks import assert_same_rows, read_stored_rows, collect_tuples

OBFUSCATED_TEXTS = {
    "you 1d10t!": "you idiot!",
    "so STUUUPID and p@th3t1c": "so stupid and pathetic",
    "the m o r o n.": "the moron.",
    "s-c-u-m and t.r.a.s.h": "scum and trash",
    "l0$er cl*wn": "loser clown",
    "in 2024, version 1.5 of the\nthing": "in 2024, version 1.5 of the\nthing",
}
RANDOM_COSTS = np.append(
    0, np.random.default_rng(0).uniform(0, 6, lattice.N_NGRAMS - 1)
)


@pytest.fixture(scope="module")
def model(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    return fit_toxicity(
        read_documents(spark, data_dir),
        spark.read.parquet(f"{data_dir}/labels.parquet"),
    )


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.text("ab1!$.* ", min_size=1, max_size=5), min_size=1, max_size=4))
def test_decoder_finds_minimum_cost_path(segments):
    decoded_segments = lattice.decode(
        pa.array([f"{segment}\n".encode() for segment in segments]), RANDOM_COSTS
    ).to_pylist()
    for segment, decoded in zip(segments, decoded_segments, strict=True):
        observations, paths = (
            lattice._encode_observations(
                np.frombuffer(f"{segment}\n".encode(), dtype=np.uint8)
            ),
            [],
        )
        for path in itertools.product(
            *(lattice._ARCS[observation] for observation in observations)
        ):
            output, cost, context = (
                bytes(byte for byte, _ in path if byte >= 0),
                sum(cost for _, cost in path),
                0,
            )
            for symbol in lattice.SYMBOLS[list(output)]:
                cost += RANDOM_COSTS[32 * context + symbol]
                context = (32 * context + symbol) % 32**3 if symbol else 0
            paths.append((cost, output))
        assert decoded == min(paths)[1]


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(
            st.sampled_from("ab1!$.* \né") | st.characters(codec="utf-8"), max_size=12
        ),
        max_size=5,
    )
)
def test_deobfuscation_is_independent_of_batching(texts):
    def deobfuscate(batch):
        return lattice.restore_texts(
            pa.array(batch, pa.string()), RANDOM_COSTS
        ).to_pylist()

    assert deobfuscate(texts) == [deobfuscate([text])[0] for text in texts]


def test_restores_obfuscated_text_and_preserves_plain_text(spark, model):
    docs_df = make_documents_df(spark, [(1, text) for text in OBFUSCATED_TEXTS])
    assert (
        dict(
            collect_tuples(
                docs_df.select("text", model.characters.restored(col("text")))
            )
        )
        == OBFUSCATED_TEXTS
    )


def test_obfuscated_and_plain_insults_have_same_score(spark, model):
    texts = [
        "the idiot is a stupid loser",
        "the 1d10t is a s.t.u.p.i.d looooser",
        "the end is a note on that",
        None,
    ]
    scored_df = score_toxicity(
        with_clashing_columns(
            make_documents_df(spark, list(enumerate(texts))), "score", "predicted"
        ),
        model,
    )
    plain, obfuscated, non_toxic, null_text = scored_df.orderBy("doc_id").collect()
    assert plain.score == obfuscated.score and [
        row.predicted for row in (plain, non_toxic, null_text)
    ] == [1, 0, 0]


def test_scores_every_row(spark, corpus_dir, corpus):
    rows = collect_tuples(toxicity_scores(spark, corpus_dir))
    expected_splits = [
        (doc_id, doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, _ in corpus
    ]
    assert_same_rows([row[:2] for row in rows], expected_splits)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for *_, score, predicted in rows
    )


def test_held_out_recall_meets_per_class_thresholds(spark, data_root):
    toxicity_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_stored_rows(f"{data_root}/sf0.1", "labels")
    }
    rows = toxicity_scores(spark, f"{data_root}/sf0.1").filter("held_out").collect()
    for label, min_recall in (1, 0.9), (0, 0.99):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if toxicity_labels.get(row.doc_id) == label
                ]
            )
            >= min_recall
        )


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    spark.read.parquet(f"{data_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        collect_tuples(toxicity_scores(spark, str(tmp_path))),
        collect_tuples(toxicity_scores(spark, data_dir)),
    )


def test_score_is_one_half_without_training_labels(spark):
    docs_df = make_documents_df(spark, [(1, "some text")])
    model = fit_toxicity(docs_df, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs_df, model).first().score == pytest.approx(0.5)
