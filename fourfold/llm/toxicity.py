"""Toxicity scoring that is robust to obfuscated spelling: deobfuscate the text, then score its terms.

There is no built-in word list. The classifier learns which words and stems are toxic, in any
language, from labelled documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from fourfold.llm.deobfuscation import CharacterModel, fit_character_model
from fourfold.llm.expressions import text_or_empty
from fourfold.llm.frames import select_id_and_text
from fourfold.llm.kernels.lattice import restore_texts
from fourfold.llm.kernels.terms import (
    TermModel,
    sum_terms_by_class,
    document_frequencies,
    sigmoid,
    vectorize_batches,
)
from fourfold.operators.learning.metrics import draw_sample
from fourfold.plans.lineage import checkpoint, materialize
from fourfold.plans.sizing import broadcast_if_small

MIN_LOG_LIKELIHOOD_RATIO = 4.0
L1_PENALTY, L2_PENALTY = 0.05, 1.0
DESCENT_STEPS, DESCENT_RATE = 200, 0.2


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    terms: TermModel


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 10_000,
    max_candidates: int = 100_000,
    max_terms: int = 2048,
) -> ToxicityModel:
    """Fit the character model on all `docs` and the classifier on the labelled subset.

    `labels` has `doc_id` and `toxic` (0 or 1). Null ids and labels are ignored. An id with conflicting
    labels is treated as toxic, and an id with several texts uses the lexicographically greatest.
    The classifier trains on at most `max_per_class` documents per class, reweighted to the original
    class distribution. It selects the `max_terms` most discriminative of the `max_candidates` most
    frequent terms in toxic documents. Without any labels, every score is 0.5.
    """
    char_model = fit_character_model(docs)
    sampled_labels, class_sizes = _sample_per_class(labels, max_per_class)
    labelled = select_id_and_text(docs).join(
        broadcast_if_small(sampled_labels, 4 * max_per_class), "doc_id"
    )
    texts = labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    examples = materialize(
        texts.select("label", char_model.restored(col("text")).alias("text"))
    )
    vocabulary, log_odds = _select_discriminative_terms(
        examples, max_candidates, max_terms
    )
    schema = "label int, spread double, terms array<int>, counts array<int>"
    training_data = examples.mapInArrow(
        lambda batches: vectorize_batches(batches, vocabulary), schema
    ).toArrow()
    return ToxicityModel(
        char_model, _fit_logistic(training_data, vocabulary, log_odds, class_sizes)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted`, 1 if `score` >= 0.5.

    Only the text is read, so null and duplicate ids have no effect. Empty text scores the same as
    text with no toxic terms.
    """
    costs = model.characters.costs
    term_model = model.terms

    @arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return pa.array(term_model.probabilities(restore_texts(texts, costs.value)))

    scored = docs.withColumn("score", toxicity_udf(text_or_empty()))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _sample_per_class(
    labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified (doc_id, label) sample, chosen by smallest id hash, and the full class sizes."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    by_id = valid_labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
    doc_labels = checkpoint(
        by_id.agg(F.max(col("toxic") > 0).cast("int").alias("label")),
        n_toxic="count_if(label = 1)",
    )
    class_sizes = (
        doc_labels.rows - doc_labels.totals["n_toxic"],
        doc_labels.totals["n_toxic"],
    )
    non_toxic, toxic = (
        draw_sample(
            doc_labels.frame.filter(col("label") == label),
            "doc_id",
            max_per_class,
            size,
        )
        for label, size in enumerate(class_sizes)
    )
    return non_toxic.union(toxic), np.array(class_sizes)


def _select_discriminative_terms(
    examples: DataFrame, max_candidates: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most associated with toxic texts by Dunning's test, and their smoothed log odds."""
    partial_counts = examples.filter("label = 1").mapInArrow(
        document_frequencies, "term bigint, n_texts bigint"
    )
    doc_freqs = (
        partial_counts.groupBy("term")
        .agg(F.sum("n_texts").alias("n_texts"))
        .filter("n_texts > 1")
    )
    top_terms = (
        doc_freqs.orderBy(desc("n_texts"), "term").limit(max_candidates).toArrow()
    )
    candidates = np.sort(top_terms["term"].to_numpy().view(np.uint64))
    if not len(candidates):
        return candidates, np.zeros(0)

    schema = "index bigint, positive double, negative double"
    partial_sums = examples.mapInArrow(
        lambda batches: sum_terms_by_class(batches, candidates), schema
    )
    totals = (
        partial_sums.groupBy("index")
        .sum("positive", "negative")
        .toArrow()
        .sort_by("index")
    )
    positive, negative = (column.to_numpy() for column in totals.columns[1:])
    positive_rate = positive.sum() / (positive.sum() + negative.sum() + 1)
    log_likelihood_ratio = sum(
        observed
        * np.log(np.maximum(observed, 1) / (expected_rate * (positive + negative)))
        for observed, expected_rate in (
            (positive, positive_rate),
            (negative, 1 - positive_rate),
        )
    )
    log_odds = np.log(
        (positive + positive_rate)
        / (negative + 1 - positive_rate)
        * (1 - positive_rate)
        / positive_rate
    )
    ranked = np.argsort(-log_likelihood_ratio, kind="stable")
    selected = np.sort(
        ranked[
            ((log_likelihood_ratio > MIN_LOG_LIKELIHOOD_RATIO) & (log_odds > 0))[ranked]
        ][:max_terms]
    )
    return candidates[selected], log_odds[selected]


def _fit_logistic(
    training_data: pa.Table,
    vocabulary: np.ndarray,
    log_odds: np.ndarray,
    class_sizes: np.ndarray,
) -> TermModel:
    """Fit regularized logistic regression with projected Adam, keeping term weights non-negative.

    Counts are scaled by each term's log odds (Wang and Manning, 2012), so terms that are predictive
    on their own are penalized less.
    """
    labels = training_data["label"].to_numpy()
    spread = training_data["spread"].to_numpy()
    terms = training_data["terms"].combine_chunks()
    row_idx = terms.value_parent_indices().to_numpy()
    term_idx = terms.flatten().to_numpy()
    values = (
        training_data["counts"].combine_chunks().flatten().to_numpy()
        * log_odds[term_idx]
        / spread[row_idx]
    )
    sample_weights = (class_sizes / np.maximum(np.bincount(labels, minlength=2), 1))[
        labels
    ]

    weights, first_moment, second_moment = np.zeros((3, len(vocabulary) + 2))
    for step in range(1, DESCENT_STEPS):
        logits = (
            np.bincount(row_idx, values * weights[term_idx], len(labels))
            + weights[-2] * spread
            + weights[-1]
        )
        error = sample_weights * (sigmoid(logits) - labels)
        term_gradient = (
            np.bincount(term_idx, values * error[row_idx], len(vocabulary))
            + L1_PENALTY
            + L2_PENALTY * weights[:-2]
        )
        gradient = np.append(term_gradient, [error @ spread, error.sum()])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - DESCENT_RATE * (1 - step / DESCENT_STEPS) * direction
        weights[:-2] = np.maximum(weights[:-2], 0)
    # Row order is nondeterministic, so round away floating-point noise caused by summation order.
    weights = weights.round(6)
    return TermModel(vocabulary, weights[:-2] * log_odds, *weights[-2:].tolist())
