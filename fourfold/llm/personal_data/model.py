"""Train the boosted trees that score candidate spans and select a decision threshold per PII kind."""

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    get,
    inline,
    lit,
    pmod,
    xxhash64,
)

from fourfold.llm.boosting import BoostedTrees, fit_boosted_trees
from fourfold.llm.expressions import text_or_empty
from fourfold.llm.personal_data.candidates import PII_KINDS, generate_candidates
from fourfold.llm.personal_data.examples import generate_annotated_sentences


@dataclass(frozen=True)
class SpanModel:
    """Calibrated boosted trees, with the minimum probability for redacting a span of each of `PII_KINDS`."""

    trees: BoostedTrees
    thresholds: list[float]

    def accepts(self, candidate: Column) -> Column:
        meets_threshold = self.trees.probability(candidate.features) >= get(
            lit(self.thresholds), candidate.kind
        )
        return candidate.is_proven | meets_threshold


def fit_span_model(
    annotated: DataFrame, false_negative_cost: float = 2.0, max_candidates: int = 50_000
) -> SpanModel:
    """Fit a model on rows of `text` and ground-truth `spans`, each a struct of `start`, `end` and `kind`.

    A candidate is labeled positive if it exactly matches a ground-truth span. At most `max_candidates`
    are sampled by hash and collected to the driver. Candidates from two thirds of the texts train the
    trees, and the rest are held out for calibration. Each kind's threshold minimizes its cost on the
    holdout set, where a false negative costs `false_negative_cost` times as much as a false positive.
    """
    candidates = annotated.select(
        "spans",
        xxhash64("text").alias("lot"),
        inline(generate_candidates(text_or_empty())),
    )
    is_positive = exists(
        "spans",
        lambda span: (span.start == col("start"))
        & (span.end == col("end"))
        & (span.kind == get(lit(list(PII_KINDS)), col("kind"))),
    )
    sample = (
        candidates.filter("NOT is_proven")
        .orderBy("lot", "start", "features")
        .limit(max_candidates)
    )
    rows = sample.select(
        "features", coalesce(is_positive, lit(False)), "kind", pmod("lot", lit(3)) == 0
    ).collect()
    if len({row[-1] for row in rows}) < 2:
        raise ValueError("the annotated texts give too few proposals to learn from")
    features, labels, kinds, held_out = map(np.array, zip(*rows))

    trees = fit_boosted_trees(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    probs = trees.probabilities(features)
    kind_masks = (held_out & (kinds == kind) for kind in range(len(PII_KINDS)))
    return SpanModel(
        trees,
        [
            _select_threshold(probs[mask], labels[mask], false_negative_cost)
            for mask in kind_masks
        ],
    )


@cache
def default_span_model(spark: SparkSession) -> SpanModel:
    """Return a model fitted on the output of `generate_annotated_sentences`, cached per session."""
    return fit_span_model(generate_annotated_sentences(spark))


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the optimum under perfect calibration."""

    def cost(threshold: float) -> tuple[float, float]:
        predicted = probs >= threshold
        return false_negative_cost * (labels & ~predicted).sum() + (
            predicted & ~labels
        ).sum(), abs(threshold - 1 / (1 + false_negative_cost))

    return min((step / 20 for step in range(2, 19)), key=cost)
