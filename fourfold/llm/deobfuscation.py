"""Undo leetspeak, spacing and repetition with a character language model fitted on the corpus."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit

from fourfold.llm.expressions import text_or_empty
from fourfold.llm.kernels.lattice import (
    N_NGRAMS,
    count_ngrams,
    ngram_costs,
    restore_texts,
)


@dataclass(frozen=True)
class CharacterModel:
    """A broadcast table of character 4-gram costs. Its size is 4 MB regardless of the corpus."""

    costs: Broadcast

    def restored(self, text: Column) -> Column:
        """Return the most likely deobfuscated text in lowercase, or an empty string for null."""
        costs = self.costs

        @arrow_udf("string")
        def restore_text(texts: pa.Array) -> pa.Array:
            return restore_texts(texts, costs.value)

        return restore_text(coalesce(text, lit("")))


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit the model from corpus 4-gram counts. Each task emits one row per distinct 4-gram it sees."""
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_ngrams, "cell bigint, count bigint"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(N_NGRAMS)
    counts[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
    return CharacterModel(docs.sparkSession.sparkContext.broadcast(ngram_costs(counts)))
