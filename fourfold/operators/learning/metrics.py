"""Model evaluation metrics computed from (label, margin) rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    try_divide,
    xxhash64,
)

from fourfold.functions.numeric import sigmoid
from fourfold.operators.learning.scoring import is_error, log_loss
from fourfold.plans.ordering import with_exclusive_prefix_sum

PERCENTILE_ACCURACY = 10_000


def error_counts(margins: DataFrame, *group_cols: str) -> DataFrame:
    """Count examples (`n`) and misclassifications (`n_errors`), grouped by `group_cols`."""
    return margins.groupBy(*group_cols).agg(
        count("*").alias("n"), count_if(is_error()).alias("n_errors")
    )


def with_error_pct(counts: DataFrame) -> DataFrame:
    """Add `error_pct` to error counts; it is null when there are no examples."""
    return counts.withColumn("error_pct", expr("try_divide(100D * n_errors, n)"))


def error_rate(margins: DataFrame, *group_cols: str) -> DataFrame:
    """Return (n, n_errors, error_pct), overall or grouped by `group_cols`."""
    return with_error_pct(error_counts(margins, *group_cols))


def error_breakdown(margins: DataFrame, *group_cols: str) -> DataFrame:
    """Return error counts by type, with the error percentage and the mean log loss."""
    return margins.groupBy(*group_cols).agg(
        expr("count(*) AS n"),
        expr("count_if(margin > 0 AND label = -1) AS n_false_positive"),
        expr("count_if(margin < 0 AND label = 1) AS n_false_negative"),
        expr("count_if(margin = 0) AS n_undecided"),
        (100.0 * count_if(is_error()) / count("*")).alias("error_pct"),
        avg(log_loss()).alias("log_loss"),
    )


def area_under_curve(margins: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC: the fraction of (positive, negative) pairs ranked correctly by margin.

    No cross join is required: each distinct margin needs only the count of negatives below it. Margins
    that agree to nine decimals are ties and count as half.
    """
    counts_by_margin = margins.groupBy(F.round("margin", 9).alias("level")).agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = -1) AS negatives"),
    )
    return with_exclusive_prefix_sum(
        counts_by_margin, "level", "negatives", "below"
    ).selectExpr(
        "coalesce(sum(positives), 0) AS n_positive",
        "coalesce(sum(negatives), 0) AS n_negative",
        """try_divide(
            sum(positives * (below + negatives / 2)), double(sum(positives)) * sum(negatives)
        ) AS auc""",
    )


def calibration(margins: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare predicted and observed rates in equal-width bins, with precision and recall at each bin's lower bound.

    The windows run over the `n_bins` aggregated rows only.
    """
    probability = sigmoid(col("margin"))
    bin_index = least(floor(n_bins * probability), lit(n_bins - 1)).cast("int")
    bins = margins.groupBy(bin_index.alias("bin")).agg(
        count("*").alias("n"),
        expr("count_if(label = 1) AS n_positive"),
        avg(probability).alias("mean_probability"),
    )
    running_window = Window.orderBy(desc("bin"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("n_positive").over(running_window)
    return bins.withColumns(
        {
            "precision_from": true_positives / F.sum("n").over(running_window),
            "recall_from": try_divide(
                true_positives, F.sum("n_positive").over(total_window)
            ),
        }
    )


def margin_percentiles(margins: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return approximate margin percentiles per label as (label, pct, n, margin), using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = margins.groupBy("label").agg(
        count("*").alias("n"),
        percentile_approx("margin", fractions, PERCENTILE_ACCURACY).alias("margins"),
    )
    pairs = inline(arrays_zip(lit(list(percentiles)), "margins")).alias("pct", "margin")
    return summaries.select("label", "n", pairs).select("label", "pct", "n", "margin")


def draw_sample(
    df: DataFrame, key: str, sample_size: int, population_size: int, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample: the `sample_size` of `population_size` rows with the lowest `key` hash.

    Rows whose hash is ten standard deviations above the expected cutoff are filtered out map-side, so
    that the final sort receives about `sample_size` rows in total instead of that many from every task.
    """
    key_hash = xxhash64(lit(seed), key)
    fraction = (sample_size + 10 * math.sqrt(sample_size) + 50) / max(
        1, population_size
    )
    if fraction < 1:
        df = df.filter(key_hash < int(fraction * 2**64) - 2**63)
    return df.orderBy(key_hash).limit(sample_size)
