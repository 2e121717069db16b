"""Sparse matrices in coordinate (COO) format."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from fourfold.functions.numeric import is_finite
from fourfold.plans.joins import MAX_HOT_KEYS, SLICES_PER_PARTITION, HotKeys
from fourfold.plans.lineage import checkpoint
from fourfold.plans.sizing import partitions_for

MIN_TERMS_PER_TASK = 50_000


def valid_entries(entries: DataFrame) -> DataFrame:
    """Filter to entries with non-negative indices and a finite value."""
    return entries.filter((col("i") >= 0) & (col("j") >= 0) & is_finite("v"))


def matrix_side(entries: DataFrame) -> int:
    """Return the dimension of the smallest square matrix that contains the entries."""
    return entries.selectExpr("coalesce(max(greatest(i, j)) + 1, 0)").first()[0]


def nonzero_cells(entries: DataFrame) -> DataFrame:
    """Sum the entries for each (i, j) and drop cells that sum to zero."""
    return entries.groupBy("i", "j").agg(F.sum("v").alias("v")).filter("v != 0")


def sparse_traces(entries: DataFrame) -> DataFrame:
    """Return one row with the nonzero cell count and the traces of A and A @ A.

    Grouping by the unordered index pair matches A[i,j] with A[j,i] in a single shuffle.
    """
    pairs = entries.groupBy(
        expr("least(i, j) AS low"), expr("greatest(i, j) AS high")
    ).agg(
        expr("sum(if(i <= j, double(v), 0D)) AS upper"),
        expr("sum(if(i > j, double(v), 0D)) AS lower"),
    )
    return pairs.selectExpr(
        "count_if(upper != 0) + count_if(lower != 0) AS n_cells",
        "coalesce(sum(if(low = high, upper, 0D)), 0D) AS trace",
        "coalesce(sum(upper * if(low = high, upper, 2 * lower)), 0D) AS trace_of_square",
    )


def sparse_product(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two `nonzero_cells` matrices and return (i, j, n_terms, v). Each input is read twice.

    Inner index k produces (nonzeros in left column k) * (nonzeros in right row k) terms, so a small
    part of the input can dominate the join output. Adaptive query execution does not detect this
    skew, so hot indices are counted first and salted on both sides into a grid of slices.
    """
    left = left.selectExpr("i", "j AS k", "v AS left")
    right = right.selectExpr("i AS k", "j", "v AS right")
    left_hot_keys, right_hot_keys, n_partitions = _salt_hot_indices(left, right)
    join_keys = ["k", left_hot_keys.salt, right_hot_keys.salt]
    left = right_hot_keys.copy(left_hot_keys.split(left)).repartition(
        n_partitions, *join_keys
    )
    right = left_hot_keys.copy(right_hot_keys.split(right)).repartition(
        n_partitions, *join_keys
    )
    terms = left.join(right.hint("merge"), join_keys)
    return terms.groupBy("i", "j").agg(
        count("*").alias("n_terms"), expr("sum(left * right) AS v")
    )


def _salt_hot_indices(
    left: DataFrame, right: DataFrame
) -> tuple[HotKeys, HotKeys, int]:
    """Return the left and right salting plans for hot inner indices, and the join's partition count."""
    key_stats = checkpoint(
        left.unionByName(right, allowMissingColumns=True)
        .groupBy("k")
        .agg(count("left").alias("n_left"), count("right").alias("n_right"))
        .selectExpr(
            "xxhash64(k) AS key",
            "n_left",
            "n_right",
            "double(n_left) * n_right AS n_terms",
        ),
        n_terms="greatest(sum(n_terms), 1D)",
    )
    n_partitions = partitions_for(
        left.sparkSession, key_stats.totals["n_terms"], MIN_TERMS_PER_TASK
    )
    terms_per_slice = max(
        1.0, key_stats.totals["n_terms"] / (SLICES_PER_PARTITION * n_partitions)
    )
    left_salt_counts, right_salt_counts = {}, {}
    for key, n_left, n_right, n_terms in key_stats.frame.orderBy(desc("n_terms")).take(
        MAX_HOT_KEYS
    ):
        if (n_slices := math.ceil(n_terms / terms_per_slice)) > 1:
            # Square slices minimize row replication.
            left_salt_counts[key] = min(
                n_slices, math.ceil(math.sqrt(n_slices * n_left / n_right))
            )
            right_salt_counts[key] = math.ceil(n_slices / left_salt_counts[key])
    return (
        HotKeys("k", left_salt_counts, "down"),
        HotKeys("k", right_salt_counts, "across"),
        n_partitions,
    )
