"""Sparse examples: a `label` of -1 or 1, and the parallel arrays `feat_index` and `feat_value`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    count_if,
    explode,
    when,
)

from fourfold.functions.numeric import all_finite, all_match

# Feature space size and shard layout. Shards below the hold-out shard are training data, five per worker.
N_FEATURES = 33_762_578
N_WORKERS = 5
SHARDS_PER_WORKER = 5
HOLDOUT_SHARD = 22

VALID, BAD_LABEL = "valid", "bad_label"
WORKER_OF_SHARD = f"int(shard DIV {SHARDS_PER_WORKER})"
ENTRY_LISTS = ("feat_index", "feat_value")


def is_feature(index: Column) -> Column:
    return (index >= 0) & (index < N_FEATURES)


def example_status() -> Column:
    """Return a column with each example's first validation error, or 'valid' if it has none."""
    indices = col("feat_index")
    values = col("feat_value")
    return (
        when(indices.isNull() | values.isNull(), "null_list")
        .when(array_size(indices) != array_size(values), "unequal_lists")
        .when(~all_match(indices, is_feature), "bad_index")
        .when(~all_finite(values), "bad_value")
        .when(col("label").isin(-1, 1), VALID)
        .otherwise(BAD_LABEL)
    )


def valid_examples(examples: DataFrame) -> DataFrame:
    return examples.filter(example_status() == VALID)


def invalid_examples(examples: DataFrame) -> DataFrame:
    """Return the examples that fail validation, with the reason in `status`."""
    return examples.withColumn("status", example_status()).filter(
        col("status") != VALID
    )


def training_shards(examples: DataFrame) -> DataFrame:
    return examples.filter(col("shard").between(0, HOLDOUT_SHARD - 1))


def holdout_shard(examples: DataFrame) -> DataFrame:
    return examples.filter(col("shard") == HOLDOUT_SHARD)


def used_shards(examples: DataFrame) -> DataFrame:
    """Filter to the training and hold-out shards, dropping out-of-range shards."""
    return examples.filter(col("shard").between(0, HOLDOUT_SHARD))


def entries(examples: DataFrame, keep_lists: bool = False) -> DataFrame:
    """Explode the feature arrays into one row per (entry_no, feature, value).

    An example without entries keeps one row, with a null feature and a value of 0. With `keep_lists`, the
    arrays are retained on each example's first row and are null on the others.
    """
    exploded = examples.selectExpr(
        "*", "posexplode_outer(feat_index) AS (_place, feature)"
    )
    return exploded.selectExpr(
        "* EXCEPT (feat_index, feat_value, _place)",
        "coalesce(_place, 0) AS entry_no",
        "coalesce(double(feat_value[_place]), 0D) AS value",
        *(
            f"if(_place > 0, NULL, {name}) AS {name}"
            for name in ENTRY_LISTS
            if keep_lists
        ),
    )


def explode_features(examples: DataFrame) -> DataFrame:
    """Explode the feature arrays into one row per distinct `feature` of each example."""
    return examples.withColumn("feature", explode(array_distinct("feat_index"))).drop(
        *ENTRY_LISTS
    )


def feature_support(examples: DataFrame) -> DataFrame:
    """Count the examples that contain each feature, as (feature, n_examples)."""
    return (
        explode_features(examples)
        .groupBy("feature")
        .agg(count("*").alias("n_examples"))
    )


def feature_profile(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """Count each feature's training and hold-out examples, and flag whether it has a weight in `weights`."""
    is_training = col("shard") != HOLDOUT_SHARD
    support = (
        explode_features(used_shards(examples))
        .groupBy("feature")
        .agg(
            count_if(is_training).alias("n_train"),
            count_if(is_training & (col("label") == 1)).alias("n_train_positive"),
            count_if(~is_training).alias("n_holdout"),
        )
    )
    joined = support.join(weights.select("feature", "weight"), "feature", "left")
    return joined.withColumn("has_weight", col("weight").isNotNull()).drop("weight")
