"""L1-regularized (lasso) logistic regression, which leaves most weights at exactly zero."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array, when
from pyspark.sql.types import StructType

from fourfold.operators.learning.examples import ENTRY_LISTS, entries
from fourfold.plans.actions import summary_frame
from fourfold.plans.joins import lookup_join
from fourfold.plans.lineage import checkpoint, scratch_path
from fourfold.plans.ordering import number_rows
from fourfold.plans.sizing import partitions_for

# Convergence tolerance: stop once twenty iterations together improve the objective by less than this fraction.
MIN_PROGRESS = 1e-3
MAX_ITERATIONS = 1000
MIN_EXAMPLES_PER_TASK = 5_000


def fit_lasso(examples: DataFrame, penalty: float) -> DataFrame:
    """Minimize the mean loss plus `penalty` * sum(abs(weight)), returning (feature, n_examples, weight).

    A feature's loss gradient is bounded by its mean absolute value. If that is below `penalty`, the
    feature has weight 0 and is screened out in Spark. The number of features passed to MLlib is at
    most the examples' mean L1 norm divided by `penalty`, regardless of the number of examples.
    """
    spark = examples.sparkSession
    n_examples = examples.count()
    n_partitions = partitions_for(spark, n_examples, MIN_EXAMPLES_PER_TASK)
    cells = (
        entries(
            examples.select("example_id", "label", *ENTRY_LISTS).repartition(
                n_partitions, "example_id"
            )
        )
        .groupBy("example_id", "label", "feature")
        .agg(F.sum("value").alias("value"))
    )
    feature_stats = checkpoint(
        cells.filter("feature IS NOT NULL")
        .groupBy("feature")
        .agg(count("*").alias("n_examples"), expr("sum(abs(value)) AS mass"))
    ).frame
    candidates = feature_stats.filter(col("mass") >= penalty * n_examples).select(
        "feature"
    )
    feature_index = number_rows(candidates, ["feature"])
    n_candidates = sum(feature_index.group_sizes.values())

    weights = []
    if n_candidates:
        vectors = _as_vectors(
            lookup_join(
                cells, feature_index.all(), "feature", "left", rows=n_candidates
            ),
            n_candidates,
        )
        # `_as_vectors` adds one example, so rescale the penalty to leave the optimum unchanged.
        weights = _fit(vectors, penalty * n_examples / (n_examples + 1))
    fitted_weights = summary_frame(
        spark, list(enumerate(weights)), "position bigint, weight double"
    )
    all_features = feature_stats.join(
        feature_index.all().join(fitted_weights, "position"), "feature", "left"
    )
    return all_features.selectExpr(
        "feature", "n_examples", "coalesce(weight, 0D) AS weight"
    )


def _fit(vectors: DataFrame, penalty: float) -> list[float]:
    estimator = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        fitIntercept=False,
        standardization=False,
        family="binomial",
        maxIter=MAX_ITERATIONS,
        tol=MIN_PROGRESS,
    )
    model = estimator.fit(vectors)
    # The tolerance is relative to the initial objective, so it is too loose when the minimum is much lower.
    history = model.summary.objectiveHistory
    if history[-1] < history[0] / 2:
        model = estimator.setTol(MIN_PROGRESS * history[-1]).fit(vectors)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the lasso did not settle in {MAX_ITERATIONS} iterations")
    return model.coefficients.toArray().tolist()


def _as_vectors(cells: DataFrame, vector_size: int) -> DataFrame:
    """Build MLlib (label, features) rows from `cells`, where `position` is the vector index, or null if excluded.

    Vectors are written as plain structs and read back as `VectorUDT` to avoid a Python UDF. One
    empty example is added: it only adds a constant to the loss, but without it MLlib would drop
    zero-variance features.
    """
    spark = cells.sparkSession
    vector_entry = when(
        col("position").isNotNull(), expr("struct(int(position) AS slot, value)")
    )
    rows = cells.groupBy("example_id", "label").agg(
        sort_array(collect_list(vector_entry)).alias("cells")
    )
    padded = rows.drop("example_id").union(
        spark.range(1, numPartitions=1).selectExpr("1L", "array()")
    )
    vector_structs = padded.selectExpr(
        "double(label = 1) AS label",
        f"struct(0Y AS type, {vector_size} AS size, cells.slot AS indices, cells.value AS values) AS features",
    )
    path = scratch_path(spark, "vectors")
    vector_structs.write.parquet(path)
    return spark.read.schema(
        StructType().add("label", "double").add("features", VectorUDT())
    ).parquet(path)
