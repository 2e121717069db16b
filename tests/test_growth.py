"""Scalability tests for iterative jobs: shuffle volume, driver traffic and partition sizes."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, spark_partition_id

from fourfold.jobs import ranking, training
from fourfold.jobs.examples import score
from fourfold.operators.graph import blocks as link_blocks
from fourfold.operators.graph import components, pagerank
from fourfold.operators.graph.core import Graph
from fourfold.operators.graph.links import laid_out
from fourfold.operators.learning import blocks as example_blocks
from fourfold.operators.learning import curves, experiments, scoring
from fourfold.operators.learning.model import (
    init_model,
    load_model,
    upsert_weights,
    working_set,
)
from fourfold.operators.learning.ridge import fit_ridge
from fourfold.operators.learning.splits import split_shards
from fourfold.operators.learning.synchronous import train_sync_sgd
from fourfold.plans.actions import fingerprint
from fourfold.plans.lineage import checkpoint, materialize
from fourfold.sources.folders import list_files, read_files
from fourfold.sources.outputs import OutputPublisher
from fourfold.sources.records import read_records
from fourfold.sources.store import Store
from fourfold.sources.tables import LINES_SCHEMA
from tests.support import plain_learning as plain
from tests.support import record_files
from tests.support.checks import assert_same_rows, settings, collect_tuples
from tests.support.traffic import traffic

EXAMPLES_SCHEMA = "example_id long, shard int, label long, feat_index array<long>, feat_value array<float>"
N_FEATURES = 150_000
N_LINKS = 100_000
MODEL_BYTES = 16 * N_FEATURES


@pytest.fixture(scope="module")
def edges(spark):
    return materialize(
        spark.range(N_LINKS).selectExpr(
            "id % 5000 AS src", "pmod(xxhash64(id), 5000) AS dst"
        )
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Return 3,000 examples spanning six days, each with 50 shared and 50 example-specific features."""
    return materialize(
        spark.range(N_FEATURES // 50).selectExpr(
            "id AS example_id",
            "int(id % 23) AS shard",
            "if(id % 3 = 0, 1L, -1L) AS label",
            "concat(sequence(0L, 49L), sequence(id * 50, id * 50 + 49)) AS feat_index",
            "transform(feat_index, f -> float(pmod(xxhash64(f, id), 1000) / 5000)) AS feat_value",
            "timestamp_ntz'2024-01-01' + make_dt_interval(int(id DIV 500)) AS logged_at",
        )
    )


@pytest.fixture(scope="module")
def weights(spark):
    return materialize(
        spark.range(N_FEATURES).selectExpr("id AS feature", "sin(id) AS weight")
    )


def _make_small_dataset():
    rng = random.Random(5)
    feature_lists = [
        [rng.randrange(12) for _ in range(rng.randrange(5))] for _ in range(23)
    ]
    rows = [
        (k, 22, rng.choice((-1, 1)), f, [rng.randint(-4, 4) / 2 for _ in f])
        for k, f in enumerate(feature_lists)
    ]
    return rows, [
        plain.Example(22, k, label, list(zip(f, x, strict=True)), None)
        for k, _, label, f, x in rows
    ]


def test_stage_count_does_not_scale_with_evaluation_count(spark, monkeypatch):
    monkeypatch.setattr(curves, "MIN_READS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(curves, "MAX_ENTRIES_PER_TASK", 30, raising=False)
    (rows, holdout), rng = _make_small_dataset(), random.Random(6)
    split = split_shards(spark.createDataFrame(rows, EXAMPLES_SCHEMA))
    updates = [
        (k, rng.randrange(14), rng.randint(-8, 8) / 4)
        for k in range(1, 201)
        for _ in range(2)
    ]
    update_log = spark.createDataFrame(
        updates, "iteration long, feature long, delta double"
    )
    initial_weights = spark.createDataFrame(
        [(0, -2.0), (3, 0.0)], "feature long, weight double"
    )
    stage_counts = []
    for interval, sample_size in ((10, 50), (1, 9)):
        points = list(
            curves.schedule(
                range(interval, 201, interval), 70, len(holdout), sample_size
            )
        )
        expected = []
        for point in points:
            model, batch = {0: -2.0, 3: 0.0}, plain.take_cyclic(
                holdout, point.reads.start, len(point.reads)
            )
            for _, feature, delta in updates[: 2 * point.iteration]:
                model[feature] = model.get(feature, 1.0) + delta
            n_positive = sum(example.label == 1 for example in batch)
            expected.append(
                (
                    point.iteration,
                    point.kind,
                    len(batch),
                    n_positive,
                    plain.count_errors(batch, model),
                )
            )
        with traffic(spark) as metrics:
            assert_same_rows(
                collect_tuples(
                    curves.evaluate_update_log(
                        split, initial_weights, update_log, points
                    ).drop("error_pct")
                ),
                expected,
            )
        stage_counts.append(metrics.stages)
    assert stage_counts[1] < 1.5 * stage_counts[0]


@pytest.mark.parametrize("tolerance", [1e-3, 1e-7])
def test_pagerank_converges_with_multiple_blocks_and_hubs(
    spark, monkeypatch, tolerance
):
    monkeypatch.setattr(link_blocks, "MAX_LINKS_PER_BLOCK", 250)
    randrange = random.Random(7).randrange
    pairs = [(randrange(200), randrange(200)) for _ in range(400)] + [
        (0, k % 150) for k in range(200)
    ]
    pairs += [(k, 1) for k in range(0, 200, 2)] + [(1, 200), (200, 201), (201, 200)]
    adjacency = np.zeros((202, 202))
    np.add.at(adjacency, tuple(zip(*pairs, strict=True)), 1)
    transition_matrix = adjacency.T / np.maximum(adjacency.sum(axis=1), 1)
    exact = np.linalg.solve(
        np.eye(202) - 0.6 * transition_matrix, np.full(202, 0.4)
    ).tolist()
    actual = pagerank.converged_pagerank(
        spark.createDataFrame(pairs, "src long, dst long"), tolerance, reset=0.4
    )
    expected = [
        (vertex, exact[vertex])
        for vertex in {endpoint for pair in pairs for endpoint in pair}
    ]
    assert_same_rows(
        collect_tuples(actual.drop("rank_share")), expected, rel=tolerance, tiny=0
    )


@pytest.mark.parametrize(
    "ends", [("0L AS src", "id AS dst"), ("id AS src", "0L AS dst")]
)
def test_hub_edges_are_balanced_across_blocks(spark, monkeypatch, ends):
    monkeypatch.setattr(link_blocks, "MAX_LINKS_PER_BLOCK", 8000)
    with laid_out(spark.range(30_000).selectExpr(*ends), state_width=2) as links:
        sizes = [
            row[1]
            for row in links.blocks.wiring.groupBy("block")
            .agg(F.sum(length("slots")))
            .collect()
        ]
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 6


def test_converged_pagerank_does_not_shuffle_edges_every_iteration(
    spark, edges, no_broadcasts
):
    with traffic(spark) as metrics:
        pagerank.converged_pagerank(
            edges.union(spark.sql("VALUES (-1, -2), (-2, -3), (-3, -2)"))
        )
    assert metrics.shuffled < 100 * N_LINKS


def test_cross_validation_shuffles_weights_not_feature_entries(
    spark, examples, no_broadcasts
):
    hashed_examples = examples.withColumn(
        "feat_index", expr("transform(feat_index, f -> f % 500)")
    )
    with traffic(spark) as metrics:
        assert (
            experiments.cross_validate(hashed_examples, steps=3, rate=2.0).count() == 5
        )
    assert metrics.shuffled < 16 * 2 * N_FEATURES


def test_block_margins_match_reference(spark, monkeypatch):
    monkeypatch.setattr(example_blocks, "MAX_ENTRIES_PER_BLOCK", 4)
    rows, reference_examples = _make_small_dataset()
    stored_weights = {0: -2.0, 3: 0.0, 7: 0.25, 99: 5.0}
    model = load_model(
        spark.createDataFrame(
            list(stored_weights.items()), "feature long, weight double"
        )
    )
    scored = example_blocks.partition_examples(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA), "example_id"
    ).with_margins(model)
    expected = [
        (k, float(plain.margin(example, stored_weights)))
        for k, example in enumerate(reference_examples)
    ]
    assert_same_rows(collect_tuples(scored.select("example_id", "margin")), expected)


def test_backtest_does_not_collect_model_every_day(spark, examples, weights):
    with traffic(spark) as metrics:
        assert experiments.daily_backtest(examples, load_model(weights)).count() == 6
    assert metrics.collected < 2 * MODEL_BYTES


def test_pagerank_progress_does_not_shuffle_edges_every_iteration(
    spark, edges, no_broadcasts
):
    with traffic(spark) as metrics:
        assert pagerank.pagerank_progress(edges, 20).count() == 20
    assert metrics.shuffled < 70 * N_LINKS


def test_topic_pagerank_does_not_shuffle_edges_every_iteration(
    spark, edges, no_broadcasts
):
    vertices = spark.range(5000).selectExpr(
        "id AS vertex_id", "array(string(id % 3)) AS words"
    )
    with traffic(spark) as metrics:
        assert pagerank.topic_pagerank(Graph(vertices, edges), 3, 10).count() == 15_000
    assert metrics.shuffled < 70 * N_LINKS


@pytest.mark.parametrize("n_weights", [100, N_FEATURES])
def test_updates_per_task_are_bounded_regardless_of_shuffle_partitions(
    spark, examples, weights, monkeypatch, n_weights
):
    monkeypatch.setattr(scoring, "MAX_UPDATES_PER_TASK", 20_000, raising=False)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        updates = scoring.logistic_updates(
            examples, load_model(weights.filter(col("feature") < n_weights))
        )
        sizes = [
            row[1] for row in updates.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 2 * N_FEATURES - 50 and max(sizes) < 30_000


def test_warm_start_does_not_collect_model_every_step(
    spark, examples, weights, tmp_path
):
    with traffic(spark) as metrics:
        assert (
            training.continue_training(
                examples, weights, 10, OutputPublisher(spark, tmp_path)
            ).count()
            == N_FEATURES
        )
    assert metrics.collected < 2 * MODEL_BYTES


def test_growing_model_is_not_collected_every_step(
    spark, examples, tmp_path, monkeypatch
):
    monkeypatch.setattr(scoring, "MAX_STEP_BROADCAST_BYTES", 100_000, raising=False)
    with traffic(spark) as metrics:
        training.continue_training(
            examples, init_model(spark).frame, 12, OutputPublisher(spark, tmp_path)
        )
    assert metrics.collected < MODEL_BYTES


def test_refresh_ranks_does_not_shuffle_edges_every_iteration(
    spark, edges, tmp_path, no_broadcasts
):
    store = Store(spark, tmp_path)
    lines = spark.createDataFrame([(1, "f", "2 5000")], LINES_SCHEMA)
    ranking.store_ranks(edges, 1, store)
    with traffic(spark) as metrics:
        assert ranking.refresh_ranks(lines, 15, store, "monday").count() == 5001
    assert metrics.shuffled < 70 * N_LINKS


def test_time_to_error_does_not_collect_either_model_every_step(
    spark, examples, monkeypatch
):
    monkeypatch.setattr(scoring, "MAX_STEP_BROADCAST_BYTES", 100_000, raising=False)
    with traffic(spark) as metrics:
        assert experiments.time_to_error(split_shards(examples), 4).count() == 2
    assert metrics.collected < MODEL_BYTES


def test_fit_ridge_does_not_collect_weights(spark, examples):
    with traffic(spark) as metrics:
        assert fit_ridge(examples, 0.01).count() == N_FEATURES
    assert metrics.collected < MODEL_BYTES / 2


def test_sync_sgd_collects_only_small_models(spark, examples):
    split = split_shards(examples)
    with traffic(spark) as metrics:
        train_sync_sgd(split, 5, split.batch_size_for(2))
    assert metrics.collected < MODEL_BYTES


def test_component_label_propagation_does_not_collect_labels(spark):
    label_exprs = (
        "xxhash64(id) AS vertex_id",
        "xxhash64(id DIV 2) AS ancestor",
        "xxhash64(0L) AS descendant",
    )
    labels = checkpoint(spark.range(100_000).selectExpr(*label_exprs))
    roots = checkpoint(labels.frame.select("vertex_id", "ancestor"))
    with traffic(spark) as metrics:
        jumped = checkpoint(components._pointer_jump(labels)).frame
        propagated = checkpoint(
            components._propagate_roots(
                labels.frame.withColumnRenamed("ancestor", "merged"), roots
            )
        ).frame
    expected = sorted(
        collect_tuples(
            spark.range(100_000).selectExpr("xxhash64(id)", "xxhash64(id DIV 4)")
        )
    )
    assert (
        sorted(collect_tuples(jumped.drop("descendant")))
        == sorted(collect_tuples(propagated))
        == expected
    )
    assert metrics.collected < 8 * labels.rows


def test_building_many_blocks_shuffles_one_row_per_edge(spark, edges, monkeypatch):
    monkeypatch.setattr(link_blocks, "MAX_LINKS_PER_BLOCK", 7000)
    with laid_out(edges, state_width=2) as links, traffic(spark) as metrics:
        assert links.blocks.count == 15
    assert metrics.shuffled < 20 * N_LINKS


def test_topic_pagerank_handles_multiple_blocks_hubs_and_extreme_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(link_blocks, "MAX_LINKS_PER_BLOCK", 250)
    randrange = random.Random(8).randrange
    ids = [
        -(1 << 63),
        (1 << 63) - 1,
        *(randrange(1 << 64) - (1 << 63) for _ in range(198)),
    ]
    pairs = [(randrange(190), randrange(200)) for _ in range(400)] + [
        (hub, k % 200) for hub in (0, 1) for k in range(230)
    ]
    adjacency = np.zeros((200, 200))
    np.add.at(adjacency, tuple(zip(*pairs, strict=True)), 1)
    exact = topic_membership = np.eye(3)[np.arange(200) % 3]
    for _ in range(3):
        exact = (
            0.15 * topic_membership
            + 0.85 * (adjacency.T / np.maximum(adjacency.sum(axis=1), 1)) @ exact
        )
    graph = Graph(
        spark.createDataFrame(
            [(ids[k], [str(k % 3)]) for k in range(200)],
            "vertex_id long, words array<string>",
        ),
        spark.createDataFrame(
            [(ids[src], ids[dst]) for src, dst in pairs], "src long, dst long"
        ),
    )
    expected = [
        (str(topic), ids[k], float(rank)) for (k, topic), rank in np.ndenumerate(exact)
    ]
    assert_same_rows(
        collect_tuples(pagerank.topic_pagerank(graph, 3, 3)),
        expected,
        rel=1e-12,
        tiny=0,
    )


def test_large_working_set_is_extracted_and_upserted_without_collecting(
    spark, examples
):
    model = load_model(
        spark.range(10, 2 * N_FEATURES).selectExpr(
            "id AS feature", "double(id) AS weight"
        )
    )
    with traffic(spark) as metrics:
        active = working_set(examples, model)
        updated = upsert_weights(
            model, checkpoint(active.frame.withColumn("weight", -col("weight")))
        )
    assert sorted(collect_tuples(updated.frame)) == [
        (k, -k if k < N_FEATURES else k) for k in range(10, 2 * N_FEATURES)
    ]
    assert metrics.collected < MODEL_BYTES / 50


@pytest.mark.parametrize("absent", [1.0, 0.0])
def test_score_does_not_collect_large_saved_model(
    spark, examples, weights, tmp_path, absent
):
    edge_cases = [
        (-1, 0, None, [], []),
        (-2, 0, 0, [N_FEATURES, 7, 7], [2.0, 0.5, 0.25]),
    ]
    edge_cases += [
        (key, 0, label, [3, N_FEATURES], [1.0, -4.0])
        for key in (-3, None)
        for label in (1, 1, -1)
    ]
    all_examples = examples.drop("logged_at").union(
        spark.createDataFrame(edge_cases, EXAMPLES_SCHEMA)
    )
    with traffic(spark) as metrics:
        scores = score(all_examples, weights, OutputPublisher(spark, tmp_path), absent)
    expected = scoring.predict(all_examples.drop("shard"), load_model(weights), absent)
    assert_same_rows(collect_tuples(scores), collect_tuples(expected.drop("label")))
    assert metrics.collected < MODEL_BYTES / 50


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_initial_ranks_include_out_degrees_without_shuffle(spark, edges, kind):
    hub_edges = spark.range(9000).selectExpr("0L AS src", "id % 6000 AS dst")
    with laid_out(
        edges.union(hub_edges).selectExpr(f"{kind}(src) AS src", f"{kind}(dst) AS dst"),
        state_width=2,
    ) as links:
        assert links.blocks.count > 1
        with traffic(spark) as metrics:
            ranks = pagerank.initial_ranks(links)
            actual = sorted(collect_tuples(ranks))
    assert ranks.dtypes == [
        ("vertex_id", kind),
        ("pagerank", "double"),
        ("out_degree", "bigint"),
    ]
    assert actual == [(k, 1.0, 20 * (k < 5000) + 9000 * (k == 0)) for k in range(6000)]
    assert metrics.shuffled == 0


def test_task_count_does_not_scale_with_record_file_count(spark, tmp_path):
    task_counts = []
    parallelism = spark.sparkContext.defaultParallelism
    for n_files in (2 * parallelism, 8 * parallelism):
        for k in range(n_files):
            (tmp_path / f"records01-{k}").write_bytes(
                record_files.example(1, [k], [1.0])
            )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}), traffic(
            spark
        ) as metrics:
            assert read_records(spark, str(tmp_path)).count() == n_files
            input_fingerprint = fingerprint([list_files(spark, str(tmp_path))])
        assert input_fingerprint == fingerprint(
            [read_files(spark, str(tmp_path)).drop("content")]
        )
        task_counts.append(metrics.tasks)
    assert task_counts[0] == task_counts[1]
