"""Test the execution utilities that jobs rely on at scale."""

import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from fourfold.operators.graph.links import laid_out
from fourfold.operators.graph.pagerank import advance, initial_ranks
from fourfold.operators.graph.traversal import next_frontier
from fourfold.plans.joins import find_hot_keys, lookup_join, prefilter_by_keys
from fourfold.plans.lineage import (
    checkpoint,
    materialize,
    scratch_path,
    shared_root,
    eager_shuffle_cleanup,
)
from fourfold.plans.ordering import number_rows, with_exclusive_prefix_sum
from fourfold.plans.sizing import BROADCAST_SETTING, estimated_bytes
from fourfold.queries import graph, learning, text
from fourfold.sources import store as stores
from tests.support.checks import get_executed_plan, settings, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows in 16 partitions, with a third of the rows sharing one key."""
    return spark.range(0, 60_000, 1, 16).selectExpr("if(id % 3 = 0, 7, id) AS key")


def test_hot_key_with_identical_rows_is_salted(skewed):
    hot_keys = find_hot_keys(skewed, "key")["key"]
    assert len(hot_keys.slices) == 1
    max_bucket_size = (
        hot_keys.split(skewed)
        .groupBy("key", hot_keys.salt)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_size <= 60_000 / 8


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_uses_salting_above_broadcast_threshold(spark, skewed, how):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id * 2 AS value")
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(skewed, lookup_df, "key", how, rows=1000)
    )
    with settings(spark, {BROADCAST_SETTING: "15999"}):
        joined_df = lookup_join(skewed, lookup_df, "key", how, rows=1000)
    assert sorted(collect_tuples(joined_df)) == sorted(
        collect_tuples(skewed.join(lookup_df, "key", how))
    )
    assert "_salt" in get_executed_plan(
        joined_df
    ) and "Broadcast" not in get_executed_plan(joined_df)


def test_prefilter_applies_only_when_keys_fit_broadcast_threshold(spark, skewed):
    keys_df = spark.range(3).selectExpr("id AS key")
    assert sorted(
        collect_tuples(prefilter_by_keys(skewed, keys_df, ["key"], n_values=3))
    ) == [(1,), (2,)]
    with settings(spark, {BROADCAST_SETTING: "23"}):
        assert prefilter_by_keys(skewed, keys_df, ["key"], n_values=3) is skewed


def test_iteration_over_large_links_shuffles_only_aggregates(spark, no_broadcasts):
    ring_df = spark.range(5000).selectExpr("id AS src", "(id + 1) % 5000 AS dst")
    with laid_out(ring_df, state_width=1) as links:
        state_df = links.out_degrees()
        for _ in range(3):
            state_df = links.gather(state_df, out_degree="sum(out_degree)")
        shuffles = [
            line
            for line in get_executed_plan(state_df).splitlines()
            if "ENSURE_REQUIREMENTS" in line
        ]
    assert len(shuffles) == 3 and all(
        "hashpartitioning(dst" in line for line in shuffles
    )


def test_hot_source_links_are_spread_across_partitions(spark, no_broadcasts):
    star_df = spark.range(30_000).selectExpr("0L AS src", "id AS dst")
    with laid_out(star_df, state_width=1) as links:
        partition_sizes = [
            row[1] for row in links.rows.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_bfs_step_joins_only_frontier(spark):
    chain_df = spark.range(50).selectExpr("id AS src", "id + 1 AS dst")
    visited = checkpoint(spark.range(21).selectExpr("id AS vertex_id", "id AS hops"))
    with laid_out(chain_df, state_width=2) as links:
        frontier_df = visited.frame.filter("hops = 20")
        assert links.send(frontier_df).count() == 2
        assert collect_tuples(next_frontier(links, frontier_df, visited)) == [
            (21, 21, 20)
        ]


def test_eager_shuffle_cleanup_removes_map_outputs(spark):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffle_id = spark._jsc.sc().newShuffleId() + 1
    with eager_shuffle_cleanup(spark):
        materialized_df = materialize(spark.range(100).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while tracker.getNumAvailableOutputs(shuffle_id) and time.monotonic() < deadline:
        time.sleep(0.05)
    assert (
        not tracker.getNumAvailableOutputs(shuffle_id)
        and materialized_df.count() == 100
    )


def test_row_numbers_and_prefix_sums_span_partitions(spark):
    df = spark.range(0, 1000, 1, 5).selectExpr("id * 7 % 1000 AS n")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = number_rows(df, [desc("n")], count_by="n < 300")
        prefix_sums_df = with_exclusive_prefix_sum(df, "n", "n", "before")
    assert len(numbered.run_starts) == 8 and numbered.group_sizes == {
        True: 300,
        False: 700,
    }
    assert sorted(collect_tuples(numbered.all())) == [(n, 999 - n) for n in range(1000)]
    subset_df = numbered.at([range(100, 400), range(5, 5), range(999, 1000)])
    assert sorted(position for _, position in collect_tuples(subset_df)) == [
        *range(100, 400),
        999,
    ]
    assert "GreaterThanOrEqual(_slot" in get_executed_plan(subset_df)
    assert sorted(collect_tuples(prefix_sums_df)) == [
        (n, n * (n - 1) // 2) for n in range(1000)
    ]


def test_size_estimates_stay_bounded_through_repeated_self_joins(spark):
    df = spark.range(3)
    for _ in range(12):
        checkpointed = checkpoint(df.join(df, "id"), total="sum(id)")
        assert (checkpointed.rows, checkpointed.totals["total"]) == (3, 3)
        df = checkpointed.frame
    assert estimated_bytes(df).bit_length() <= 1024


def test_results_survive_loss_of_shuffle_outputs_and_cached_blocks(
    spark, no_broadcasts
):
    ring_df = spark.range(100).selectExpr("id AS src", "(id + 1) % 100 AS dst")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with laid_out(ring_df, state_width=2) as links:
        ranks_df = initial_ranks(links)
        for _ in range(2):
            ranks_df = checkpoint(advance(links, ranks_df, 2)).frame
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert sorted(collect_tuples(ranks_df)) == [
        (vertex, 1.0, 1) for vertex in range(100)
    ]


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    shared_root(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert scratch_path(spark, "x").startswith(str(tmp_path))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_compaction_merges_only_small_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "MAX_PENDING_UPSERTS", 2)
    table = stores.Table(
        "sums", "id bigint, n bigint", key=("id",), merge=("sum(n) AS n",)
    )
    store = stores.Store(spark, tmp_path)
    store.start({table: spark.range(1).selectExpr("id", "100 AS n")})
    # Simulate a commit that was interrupted while writing its manifest.
    (tmp_path / "manifests/1").write_text('{"numb')
    for batch in range(10):
        store.commit(
            f"b{batch}", upsert={table: spark.range(batch).selectExpr("id", "1 AS n")}
        )
    assert sorted(collect_tuples(store.read(table))) == [
        (0, 109),
        *((k, 9 - k) for k in range(1, 9)),
    ]
    assert {path.split("/")[-4] for path in store.read(table).inputFiles()} == {
        "_start",
        "b8",
        "b9",
    }
    assert sorted(path.split("/")[-3] for path in store.superseded()) == [
        f"b{batch}" for batch in range(8)
    ]
    with pytest.raises(ValueError, match="tag"):
        store.has("../elsewhere")


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (graph.vertex_degrees, "ReadSchema: struct<src:bigint,dst:bigint>"),
        (graph.graph_health_report, "ReadSchema: struct<vertex_id:bigint>"),
        (learning.holdout_calibration, "EqualTo(shard,22)"),
        (text.top_anagram_groups_by_file, "10, Partial"),
    ],
)
def test_plan_uses_pushdown_and_avoids_python_udfs(spark, odd_dir, query, expected):
    plan = get_executed_plan(query(spark, odd_dir))
    assert expected in plan and "Python" not in plan and "MapInArrow" not in plan
