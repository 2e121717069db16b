"""Streams must survive restarts, and a batch must cost what it holds, not what came before it."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fourfold.jobs import updates
from fourfold.jobs.graph_loading import MALFORMED_LINES
from fourfold.sources.folders import Folder
from fourfold.sources.store import Store
from fourfold.sources.tables import SCHEMAS, read_table
from fourfold.streaming import anagrams, graph, learning, matrix
from fourfold.streaming.batches import run_available_now, replay_table
from tests.support.checks import (
    Stopped,
    assert_same_rows,
    fail_on_nth_call,
    collect_tuples,
)

# Per job: the table it streams, its other arguments (tables by name), and the tables it keeps.
JOBS = {
    anagrams.maintain_groups: ("corpus_lines", [], [anagrams.GROUPS]),
    graph.maintain_degrees: ("link_lines", [], [graph.DEGREES, MALFORMED_LINES]),
    graph.maintain_vertices: (
        "vertex_lines",
        [],
        [graph.LATEST_VERTICES, MALFORMED_LINES],
    ),
    graph.maintain_daily_edges: ("graph_edges", [], [graph.DAILY_EDGES]),
    graph.maintain_neighbor_totals: (
        "graph_edges",
        ["graph_vertices"],
        [graph.NEIGHBOR_TOTALS],
    ),
    learning.maintain_model: ("weight_updates", ["model_weights"], [updates.MODEL]),
    learning.monitor_errors: (
        "sparse_examples",
        ["model_weights"],
        [learning.HOURLY_ERRORS],
    ),
    learning.train_online: ("sparse_examples", [], [learning.ONLINE_MODEL]),
    matrix.maintain_contributions: ("matrix_blocks", [20], [matrix.CONTRIBUTIONS]),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stops_on_either_side_of_a_commit_lose_and_double_nothing(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    source, others, tables = JOBS[job]
    arguments = [
        read_table(spark, odd_dir, x) if isinstance(x, str) else x for x in others
    ]
    stream = replay_table(spark, odd_dir, source)
    steady = Store(spark, tmp_path / "steady")
    shaky = Store(spark, tmp_path / "shaky")
    run_available_now(job(stream, *arguments, steady))

    mark, stops = Folder.touch, ["after", "before"]

    def unreliable_mark(marker):
        stop = stops.pop() if stops and "_batch-1" in marker.path else None
        if stop != "before":
            mark(marker)
        if stop:
            raise Stopped

    monkeypatch.setattr(Folder, "touch", unreliable_mark)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_available_now(job(stream, *arguments, shaky))
    run_available_now(job(stream, *arguments, shaky))

    assert shaky.has("_batch-2")
    for table in tables:
        expected = collect_tuples(steady.read(table))
        assert expected
        assert_same_rows(collect_tuples(shaky.read(table)), expected)


def _make_stream(spark, folder, table, *batches):
    """A stream that gives each list of rows as one micro-batch."""
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode(
            "append"
        ).parquet(str(folder))
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", 1)
        .parquet(str(folder))
    )


def test_complete_mirror_pairs_hold_no_cells(spark, tmp_path):
    first = [(0, 1, [2.0]), (0, 2, [7.0]), (3, 3, [5.0])]
    second = [(1, 0, [3.0]), (3, 3, [5.0])]
    store = Store(spark, tmp_path / "store")
    run_available_now(
        matrix.maintain_contributions(
            _make_stream(spark, tmp_path / "in", "matrix_blocks", first, second, first),
            1,
            store,
        )
    )
    assert sorted(collect_tuples(store.read(matrix.CONTRIBUTIONS))) == [
        (0, 1, 12.0),
        (3, 3, 25.0),
    ]
    state = spark.read.format("statestore").load(f"{store.folder.path}/_stream")
    holds_cells = state.selectExpr("key.*", "value.groupState.cells IS NOT NULL")
    assert sorted(collect_tuples(holds_cells)) == [
        (0, 1, False),
        (0, 2, True),
        (3, 3, False),
    ]


def test_a_batch_of_one_update_writes_one_weight(spark, odd_dir, tmp_path):
    log = _make_stream(spark, tmp_path / "in", "weight_updates", [(1, 10, 0, 77, 0.5)])
    run_available_now(
        learning.maintain_model(
            log,
            read_table(spark, odd_dir, "model_weights"),
            Store(spark, tmp_path / "store"),
        )
    )
    assert _read_committed_part(tmp_path / "store", "_batch-0", "model")[
        "feature"
    ].to_pylist() == [77]


def test_a_batch_of_one_example_writes_only_its_weights(spark, tmp_path):
    batches = [(1, 0, 1, [1, 2, 3], [1.0] * 3, None)], [(2, 0, -1, [3], [1.0], None)]
    store = Store(spark, tmp_path / "store")
    run_available_now(
        learning.train_online(
            _make_stream(spark, tmp_path / "in", "sparse_examples", *batches),
            store,
            rate=1.0,
        )
    )
    assert _read_committed_part(tmp_path / "store", "_batch-1", "model")[
        "feature"
    ].to_pylist() == [3]
    expected = [(1, 1, 1.047425873), (2, 1, 1.047425873), (3, 2, 0.307145585)]
    assert_same_rows(
        collect_tuples(store.read(learning.ONLINE_MODEL)), expected, tiny=1e-6
    )


@pytest.mark.parametrize(
    "job",
    [
        anagrams.maintain_groups,
        graph.maintain_daily_edges,
        matrix.maintain_contributions,
    ],
    ids=lambda job: job.__name__,
)
def test_no_batch_reads_the_stored_keys(spark, odd_dir, tmp_path, monkeypatch, job):
    source, arguments, _ = JOBS[job]
    scans = fail_on_nth_call(monkeypatch, Store, "_scan", 0)
    run_available_now(
        job(replay_table(spark, odd_dir, source), *arguments, Store(spark, tmp_path))
    )
    assert not scans


@pytest.mark.parametrize(
    "job",
    [learning.monitor_errors, learning.train_online],
    ids=lambda job: job.__name__,
)
def test_invalid_examples_are_quarantined(spark, odd_dir, tmp_path, job):
    rows = [
        (1, 0, 1, [1], [1.0], None),
        (2, 0, 0, [1], [1.0], None),
        (3, 22, 1, [1], [], None),
    ]
    arguments = [read_table(spark, odd_dir, name) for name in JOBS[job][1]]
    store = Store(spark, tmp_path / "store")
    run_available_now(
        job(
            _make_stream(spark, tmp_path / "in", "sparse_examples", rows),
            *arguments,
            store,
        )
    )
    found = store.read(learning.INVALID_EXAMPLES).select("example_id", "status")
    assert sorted(collect_tuples(found)) == [(2, "bad_label"), (3, "unequal_lists")]


def _read_committed_part(store_folder, tag, table):
    (part,) = store_folder.glob(f"commits/{tag}/*/{table}")
    return pq.read_table(part)
