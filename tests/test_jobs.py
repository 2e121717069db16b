"""Test batch job outputs, idempotency, failure recovery and handling of invalid input."""

import inspect
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error

from fourfold.cli import COMMANDS, main
from fourfold.jobs import examples, graph_loading, ranking, training, updates
from fourfold.jobs.anagrams import merge_into_index, sort_anagrams
from fourfold.jobs.matrix import report_stored_trace
from fourfold.operators.anagrams import count_words
from fourfold.queries.inputs import export_record_files
from fourfold.sources import groups
from fourfold.sources.error_log import append_error_log, read_error_log
from fourfold.sources.folders import Folder
from fourfold.sources.lines import read_edges, write_lines
from fourfold.sources.outputs import OutputPublisher, RejectedInputError
from fourfold.sources.records import decode_records, write_record_files
from fourfold.sources.store import Store
from fourfold.sources.tables import LINES_SCHEMA, SCHEMAS, read_table
from fourfold.streaming.graph import DEGREES
from tests.support import plain_learning as plain
from tests.support.checks import (
    Stopped,
    assert_same_rows,
    fail_on_nth_call,
    collect_tuples,
    write_text,
    read_output_bytes,
    read_output_lines,
)

EDGE_LINES = "1 2", "1 2", "1 3", "2 3", "2 4", "2 1", "3 3", "5 1", "not an edge"
VERTEX_LINES = "1 a,b,c", "2 a,b", "3 a,,b,c", "4 a,,", "5 x,y,z", "6 q"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def edge_file(tmp_path):
    return write_text(tmp_path / "edges.txt", *EDGE_LINES)


def test_anagrams_are_written_largest_first_and_overwritten_on_rerun(
    spark, tmp_path, out
):
    main(["anagrams", write_text(tmp_path / "old.txt", "stale"), str(out)])
    write_text(tmp_path / "in/a.txt", "listen silent enlist listen", "cat act\tCat", "")
    write_text(tmp_path / "in/deeper/b.txt", "dog god dog")
    main(["anagrams", str(tmp_path / "in"), str(out)])
    expected = [
        "enlist\tlisten\tlisten\tsilent\t",
        "dog\tdog\tgod\t",
        "act\tcat\t",
        "Cat\t",
    ]
    assert read_output_lines(out / "final") == expected
    assert [read_output_lines(backup) for backup in (out / "_previous").iterdir()] == [
        ["stale\t"]
    ]
    with pytest.raises(PySparkException):
        main(["anagrams", str(tmp_path / "missing"), str(out)])
    assert read_output_lines(out / "final") == expected


@pytest.mark.parametrize("max_row_bytes", [20, 1 << 20])
def test_group_files_are_ordered_and_balanced(
    spark, data_root, out, monkeypatch, max_row_bytes
):
    monkeypatch.setattr(groups, "MIN_TOKENS_PER_FILE", 100)
    counts = count_words(
        read_table(spark, f"{data_root}/sf0.01", "corpus_lines"), "line"
    )
    rows = groups.write_groups(
        counts, OutputPublisher(spark, out), "final", max_row_bytes
    ).collect()
    lines = read_output_lines(out / "final")
    assert sorted(lines) == sorted(row.line for row in rows)
    assert [line.count("\t") for line in lines] == sorted(
        row.group_size for row in rows
    )[::-1]
    token_counts = [
        n
        for part in (out / "final").glob("part-*")
        if (n := part.read_bytes().count(b"\t"))
    ]
    assert len(token_counts) == 8 and max(token_counts) < sum(token_counts) / 4


def test_concatenated_output_is_independent_of_row_size_limit(
    spark, data_root, out, monkeypatch
):
    monkeypatch.setattr(groups, "MIN_TOKENS_PER_FILE", 100)
    counts = count_words(
        read_table(spark, f"{data_root}/sf0.001", "corpus_lines"), "line"
    )
    for limit in (1, 300, 1 << 30):
        groups.write_groups(counts, OutputPublisher(spark, out), str(limit), limit)
    assert (
        read_output_bytes(out / "1")
        == read_output_bytes(out / "300")
        == read_output_bytes(out / str(1 << 30))
    )


def test_export_preserves_byte_order_mark(spark, tmp_path, out):
    lines = spark.createDataFrame(
        [(1, "f", "\ufeffab"), (2, "f", "\ufeffab"), (3, "f", "ab")], LINES_SCHEMA
    )
    sort_anagrams(spark, write_lines(lines, str(tmp_path / "in")), str(out))
    assert read_output_lines(out / "final") == ["\ufeffab\t\ufeffab\t", "ab\t"]


def test_read_edges_parses_once_and_rejects_or_quarantines_malformed_lines(
    spark, edge_file, out
):
    with pytest.raises(RejectedInputError, match="not an edge"):
        read_edges(spark, edge_file)
    edges = read_edges(spark, edge_file, OutputPublisher(spark, out))
    assert all(name.endswith(".parquet") for name in edges.inputFiles())
    assert (edges.count(), pq.read_table(out / "quarantine/edges").num_rows) == (8, 1)


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("larger-source-edges", ["3"]),
        ("top-out-degree", ["1"]),
        (
            "neighbor-average",
            [
                f"Vertex {vertex} has an average of {average} words in its neighborhood"
                for vertex, average in [(1, 2.5), (2, 3.0), (3, 3.0), (4, 2.0)]
            ],
        ),
    ],
)
def test_graph_reports(spark, tmp_path, edge_file, out, command, expected):
    args = [
        command,
        write_text(tmp_path / "vertices.txt", *VERTEX_LINES),
        edge_file,
        str(out),
    ]
    with pytest.raises(SystemExit, match="not an edge"):
        main([*args, "--strict"])
    assert not (out / "report").exists()
    main(args)
    assert sorted(read_output_lines(out / "report")) == expected
    ((file_name, line),) = collect_tuples(pq.read_table(out / "quarantine/edges"))
    assert file_name.endswith("edges.txt") and line == "not an edge"


def test_pagerank_resumes_only_when_input_is_unchanged(
    spark, tmp_path, edge_file, out, monkeypatch
):
    expected = collect_tuples(
        ranking.rank_edge_list(spark, edge_file, 7, tmp_path / "whole")
    )
    calls = fail_on_nth_call(monkeypatch, ranking, "advance", 2)
    with pytest.raises(Stopped):
        ranking.rank_edge_list(spark, edge_file, 7, out)
    main(["pagerank", edge_file, "7", str(out)])
    assert [iterations for *_, iterations in calls] == [5, 2, 2]
    matches = [
        re.fullmatch(r"\((\d+),\((.+),(\d+)\)\)", line)
        for line in read_output_lines(out / "ranks")
    ]
    assert_same_rows([(int(m[1]), float(m[2]), int(m[3])) for m in matches], expected)

    cycle_file = write_text(tmp_path / "edges.txt", "8\t9", "# a ring", "9 8")
    assert_same_rows(
        collect_tuples(ranking.rank_edge_list(spark, cycle_file, 7, out)),
        [(8, 1.0, 1), (9, 1.0, 1)],
    )


def test_retried_refresh_adds_edges_exactly_once(spark, store, monkeypatch):
    ranking.store_ranks(spark.createDataFrame([(1, 2)], ranking.EDGES.schema), 1, store)
    lines = spark.createDataFrame([(1, "f", "2 3"), (2, "f", "x")], LINES_SCHEMA)
    fail_on_nth_call(monkeypatch, Folder, "touch", 1)
    with pytest.raises(Stopped):
        ranking.refresh_ranks(lines, 1, store, "monday")
    assert store.read(ranking.RANKS).count() == 2
    for _ in range(2):
        ranks = ranking.refresh_ranks(lines, 1, store, "monday")
        assert_same_rows(
            collect_tuples(ranks), [(1, 0.15, 1), (2, 0.2775, 1), (3, 1.0, 0)]
        )
    assert sorted(collect_tuples(store.read(ranking.EDGES))) == [(1, 2), (2, 3)]
    assert collect_tuples(store.read(graph_loading.MALFORMED_LINES)) == [(2, "f", "x")]


def test_reload_does_not_duplicate_rows(spark, out):
    lines = spark.createDataFrame(
        [(1, "f", "1\t2"), (2, "f", "# c"), (3, "g", None)], LINES_SCHEMA
    )
    for _ in range(2):
        graph_loading.load_links(lines, OutputPublisher(spark, out))
    assert collect_tuples(pq.read_table(out / "edges")) == [(1, 2)]
    assert collect_tuples(pq.read_table(out / "quarantine/edges")) == [(3, "g", None)]


def test_failed_write_preserves_previous_output(spark, out):
    publisher = OutputPublisher(spark, out)
    publisher.write_table("numbers", spark.range(2))
    with pytest.raises(Exception, match="broken"):
        publisher.write_table(
            "numbers", spark.range(2).filter(raise_error("broken").isNull())
        )
    assert sorted(collect_tuples(pq.read_table(out / "numbers"))) == [(0,), (1,)]


def test_merge_vertices_is_idempotent(spark, store):
    initial_vertices = spark.createDataFrame(
        [(1, ["a"]), (2, ["b"])], graph_loading.VERTICES.schema
    )
    graph_loading.store_vertices(initial_vertices, store)
    lines = spark.createDataFrame(
        [(9, "f", "2 c"), (8, "f", "2 z"), (7, "f", "3 d")], LINES_SCHEMA
    )
    for batch_id in ("first", "first", "second"):
        graph_loading.merge_vertices(lines, store, batch_id)
        merged = store.read(graph_loading.VERTICES)
        assert sorted(collect_tuples(merged)) == [(1, ["a"]), (2, ["c"]), (3, ["d"])]


def test_replayed_text_batch_is_counted_once(spark, store):
    for batch_id, text in [("one", "ab ba"), ("two", "ab c"), ("one", "ab ba")]:
        index = merge_into_index(
            spark.createDataFrame([(text,)], "line string"), store, batch_id
        )
    assert sorted(collect_tuples(index)) == [
        ("ab", "ab", 2),
        ("ba", "ab", 1),
        ("c", "c", 1),
    ]


def test_updates_are_deduplicated_across_logs(spark, store):
    updates.store_model(
        spark.createDataFrame([(1, 2.0)], SCHEMAS["model_weights"]), store
    )
    rows = [(1, 10, 0, 1, 0.5), (2, 11, 0, None, 0.5), (3, 9, 1, 1, 0.25)]
    for batch_id, log in [("a", rows[:2]), ("b", rows), ("c", rows)]:
        updates.apply_update_log(
            spark.createDataFrame(log, SCHEMAS["weight_updates"]), store, batch_id
        )
    assert collect_tuples(store.read(updates.MODEL)) == [(1, 2.75, 2, 10)]
    assert collect_tuples(store.read(updates.INVALID_UPDATES)) == [rows[1]]


def test_initializing_existing_store_is_noop(spark, store):
    log = spark.createDataFrame([(1, 10, 0, 1, 0.5)], SCHEMAS["weight_updates"])
    updates.apply_update_log(log, store, "a")
    updates.store_model(
        spark.createDataFrame([(1, 9.0)], SCHEMAS["model_weights"]), store
    )
    assert collect_tuples(store.read(updates.MODEL)) == [(1, 1.5, 1, 10)]


def test_load_records_partitions_by_shard_and_quarantines_corrupt_records(
    spark, odd_dir, out
):
    files = read_table(spark, odd_dir, "example_files")
    for _ in range(2):
        loaded = examples.load_records(
            decode_records(files), OutputPublisher(spark, out)
        )
    assert loaded.count() == len(plain.file_examples(odd_dir))
    assert (out / "examples/shard=22").is_dir()
    quarantined = pq.read_table(
        out / "quarantine/records", columns=["shard", "pos", "reason"]
    )
    assert {(2, 1, "cut"), (4, 1, "bad_length"), (5, 0, "bad_checksum")} < set(
        collect_tuples(quarantined)
    )


@pytest.mark.parametrize(
    ("stopping", "call"), [("sync_steps", 5), ("append_error_log", 1)]
)
def test_single_example_training_resumes(
    spark, odd_dir, out, monkeypatch, stopping, call
):
    options = "--iterations 6 --batch-size 1 --rate 0.01 --full-every 4".split()
    args = ["train-sync", export_record_files(spark, odd_dir), str(out), *options]
    fail_on_nth_call(monkeypatch, training, stopping, call)
    with pytest.raises(Stopped):
        main(args)
    calls = fail_on_nth_call(monkeypatch, training, "sync_steps", 0)
    main(args)
    main(args)
    assert [step_range.start for *_, step_range in calls] == [3, 4, 5]
    weights, curve = plain.run_sync_sgd(
        plain.file_examples(odd_dir), 6, 1, 0.01, full_every=4
    )
    assert_same_rows(collect_tuples(pq.read_table(out / "weights")), weights.items())
    for kind in ("full", "small"):
        expected = [f"{row[4]} after {row[0]}" for row in curve if row[1] == kind]
        assert read_output_lines(out / f"logs/kind={kind}") == expected


def test_asynchronous_training_resumes(spark, odd_dir, tmp_path, out, monkeypatch):
    shards = export_record_files(spark, odd_dir)
    expected = collect_tuples(
        training.train_asynchronously(spark, shards, tmp_path / "whole", merges=2)
    )
    calls = fail_on_nth_call(monkeypatch, training, "async_update_log", 2)
    with pytest.raises(Stopped):
        training.train_asynchronously(spark, shards, out, merges=2)
    assert_same_rows(
        collect_tuples(training.train_asynchronously(spark, shards, out, merges=2)),
        expected,
    )
    first, interrupted, resumed = (read_range for *_, read_range in calls)
    assert first.stop == resumed.start and resumed == interrupted
    log = read_error_log(spark, f"{out}/logs").orderBy("iteration")
    assert [row.kind for row in log.collect()] == ["small", "full"]
    with pytest.raises(SystemExit, match="unusable input"):
        main(["train-async", shards, str(out), "--strict"])


def test_single_async_worker_error_curve_matches_reference(
    spark, data_root, tmp_path, out, monkeypatch
):
    data_dir = f"{data_root}/sf0.001"
    files = read_table(spark, data_dir, "example_files").filter(
        "shard BETWEEN 0 AND 4 OR shard = 22"
    )
    options = "--iterations 301 --rate 0.05 --small-every 20 --full-every 120".split()
    args = [
        "train-async",
        write_record_files(files, str(tmp_path / "shards")),
        str(out),
        *options,
    ]
    fail_on_nth_call(monkeypatch, training, "async_update_log", 4)
    with pytest.raises(Stopped):
        main(args)
    main(args)

    queue = plain.group_by_worker(plain.file_examples(data_dir))[0]
    holdout = plain.holdout(plain.file_examples(data_dir))
    weights, logs = {}, {"small": [], "full": []}
    for iteration, example in enumerate(plain.take_cyclic(queue, 0, 301)):
        plain.apply_sgd_step(weights, [example], 0.05)
        if iteration and iteration % 20 == 0:
            kind = "full" if iteration in (120, 240, 300) else "small"
            batch = (
                holdout
                if kind == "full"
                else plain.take_cyclic(holdout, 10_000 * len(logs[kind]), 10_000)
            )
            logs[kind].append(
                f"{100 * plain.count_errors(batch, weights) / len(batch)} after {iteration}"
            )
    assert {kind: read_output_lines(out / f"logs/kind={kind}") for kind in logs} == logs
    assert_same_rows(
        collect_tuples(pq.read_table(out / "weights", columns=["feature", "weight"])),
        weights.items(),
    )


def test_continued_training_resumes(spark, odd_dir, tmp_path, out, monkeypatch):
    inputs = [
        read_table(spark, odd_dir, name)
        for name in ("sparse_examples", "model_weights")
    ]
    expected = collect_tuples(
        training.continue_training(
            *inputs, 2, OutputPublisher(spark, tmp_path / "whole")
        )
    )
    calls = fail_on_nth_call(monkeypatch, training, "sync_steps", 2)
    with pytest.raises(Stopped):
        training.continue_training(*inputs, 2, OutputPublisher(spark, out))
    assert_same_rows(
        collect_tuples(
            training.continue_training(*inputs, 2, OutputPublisher(spark, out))
        ),
        expected,
    )
    assert [step_range.start for *_, step_range in calls] == [0, 1, 1]


def test_append_error_log_preserves_existing_lines(spark, out):
    schema = "iteration long, kind string, error_pct double"
    for rows in ([(100, "small", 12.5)], [(100, "small", 12.5), (100, "small", 9.0)]):
        append_error_log(spark.createDataFrame(rows, schema), str(out))
    assert read_output_lines(out / "kind=small") == ["12.5 after 100", "9.0 after 100"]


def test_error_log_preserves_append_order(spark, out):
    for iteration in range(7):
        curve = spark.range(1).selectExpr(
            f"{iteration}L AS iteration", "'full' AS kind", "1D AS error_pct"
        )
        append_error_log(curve, str(out))
    assert read_output_lines(out / "kind=full") == [
        f"1.0 after {iteration}" for iteration in range(7)
    ]


def test_stored_trace_is_reported_and_invalid_blocks_are_quarantined(spark, out):
    rows = [(0, 0, [1.0, 2.0, 3.0, 4.0]), (0, 1, None), (1, 0, [1.0])]
    report_stored_trace(
        spark.createDataFrame(rows, SCHEMAS["matrix_blocks"]),
        2,
        OutputPublisher(spark, out),
    )
    assert read_output_lines(out / "report") == ["RESULT: trace = 29.0"]
    assert_same_rows(collect_tuples(pq.read_table(out / "quarantine/blocks")), rows[1:])


def test_cli_lists_and_runs_queries(spark, odd_dir, out, capsys):
    main(["list"])
    assert "\nmutual_links: " in capsys.readouterr().out
    main(["query", "graph_health_report", odd_dir, "--output-path", str(out)])
    assert pq.read_table(out / "graph_health_report").num_rows == 1


def test_commands_have_readers_for_all_dataframe_parameters():
    for command in COMMANDS.values():
        parameters = inspect.signature(command.job).parameters
        assert set(command.readers) == {
            name for name, p in parameters.items() if p.annotation is DataFrame
        }


def test_streaming_command_processes_only_new_files(spark, tmp_path, store):
    for day, line in enumerate(["1 2", "1\t3"]):
        write_text(tmp_path / f"incoming/day{day}.txt", line)
        main(["stream-degrees", f"{tmp_path}/incoming", store.folder.path])
    assert sorted(collect_tuples(store.read(DEGREES))) == [
        (1, 2, 0),
        (2, 0, 1),
        (3, 0, 1),
    ]
