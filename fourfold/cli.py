"""Command-line interface: `python -m fourfold <command> ...`.

Each command wraps a job function. Parameters without defaults become positional arguments, the rest
become options, and the docstring is used as the help text.
"""

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fourfold.jobs import (
    anagrams,
    examples,
    graph_loading,
    graph_reports,
    matrix,
    ranking,
    training,
    updates,
)
from fourfold.operators.graph.core import drop_incomplete_edges
from fourfold.queries.catalog import all_queries
from fourfold.session import build_session
from fourfold.sources.lines import read_lines, stream_lines
from fourfold.sources.outputs import OutputPublisher, RejectedInputError
from fourfold.sources.records import read_records
from fourfold.sources.store import Store
from fourfold.sources.tables import read_with_table_schema
from fourfold.streaming import anagrams as anagram_streams
from fourfold.streaming import graph as graph_streams
from fourfold.streaming import learning as learning_streams
from fourfold.streaming import matrix as matrix_streams
from fourfold.streaming.batches import run_available_now

Reader = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class JobCommand:
    """A job function and the readers that load its DataFrame parameters from paths."""

    job: Callable
    readers: Mapping[str, Reader] = field(default_factory=dict)

    def declare(self, parser: argparse.ArgumentParser) -> None:
        signature = inspect.signature(self.job)
        for name, parameter in signature.parameters.items():
            param_type = (
                typing.get_args(parameter.annotation) or [parameter.annotation]
            )[0]
            flag = f"--{name.replace('_', '-')}"
            converter = param_type if param_type in (int, float) else str
            if param_type is bool:
                parser.add_argument(flag, action="store_true")
            elif parameter.default is not parameter.empty:
                parser.add_argument(
                    flag,
                    type=converter,
                    default=parameter.default,
                    help="(%(default)s)",
                )
            elif param_type is not SparkSession:
                parser.add_argument(name, type=converter)
            if param_type is OutputPublisher:
                parser.add_argument("--strict", action="store_true")
        if signature.return_annotation is DataStreamWriter:
            parser.add_argument(
                "--follow", action="store_true", help="keep waiting for new files"
            )

    def run(self, spark: SparkSession, cli_args: Mapping[str, Any]) -> None:
        job_kwargs = {}
        for name, parameter in inspect.signature(self.job).parameters.items():
            if parameter.annotation is SparkSession:
                job_kwargs[name] = spark
            elif parameter.annotation is OutputPublisher:
                job_kwargs[name] = OutputPublisher(
                    spark, cli_args[name], cli_args["strict"]
                )
            elif parameter.annotation is Store:
                job_kwargs[name] = Store(spark, cli_args[name])
            elif parameter.annotation is DataFrame:
                job_kwargs[name] = self.readers[name](spark, cli_args[name])
            else:
                job_kwargs[name] = cli_args[name]
        result = self.job(**job_kwargs)
        if cli_args.get("follow"):
            result.start().awaitTermination()
        elif isinstance(result, DataStreamWriter):
            run_available_now(result)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> None:
    """Run a built-in query on a directory of tables, and show or write its result."""
    if name not in all_queries():
        raise SystemExit(f"no query is called {name}; see `fourfold list`")
    result = all_queries()[name](spark, data_dir)
    if output_path is None:
        result.show()
    else:
        OutputPublisher(spark, output_path).write_table(name, result)


def _batch_reader(table_name: str, *optional_columns: str) -> Reader:
    return lambda spark, path: read_with_table_schema(
        spark, path, table_name, optional_columns
    )


def _stream_reader(table_name: str, *optional_columns: str) -> Reader:
    return lambda spark, path: read_with_table_schema(
        spark, path, table_name, optional_columns, streaming=True
    )


def _read_edge_table(spark: SparkSession, path: str) -> DataFrame:
    return drop_incomplete_edges(_batch_reader("graph_edges", "seen_at")(spark, path))


_EXAMPLE_READERS = {"examples": _batch_reader("sparse_examples", "logged_at")}
_UNLABELLED_EXAMPLE_READERS = {
    "examples": _batch_reader("sparse_examples", "logged_at", "shard", "label")
}
_WEIGHT_READERS = {"weights": _batch_reader("model_weights")}
_UPDATE_LOG_READERS = {"log": _batch_reader("weight_updates")}
_EXAMPLE_STREAM_READERS = {"examples": _stream_reader("sparse_examples", "logged_at")}
_TIMESTAMPED_EXAMPLE_STREAM_READERS = {"examples": _stream_reader("sparse_examples")}
_UPDATE_STREAM_READERS = {"log": _stream_reader("weight_updates")}
_EDGE_STREAM_READERS = {"edge_rows": _stream_reader("graph_edges", "seen_at")}
_TIMESTAMPED_EDGE_STREAM_READERS = {"edge_rows": _stream_reader("graph_edges")}

COMMANDS = {
    "anagrams": JobCommand(anagrams.sort_anagrams),
    "index-words": JobCommand(anagrams.merge_into_index, {"texts": read_lines}),
    "pagerank": JobCommand(ranking.rank_edge_list),
    "larger-source-edges": JobCommand(graph_reports.report_larger_source_edges),
    "top-out-degree": JobCommand(graph_reports.report_top_out_degree),
    "neighbor-average": JobCommand(graph_reports.report_neighbor_average),
    "load-links": JobCommand(graph_loading.load_links, {"lines": read_lines}),
    "load-edges": JobCommand(graph_loading.load_edges, {"lines": read_lines}),
    "load-vertices": JobCommand(graph_loading.load_vertices, {"lines": read_lines}),
    "build-graph": JobCommand(
        graph_loading.build_graph,
        {"vertex_lines": read_lines, "edge_lines": read_lines},
    ),
    "store-vertices": JobCommand(
        graph_loading.store_vertices, {"vertices": _batch_reader("graph_vertices")}
    ),
    "merge-vertices": JobCommand(
        graph_loading.merge_vertices, {"lines": _batch_reader("vertex_lines")}
    ),
    "store-ranks": JobCommand(ranking.store_ranks, {"edges": _read_edge_table}),
    "refresh-ranks": JobCommand(ranking.refresh_ranks, {"edge_lines": read_lines}),
    "train-sync": JobCommand(training.train_synchronously),
    "train-async": JobCommand(training.train_asynchronously),
    "train-further": JobCommand(
        training.continue_training, _EXAMPLE_READERS | _WEIGHT_READERS
    ),
    "train-ridge": JobCommand(training.train_ridge, _EXAMPLE_READERS),
    "train-lasso": JobCommand(training.train_lasso, _EXAMPLE_READERS),
    "load-records": JobCommand(examples.load_records, {"records": read_records}),
    "validate": JobCommand(examples.validate, _EXAMPLE_READERS),
    "score": JobCommand(examples.score, _UNLABELLED_EXAMPLE_READERS | _WEIGHT_READERS),
    "store-model": JobCommand(updates.store_model, _WEIGHT_READERS),
    "apply-updates": JobCommand(updates.apply_update_log, _UPDATE_LOG_READERS),
    "replay-training": JobCommand(
        updates.replay_training,
        _EXAMPLE_READERS | _WEIGHT_READERS | _UPDATE_LOG_READERS,
    ),
    "random-trace": JobCommand(matrix.report_random_trace),
    "stored-trace": JobCommand(
        matrix.report_stored_trace, {"rows": _batch_reader("matrix_blocks")}
    ),
    "stream-anagrams": JobCommand(
        anagram_streams.maintain_groups, {"lines": stream_lines}
    ),
    "stream-degrees": JobCommand(
        graph_streams.maintain_degrees, {"lines": stream_lines}
    ),
    "stream-vertices": JobCommand(
        graph_streams.maintain_vertices, {"lines": _stream_reader("vertex_lines")}
    ),
    "stream-daily-edges": JobCommand(
        graph_streams.maintain_daily_edges, _TIMESTAMPED_EDGE_STREAM_READERS
    ),
    "stream-neighbors": JobCommand(
        graph_streams.maintain_neighbor_totals,
        _EDGE_STREAM_READERS | {"vertices": _batch_reader("graph_vertices")},
    ),
    "stream-updates": JobCommand(
        learning_streams.maintain_model, _UPDATE_STREAM_READERS | _WEIGHT_READERS
    ),
    "stream-errors": JobCommand(
        learning_streams.monitor_errors,
        _TIMESTAMPED_EXAMPLE_STREAM_READERS | _WEIGHT_READERS,
    ),
    "stream-training": JobCommand(
        learning_streams.train_online, _EXAMPLE_STREAM_READERS
    ),
    "stream-traces": JobCommand(
        matrix_streams.maintain_contributions, {"rows": _stream_reader("matrix_blocks")}
    ),
    "query": JobCommand(run_query),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fourfold")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.job)
        command.declare(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            )
        )
    subparsers.add_parser("list", help="Describe the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with a non-zero status if the job fails."""
    cli_args = vars(build_parser().parse_args(argv))
    if cli_args["command"] == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        COMMANDS[cli_args["command"]].run(build_session(), cli_args)
    except RejectedInputError as error:
        raise SystemExit(str(error)) from error
