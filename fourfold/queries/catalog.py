"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fourfold.queries import graph, learning, matrix, primitives, streams, text

Query = Callable[[SparkSession, str], DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a query module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def all_queries() -> dict[str, Query]:
    modules = text, graph, learning, matrix, streams, primitives
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
