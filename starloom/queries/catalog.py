"""Look up queries by name for the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from starloom.queries import (
    files,
    lookups,
    orders,
    quality,
    reporting,
    streams,
    validation,
)

Queries = dict[str, Callable[..., DataFrame]]


def all_queries() -> Queries:
    """Return all queries, keyed by function name."""
    modules = (files, validation, quality, lookups, orders, reporting, streams)
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }


def stream_queries() -> Queries:
    """Return the streaming queries, which can persist state in a folder and resume from it."""
    return discover_queries(streams)


def discover_queries(module: ModuleType) -> Queries:
    """Return the public functions defined in `module` that are annotated to return a DataFrame."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
