"""Discovery and lookup of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries import (
    encodings,
    evaluations,
    forecasts,
    profiles,
    raw_files,
    revisions,
    statistics,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    raw_files,
    profiles,
    statistics,
    encodings,
    revisions,
    streams,
    forecasts,
    evaluations,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def sql_definition(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for ``query``, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
