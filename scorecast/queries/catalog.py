"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorecast.queries import (
    columns,
    dumps,
    encodings,
    exploration,
    features,
    models,
    streams,
    titles,
    translations,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    dumps,
    columns,
    encodings,
    translations,
    titles,
    features,
    exploration,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions in the query modules that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def sql_of(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
