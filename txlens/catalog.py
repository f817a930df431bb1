"""Registry of named queries. Each takes a session and a directory of NAME.parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txlens.analytics import queries as analytics
from txlens.detection import queries as detection
from txlens.graph import queries as graph
from txlens.incremental import queries as incremental
from txlens.models import queries as models
from txlens.plans import queries as plans
from txlens.quality import queries as quality
from txlens.sources.tables import InvalidInput
from txlens.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (plans, quality, incremental, streaming, analytics, detection, graph, models)


def named_queries() -> dict[str, Query]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def find_query(name: str) -> Query:
    """Look up a query by name, raising `InvalidInput` if it does not exist."""
    query = named_queries().get(name)
    if query is None:
        raise InvalidInput(f"no query is named {name!r}; `txlens list` shows them all")
    return query
