"""Registry of named queries and their SQL definitions."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from offertrail.plans import (
    estimates,
    events,
    funnel,
    interviews,
    quality,
    stored,
    streams,
    trends,
    upkeep,
    verification,
)

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    funnel,
    trends,
    interviews,
    quality,
    verification,
    events,
    estimates,
    stored,
    upkeep,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def sql_definition(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of the query with default arguments, or None if absent."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return sql_file.read_text() if sql_file.is_file() else None
