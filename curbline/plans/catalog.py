"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbline.plans import (
    curation,
    demand,
    estimates,
    lake,
    movement,
    pages,
    quality,
    reports,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        reports,
        lake,
        quality,
        curation,
        pages,
        demand,
        movement,
        streams,
        estimates,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def equivalent_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for the named query, or ``None`` if there is none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
