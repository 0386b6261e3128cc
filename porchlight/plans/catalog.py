"""Registry of the built-in plans by name, and a loader for their equivalent DuckDB SQL."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from porchlight.plans import (
    audience,
    campaigns,
    deliveries,
    loads,
    monitoring,
    scores,
    steps,
    streams,
    synthetic,
)

_PLAN_MODULES = (
    audience,
    campaigns,
    deliveries,
    loads,
    monitoring,
    scores,
    steps,
    streams,
    synthetic,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _PLAN_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def duckdb_sql(name: str) -> str:
    """Load a query from the ``sql`` directory, expanding each ``{{name}}`` into that subquery.

    The queries reproduce the plans' default runs in DuckDB, and expect a UTC session with views
    named after the tables. They share no code with the plans, and the tests compare their results.
    Nondeterministic columns, such as jittered wait times, are omitted from the queries.
    """
    template = (
        files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{duckdb_sql(match[1])})", template
    )
