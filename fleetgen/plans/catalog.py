"""Catalog of named queries and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

TOPICS = (
    "feed",
    "history",
    "reports",
    "dashboard",
    "quality",
    "registry",
    "analytics",
    "learning",
    "streams",
)


def get_topic_queries(topic: str) -> dict[str, Query]:
    module = import_module(f"fleetgen.plans.{topic}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL over the input tables, or None if it has none.

    Shared CTEs, such as ``plant_months``, are defined once in ``definitions/``. Those that the
    statement references are prepended in a ``WITH`` clause.
    """
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    statement = sql_file.read_text(encoding="utf-8")
    dependencies = _resolve_sql_dependencies(statement)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_sql_dependencies(statement: str) -> dict[str, str]:
    """Return a statement's transitive CTE dependencies in topological order."""
    dependencies = {}
    for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statement):
        sql_file = resources.files(__package__) / "definitions" / f"{name}.sql"
        if sql_file.is_file() and name not in dependencies:
            sql = sql_file.read_text(encoding="utf-8")
            dependencies |= _resolve_sql_dependencies(sql) | {name: sql}
    return dependencies
