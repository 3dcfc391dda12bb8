"""Registry of predefined queries and the reference SQL for their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from civicline.queries import (
    analyses,
    audits,
    ingest,
    marts,
    models,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (ingest, marts, reports, quality, audits, analyses, streams, models)
_SQL_FOLDER = files("civicline.queries") / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL; estimates and fitted models have none."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def get_query_sql(name: str) -> str:
    """Return a query's reference SQL as a single DuckDB statement over the dataset's tables.

    Run it with the time zone set to UTC. It favors readability over speed and is used to
    cross-check results in tests. SQL files declare dependencies with a `-- uses: a, b` line.
    """
    *dependencies, (_, statement) = _load_sql_with_dependencies(name).items()
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            statements |= _load_sql_with_dependencies(dependency)
    return statements | {name: sql}
