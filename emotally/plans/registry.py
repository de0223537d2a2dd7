"""Look up built-in queries and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from graphlib import TopologicalSorter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_FOLDER = Path(__file__).parent
_AREAS = (
    "chat",
    "catalogs",
    "rosters",
    "emotes",
    "channels",
    "chatters",
    "estimates",
    "learning",
    "streams",
)
_USES = "-- Uses:"


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the ``queries`` modules, keyed by name."""
    modules = (
        importlib.import_module(f"{__package__}.{area}.queries") for area in _AREAS
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by result name (the file stem)."""
    return {path.stem: path for path in _FOLDER.glob("*/*.sql")}


def expected_sql(name: str) -> str:
    """Build a single DuckDB statement that computes the named result from the raw tables.

    Each SQL file declares its dependencies in a ``-- Uses: a, b`` line. They are included as CTEs.
    """
    files = sql_files()
    sql_by_name, deps, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = files[current].read_text(encoding="utf-8").strip()
        header = sql_by_name[current].partition(_USES)[2].partition("\n")[0]
        deps[current] = header.replace(",", " ").split()
        pending += [dep for dep in deps[current] if dep not in sql_by_name]
    ctes = [
        f"{cte} AS (\n{sql_by_name[cte]}\n)"
        for cte in TopologicalSorter(deps).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
