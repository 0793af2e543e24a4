"""Look up predefined queries and their reference SQL by name."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent
# Relations shared by many SQL files, each defined in a file named after it.
_SHARED_RELATIONS_DIR = _PLANS_DIR / "relations"


def get_all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by function name."""
    queries = {}
    for subpackage in (
        entry.name for entry in pkgutil.iter_modules([str(_PLANS_DIR)]) if entry.ispkg
    ):
        module = import_module(f"{__package__}.{subpackage}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the data directory's tables, if any."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_shared_relations(path.read_text()) if path.exists() else None


def with_shared_relations(sql: str) -> str:
    """Make a statement self-contained by adding CTEs for the shared relations it references."""
    relations = {
        path.stem: path.read_text() for path in _SHARED_RELATIONS_DIR.glob("*.sql")
    }
    dependencies: dict[str, str] = {}

    def collect_dependencies(text: str) -> None:
        for name in re.findall(r"\w+", text):
            if name in relations and name not in dependencies:
                collect_dependencies(relations[name])
                dependencies[name] = relations[name]

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text})" for name, text in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
