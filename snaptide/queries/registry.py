"""Registry for looking up queries and their SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    queries = {}
    for path in sorted(_QUERIES_DIR.glob("*/[a-z]*.py")):
        module = import_module(f"{__package__}.{path.parent.name}.{path.stem}")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = member
    return queries


def has_sql(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return any(_QUERIES_DIR.glob(f"*/{name}.sql"))


def render_sql(name: str) -> str:
    """Render a self-contained DuckDB statement over views named after the datasets.

    A SQL file can include another with ``${name}``. Each include becomes a common table expression (CTE).
    """
    ctes: dict[str, str] = {}

    def resolve_includes(cte_name: str) -> str:
        sql = next(_QUERIES_DIR.glob(f"*/{cte_name}.sql")).read_text(encoding="utf-8")
        for dependency in _INCLUDE_PATTERN.findall(sql):
            if dependency not in ctes:
                ctes[dependency] = resolve_includes(dependency)
        return _INCLUDE_PATTERN.sub(r"\1", sql)

    ctes[name] = resolve_includes(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
