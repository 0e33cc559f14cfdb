"""Reference SQL for validating named queries against DuckDB on small datasets.

A query's SQL is in ``sql/<query name>.sql`` next to its module. It references the data directory's
tables by name, along with the shared views in this package's ``sql`` directory. The statements
prioritize obvious correctness over performance and share no logic with the Spark code.
"""

import re
from collections.abc import Callable
from importlib import resources
from string import Template

_PLACED_PREFIX = "placed_"


def get_query_sql(query: Callable) -> str | None:
    """Return a named query's self-contained SQL, or None if it has no exact expected result."""
    package = query.__module__.rpartition(".")[0]
    statement = _read_sql(package, query.__name__) if package else None
    return None if statement is None else with_shared_views(statement)


def with_shared_views(statement: str) -> str:
    """Prepend a CTE for each shared view the statement depends on."""
    views = _resolve_shared_views(statement)
    ctes = ",\n".join(f"{name} AS (\n{view_sql})" for name, view_sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if views else statement


def _resolve_shared_views(statement: str) -> dict[str, str]:
    """Recursively resolve the shared views a statement references, in dependency order."""
    views = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        if name.startswith(_PLACED_PREFIX):
            source = name.removeprefix(_PLACED_PREFIX)
            view_sql = Template(_read_sql(__package__, "placement")).substitute(
                source=source
            )
        else:
            view_sql = _read_sql(__package__, name)
        if view_sql is not None:
            views |= _resolve_shared_views(view_sql) | {name: view_sql}
    return views


def _read_sql(package: str, name: str) -> str | None:
    file = resources.files(package) / "sql" / f"{name}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None
