"""Reference SQL definitions of the queries, written in DuckDB's dialect.

Each query is defined in ``sql/NAME.sql`` next to its module. Shared relations, such as
``current_policies``, live in this package's own ``sql`` directory and are prepended as common
table expressions (CTEs). The statements expect each exported table to be registered as a view of
the same name, and the time zone to be UTC. They are written for readability rather than scale; the
tests validate the Spark jobs' output against them.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def load_sql_definition(query: Callable) -> str | None:
    """Return self-contained SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that the statement references."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in _resolve_required_ctes(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def _resolve_required_ctes(statement: str) -> dict[str, str]:
    """Recursively collect the shared CTEs that a statement needs, in dependency order."""
    ctes = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        path = _SHARED_SQL_DIR / f"{name}.sql"
        if path.exists():
            sql = path.read_text(encoding="utf-8")
            ctes |= {**_resolve_required_ctes(sql), name: sql}
    return ctes
