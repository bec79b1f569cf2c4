"""Reference SQL definitions of the queries, for documentation and for validation on small data with DuckDB.

Each definition is a file named after its query, in the ``sql`` directory next to the query's module. Definitions
use the shared CTEs in this package's ``sql`` directory. Queries that fit a model or sample randomly have none.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

_COMMON_CTE_FILES = ("text_steps.sql", "loan_steps.sql")


def sql_definition(query: Callable) -> str | None:
    """Return the query's equivalent DuckDB statement, if any. It reads from views named after the tables."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return (
        with_common_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_common_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``cohort`` and ``split``, so the statement can reference them."""
    ctes = ",\n".join(
        (files(__package__) / "sql" / name).read_text(encoding="utf-8")
        for name in _COMMON_CTE_FILES
    )
    return f"WITH\n{ctes}SELECT * FROM (\n{statement}\n)"
