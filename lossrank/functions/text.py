"""Helpers for safely embedding identifiers and literals in SQL strings."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr

_PLAIN_TEXT = re.compile(r"[\w .,:#/<>-]*", re.ASCII)


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> str:
    """Render a Python value as a SQL literal. A float maps to ``double`` and a ``datetime`` to ``timestamp_ntz``."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, int):
        return f"({value}L)"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        # Hex-encode so the SQL parser does not interpret quotes, backslashes or ${variables} in the data.
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    raise TypeError(f"Cannot write a {type(value).__name__} as a SQL constant.")


def is_in(value: str, choices: Iterable[Any]) -> str:
    literals = ", ".join(map(literal, choices))
    return f"({value} IN ({literals}))" if literals else "false"


def array_of(items: Iterable[str], element_type: str) -> str:
    """Build an array expression that keeps its element type even when empty."""
    return f"cast(array({', '.join(items)}) AS array<{element_type}>)"


def number_array(numbers: Iterable[float]) -> str:
    """Build a constant ``array<double>`` that is a single query plan node regardless of its length."""
    return f"from_json('{json.dumps([float(number) for number in numbers])}', 'array<double>')"


def name_at(index: str, names: Iterable[str]) -> str:
    """Look up a name by 0-based index, such as a position from ``posexplode``."""
    return f"get({array_of(map(literal, names), 'string')}, {index})"


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an ``inline`` generator that emits one row per mapping of column names to expressions."""
    structs = (
        f"struct({', '.join(f'{value} AS {name}' for name, value in row.items())})"
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` and ``agg``, e.g. ``agg(*aliased_columns(n_rows="count(*)"))``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def column_map(**expressions: str) -> dict[str, Column]:
    """Build the column mapping for ``withColumns``, which replaces existing columns with the same names."""
    return {name: expr(expression) for name, expression in expressions.items()}
