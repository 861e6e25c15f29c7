"""Helpers for rendering identifiers, literals and expressions as Spark SQL strings.

Per-feature expressions are built as SQL strings and parsed in a single call, which is much faster
than composing ``Column`` objects one operator at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

_SAFE_LITERAL_PATTERN = re.compile(r"[\w .:+-]*", re.ASCII)


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def literal(value: str | float | None) -> str:
    """Render a SQL literal that round-trips exactly, regardless of the session's escape settings."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        if _SAFE_LITERAL_PATTERN.fullmatch(value):
            return f"'{value}'"
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    return f"{value:d}L"


def cast_to_string(name: str) -> str:
    return f"CAST({quote_identifier(name)} AS STRING)"


def cast_to_double(name: str) -> str:
    return f"CAST({quote_identifier(name)} AS DOUBLE)"


def array_of(exprs: Iterable[str], element_type: str) -> str:
    """Build an array from expressions of the same type, using ``element_type`` if the array is empty."""
    elements_sql = ", ".join(exprs)
    return (
        f"array({elements_sql})"
        if elements_sql
        else f"CAST(array() AS ARRAY<{element_type}>)"
    )


def string_array(values: Iterable[str]) -> str:
    return array_of(map(literal, values), "STRING")


def all_of(conditions: Iterable[str]) -> str:
    return "(" + (" AND ".join(conditions) or "true") + ")"


def any_of(conditions: Iterable[str]) -> str:
    return "(" + (" OR ".join(conditions) or "false") + ")"


def names_where(conditions: Mapping[str, str]) -> str:
    """Build an array expression listing the names whose condition is true for the row."""
    name_exprs = (
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact({array_of(name_exprs, 'STRING')})"


def stack_columns(
    exprs_by_name: Mapping[str | int, str], name_column: str, value_columns: str
) -> str:
    """Build a ``stack`` call that unpivots each entry into a row: its key, then its comma-separated expressions."""
    rows_sql = ", ".join(
        f"{literal(name)}, {value}" for name, value in exprs_by_name.items()
    )
    return (
        f"stack({len(exprs_by_name)}, {rows_sql}) AS ({name_column}, {value_columns})"
    )


def explode_with_index(array_expr: str, index_column: str, item_column: str) -> str:
    """Explode an array into one row per element, with its index. The array must be non-empty."""
    # With plain posexplode, Spark would evaluate the array a second time to filter out empty arrays.
    return f"posexplode_outer({array_expr}) AS ({index_column}, {item_column})"


def without_codegen(expr: str) -> str:
    """Wrap an expression to exclude its projection from whole-stage codegen without changing its value.

    Spark fuses a stage into one Java method, and the JVM does not JIT-compile methods over 8,000 bytes.
    A very large projection therefore runs several times faster unfused, which the lambda forces.
    """
    return f"transform(array(0), _unused -> {expr})[0]"
