"""Strict parsing of numeric strings.

A plain cast also accepts ``7d``, ``NaN`` and hexadecimal floats. This module accepts only decimal
numbers written with ASCII digits, with an optional sign and optional surrounding spaces.
"""

from __future__ import annotations

from tabclass.functions.sql_text import literal
from tabclass.functions.validity import INFINITY

# Up to 18 digits always fit in a bigint. Exports often write integers with a trailing ".0".
_INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_PLAIN_BIGINT_PATTERN = literal(rf"\A *{_INTEGER_PATTERN} *\z")
_BIGINT_PATTERN = literal(rf"\A *{_INTEGER_PATTERN}(?:\.0)? *\z")
_DOUBLE_PATTERN = literal(rf"\A *{_DECIMAL_PATTERN} *\z")

# Candidate types for schema inference, from narrowest to widest.
TYPES_BY_RANK = ("bigint", "double", "string")


def is_number(expr: str, data_type: str) -> str:
    """Build a predicate that checks whether a string parses as ``data_type`` (bigint or finite double)."""
    if data_type == "bigint":
        return f"({expr} RLIKE {_BIGINT_PATTERN})"
    return f"({expr} RLIKE {_DOUBLE_PATTERN} AND abs(try_cast({expr} AS DOUBLE)) < {INFINITY})"


def cast_text(expr: str, data_type: str) -> str:
    """Cast a string expression to ``data_type``. Validate numeric values with ``is_number`` first."""
    if data_type == "bigint":
        return f"try_cast(substring_index({expr}, '.', 1) AS BIGINT)"
    return f"try_cast({expr} AS {data_type})"


def type_rank(expr: str) -> str:
    """Build an expression for the ``TYPES_BY_RANK`` index of the narrowest type that can hold the value."""
    return f"CASE WHEN {expr} RLIKE {_PLAIN_BIGINT_PATTERN} THEN 0 WHEN {is_number(expr, 'double')} THEN 1 ELSE 2 END"
