"""Strict CSV line parsing with Spark SQL expressions.

Fields are comma-delimited. A field either contains no commas or double quotes, or is enclosed in double
quotes with inner quotes escaped by doubling. Spark's CSV reader silently repairs malformed lines, which
would let truncated exports into the training data.
"""

from __future__ import annotations

from tabclass.functions.sql_text import literal

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE_PATTERN = literal(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
_FIELD_AND_COMMA_PATTERN = literal(rf"({_FIELD_PATTERN}),")
_BYTE_ORDER_MARK = literal("\ufeff")

# Field values that are treated as null.
NULL_MARKERS = ("", "NA")


def split_fields(line: str) -> str:
    """Build an expression that splits a line into an array of unquoted fields, or null if it is malformed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {_LINE_PATTERN} THEN transform(
            regexp_extract_all(concat({line}, ','), {_FIELD_AND_COMMA_PATTERN}, 1),
            field -> IF(startswith(field, '"'),
                        replace(substring(field, 2, length(field) - 2), '""', '"'),
                        field))
        END"""


def strip_byte_order_mark(line: str) -> str:
    return f"IF(startswith({line}, {_BYTE_ORDER_MARK}), substring({line}, 2), {line})"
