"""Validate string values and cast them to the declared schema, as the final step of every text source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabclass.functions.number_text import is_number, cast_text
from tabclass.functions.sql_text import (
    literal,
    names_where,
    quote_identifier,
    without_codegen,
)
from tabclass.schema import Field, check_column_conflicts

IS_OK = "status = 'ok'"
# Quarantine tables expose the status column as the rejection reason.
STATUS_TO_REASON = {"status": "reason"}


def cast_and_validate(
    df: DataFrame,
    fields: Sequence[Field],
    cell_exprs: Sequence[str],
    keep: Sequence[str],
    null_markers: Sequence[str] = ("",),
) -> DataFrame:
    """Return the ``keep`` columns, ``status``, ``offending`` and one typed column per field.

    ``cell_exprs`` holds one string-valued SQL expression per field. A row's status is its ``problem``
    column if non-null; otherwise ``bad_number`` if any numeric fields fail to parse (listed in
    ``offending``); otherwise ``ok``. The typed columns are null unless the status is ``ok``.
    """
    check_column_conflicts(
        (field.name for field in fields), [*keep, "status", "offending"]
    )
    not_null_marker = f"NOT IN ({', '.join(map(literal, null_markers))})"
    invalid_number_checks = {
        field.name: f"NOT {is_number(cell, field.data_type)} AND {cell} {not_null_marker}"
        for cell, field in zip(cell_exprs, fields)
        if field.is_number
    }
    offending_expr = f"IF(problem IS NULL, {names_where(invalid_number_checks)}, array()) AS offending"
    is_ok = "problem IS NULL AND size(offending) = 0"
    cast_exprs = (
        f"IF({is_ok} AND {cell} {not_null_marker}, {cast_text(cell, field.data_type)}, NULL) AS {quote_identifier(field.name)}"
        for cell, field in zip(cell_exprs, fields)
    )
    status_expr = without_codegen(f"IF({is_ok}, 'ok', coalesce(problem, 'bad_number'))")
    return df.selectExpr("*", offending_expr).selectExpr(
        *keep, f"{status_expr} AS status", "offending", *cast_exprs
    )
