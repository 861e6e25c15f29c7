"""Row filters and column projections for training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabclass.functions.sql_text import (
    cast_to_double,
    quote_identifier,
    quote_identifiers,
)
from tabclass.functions.validity import all_present, missing_column_names
from tabclass.schema import Roles, require_columns


def filter_complete_rows(rows: DataFrame, roles: Roles) -> DataFrame:
    """Return the rows that are valid for training: no feature or label is null, NaN or infinite."""
    return rows.filter(all_present(rows, roles.labelled))


def filter_incomplete_rows(rows: DataFrame, roles: Roles) -> DataFrame:
    """Return the rows that ``filter_complete_rows`` drops, listing the invalid columns in ``offending``."""
    rejected_df = rows.filter(f"NOT {all_present(rows, roles.labelled)}")
    return rejected_df.selectExpr(
        "*", f"{missing_column_names(rows, roles.labelled)} AS offending"
    )


def filter_scorable_rows(rows: DataFrame, roles: Roles) -> DataFrame:
    """Return the rows that a tree can score: every numeric feature is a finite number."""
    return rows.filter(all_present(rows, roles.numeric))


def drop_label(rows: DataFrame, roles: Roles) -> DataFrame:
    """Select the key and feature columns, preserving the input column order."""
    require_columns(rows.columns, [roles.key, *roles.labelled])
    return rows.selectExpr(
        quote_identifiers(c for c in rows.columns if c in (roles.key, *roles.features))
    )


def select_label(rows: DataFrame, roles: Roles) -> DataFrame:
    """Select the key and label columns."""
    require_columns(rows.columns, [roles.key, roles.label])
    return rows.selectExpr(quote_identifiers([roles.key, roles.label]))


def numeric_passthrough(rows: DataFrame, roles: Roles) -> DataFrame:
    """Select the key and the numeric features as doubles, without scaling, clipping or imputation."""
    require_columns(rows.columns, [roles.key, *roles.numeric])
    return rows.selectExpr(quote_identifier(roles.key), *_numeric_cast_exprs(roles))


def select_by_role(rows: DataFrame, roles: Roles) -> DataFrame:
    """Select the key, the numeric features as doubles, the categorical features and ``label``."""
    require_columns(rows.columns, [roles.key, *roles.labelled])
    return rows.selectExpr(
        quote_identifier(roles.key),
        *_numeric_cast_exprs(roles),
        *quote_identifiers(roles.categorical),
        f"{quote_identifier(roles.label)} AS label",
    )


def _numeric_cast_exprs(roles: Roles) -> list[str]:
    return [
        f"{cast_to_double(name)} AS {quote_identifier(name)}" for name in roles.numeric
    ]
