"""Feature validation and missing-value predicates. The predicates never evaluate to null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

from tabclass.functions.sql_text import all_of, literal, names_where, quote_identifier
from tabclass.schema import Roles, require_columns

INFINITY = literal(float("inf"))


def require_features(df: DataFrame, roles: Roles) -> None:
    """Raise an error naming the column if a feature is missing or a numeric feature has the wrong type."""
    require_columns(df.columns, roles.features)
    for name in roles.numeric:
        data_type = df.schema[name].dataType
        if not isinstance(data_type, (NumericType, BooleanType)):
            raise TypeError(
                f"the numeric feature {name} has the type {data_type.simpleString()}"
            )


def not_missing_conditions(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Map each column to a predicate that checks its value is not null, NaN or infinite."""
    dtypes = dict(df.dtypes)
    require_columns(dtypes, columns)

    def build_condition(name: str) -> str:
        if dtypes[name] in ("double", "float"):
            # Spark orders NaN above infinity, so one comparison excludes both.
            return f"({quote_identifier(name)} IS NOT NULL AND abs({quote_identifier(name)}) < {INFINITY})"
        return f"({quote_identifier(name)} IS NOT NULL)"

    return {name: build_condition(name) for name in columns}


def all_present(df: DataFrame, columns: Sequence[str]) -> str:
    return all_of(not_missing_conditions(df, columns).values())


def missing_column_names(df: DataFrame, columns: Sequence[str]) -> str:
    """Build an array expression listing the columns that have a missing value in the row."""
    return names_where(
        {
            name: f"NOT {is_present}"
            for name, is_present in not_missing_conditions(df, columns).items()
        }
    )
