"""Column profiling to run before training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, expr

from tabclass.functions.sql_text import (
    array_of,
    cast_to_double,
    cast_to_string,
    quote_identifier,
    stack_columns,
)
from tabclass.functions.validity import not_missing_conditions
from tabclass.operators.encoding import aggregate_by_category
from tabclass.operators.sampling import HoldoutSplit
from tabclass.schema import Roles, require_columns
from tabclass.sources.tables import create_literal_table

# One-hot encoding a column with more distinct values than this is probably a mistake.
HIGH_CARDINALITY_THRESHOLD = 1_000

_SKETCH_RELATIVE_ERROR = 0.01
# Doubles lose integer precision above this value.
_MAX_EXACT_DOUBLE_INT = 2**53


def profile_columns(df: DataFrame, roles: Roles) -> DataFrame:
    """Return the type, role, missing count, exact distinct count and range of each feature and the label."""
    is_present = not_missing_conditions(df, roles.labelled)
    dtypes = dict(df.dtypes)
    role_by_column = {
        **dict.fromkeys(roles.numeric, "numeric"),
        **dict.fromkeys(roles.categorical, "categorical"),
        roles.label: "label",
    }

    def build_value_exprs(name: str) -> str:
        if name not in roles.numeric:
            return f"CAST(NULL AS DOUBLE), IF({is_present[name]}, {cast_to_string(name)}, NULL)"
        may_lose_precision = f"{is_present[name]} AND abs({cast_to_double(name)}) >= {_MAX_EXACT_DOUBLE_INT}"
        return f"IF({is_present[name]}, {cast_to_double(name)}, NULL), IF({may_lose_precision}, {cast_to_string(name)}, NULL)"

    value_exprs = dict(enumerate(map(build_value_exprs, roles.labelled)))
    is_missing = "number IS NULL AND text IS NULL"
    stats_df = (
        df.selectExpr(stack_columns(value_exprs, "column_no", "number, text"))
        .groupBy("column_no", "number", "text")
        .count()
        .groupBy("column_no")
        .agg(
            expr(f"sum(IF({is_missing}, count, 0)) AS n_missing"),
            expr(f"count_if(NOT ({is_missing})) AS n_distinct"),
            expr("min(number) AS min_value"),
            expr("max(number) AS max_value"),
        )
    )
    columns_df = create_literal_table(
        df.sparkSession,
        [
            (i, name, dtypes[name], role_by_column[name])
            for i, name in enumerate(roles.labelled)
        ],
        ["column_no", "column_name", "data_type", "role"],
    )
    profile_df = columns_df.join(stats_df, "column_no", "left").fillna(
        0, ["n_missing", "n_distinct"]
    )
    return profile_df.selectExpr(
        "* EXCEPT (column_no)", "n_distinct = 1 AS is_constant"
    )


def estimate_distinct_counts(
    df: DataFrame,
    columns: Sequence[str],
    cardinality_threshold: int = HIGH_CARDINALITY_THRESHOLD,
) -> DataFrame:
    """Estimate each column's distinct non-null count to about 1%, using fixed-size HyperLogLog sketches."""
    require_columns(df.columns, columns)
    hash_exprs = (
        f"IF({quote_identifier(name)} IS NULL, NULL, xxhash64({quote_identifier(name)}))"
        for name in columns
    )
    estimates_df = (
        df.selectExpr(
            f"posexplode({array_of(hash_exprs, 'BIGINT')}) AS (column_no, hash)"
        )
        .groupBy("column_no")
        .agg(approx_count_distinct("hash", _SKETCH_RELATIVE_ERROR).alias("n_distinct"))
    )
    columns_df = create_literal_table(
        df.sparkSession, list(enumerate(columns)), ["column_no", "column_name"]
    )
    profile_df = columns_df.join(estimates_df, "column_no", "left").fillna(
        0, ["n_distinct"]
    )
    return profile_df.selectExpr(
        "column_name",
        "n_distinct",
        f"n_distinct > {cardinality_threshold:d} AS too_many",
    )


def split_balance(split: HoldoutSplit, columns: Sequence[str]) -> DataFrame:
    """Return the train/test distribution of each value in the given columns."""
    count_exprs = ["count_if(NOT is_test) AS n_train", "count_if(is_test) AS n_test"]
    return aggregate_by_category(split.marked, columns, count_exprs).selectExpr(
        "*", "n_test / (n_train + n_test) AS test_share", "n_train = 0 AS holdout_only"
    )
