"""Measure feature drift between a model's training data and new records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tabclass.functions.sql_text import cast_to_double, cast_to_string, stack_columns
from tabclass.functions.validity import all_present, require_features
from tabclass.operators.ordering import partition_for_window, add_running_totals
from tabclass.schema import Roles
from tabclass.sources.tables import create_literal_table
from tabclass.storage.scratch import checkpoint


def feature_drift(labelled_df: DataFrame, new_df: DataFrame, roles: Roles) -> DataFrame:
    """Return ``feature, n_labelled, n_new, n_missing, distance`` for every feature.

    Missing values are excluded from the comparison; ``n_missing`` counts them in the new records.
    The distance ranges from 0 to 1: the Kolmogorov-Smirnov statistic for numeric features and the total
    variation distance for categorical ones. Both are exact, and null if either side has no values.
    """
    counts_df = checkpoint(
        _unpivot_features(labelled_df, roles, is_new=False)
        .union(_unpivot_features(new_df, roles, is_new=True))
        .groupBy("feature", "number", "category")
        .agg(expr("count_if(NOT is_new) AS old"), expr("count_if(is_new) AS new"))
    )
    has_value = "number IS NOT NULL OR category IS NOT NULL"
    stats_df = counts_df.groupBy("feature").agg(
        expr(f"sum(IF({has_value}, old, 0))"),
        expr(f"sum(IF({has_value}, new, 0))"),
        expr(f"sum(IF({has_value}, 0, new))"),
        expr("count(number)"),
    )
    stats_by_feature = {feature: stats for feature, *stats in stats_df.collect()}
    stats_rows = [
        (feature, *stats_by_feature.get(feature, (0, 0, 0, 0)))
        for feature in roles.features
    ]
    columns = ["feature", "n_labelled", "n_new", "n_missing", "n_numbers"]
    totals_df = create_literal_table(new_df.sparkSession, stats_rows, columns)

    max_cardinality = max(n_distinct for *_, n_distinct in stats_rows)
    numeric_df = partition_for_window(
        counts_df.filter("number IS NOT NULL"), ["feature"], "number", max_cardinality
    )
    cumulative_df = add_running_totals(
        numeric_df, ["feature"], "number", ["old", "new"]
    )
    abs_diff = "abs(try_divide(old, n_labelled) - try_divide(new, n_new))"
    distances_df = (
        counts_df.filter("category IS NOT NULL")
        .union(
            cumulative_df.select(
                "feature", "number", "category", "old_through", "new_through"
            )
        )
        .join(broadcast(totals_df), "feature")
        .groupBy("feature")
        .agg(
            expr(
                f"IF(count(number) > 0, max({abs_diff}), sum({abs_diff}) / 2) AS distance"
            )
        )
    )
    # Clamp to 1, since floating-point error can push the summed proportions slightly above it.
    return totals_df.join(distances_df, "feature", "left").selectExpr(
        "feature",
        "n_labelled",
        "n_new",
        "n_missing",
        "IF(distance > 1, 1D, distance) AS distance",
    )


def _unpivot_features(df: DataFrame, roles: Roles, is_new: bool) -> DataFrame:
    """Return one row per record and feature, with its ``number`` or ``category`` (both null if missing)."""
    require_features(df, roles)
    value_exprs = {
        name: f"double(NULL), {cast_to_string(name)}" for name in roles.categorical
    }
    for name in roles.numeric:
        value_exprs[name] = (
            f"IF({all_present(df, [name])}, {cast_to_double(name)}, NULL), string(NULL)"
        )
    return df.selectExpr(
        stack_columns(value_exprs, "feature", "number, category"), f"{is_new} AS is_new"
    )
