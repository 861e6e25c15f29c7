"""Univariate feature screening by Gini gain, computed exactly or from quantile sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabclass.functions.sql_text import (
    array_of,
    cast_to_double,
    cast_to_string,
    literal,
    string_array,
)
from tabclass.functions.validity import INFINITY
from tabclass.operators.encoding import Encoder
from tabclass.schema import Roles, require_columns
from tabclass.storage.scratch import checkpoint
from tabclass.trees import splits
from tabclass.trees.examples import encode_examples, decode_splits

# Accuracy for percentile_approx: the relative rank error is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 5_000
# Number of quantile intervals used to approximate each class's distribution. Including the sketch
# error, at most 0.00045 of the rows land on the wrong side of a threshold. That changes a gain by at
# most twice as much, so the selected threshold's gain is within 0.0018 of the optimum.
_DISTRIBUTION_STEPS = 2_000


def best_split_per_slot(df: DataFrame, encoder: Encoder, n_rows: int) -> DataFrame:
    """Return the best split for each slot that has a valid split.

    Output columns: ``slot, feature, category, threshold, gain, n_left``.
    """
    n_numeric = len(encoder.roles.numeric)
    counts = checkpoint(splits.value_counts(encode_examples(df, encoder, "0L AS node")))
    candidates = splits.generate_candidate_splits(
        counts, n_numeric, splits.max_value_counts(counts, n_rows)
    )
    numeric_splits = splits.select_best_splits(
        candidates.filter(f"feature_no < {n_numeric}"), ["node", "feature_no"]
    )
    categorical_splits = candidates.filter(f"feature_no >= {n_numeric}").select(
        numeric_splits.columns
    )
    slot_expr = f"{encoder.slot_of('feature_no', 'value')} AS slot"
    decoded_splits = decode_splits(numeric_splits.union(categorical_splits), encoder)
    return decoded_splits.selectExpr(
        slot_expr, "feature", "category", "threshold", "gain", "n_left"
    )


def compute_quantile_cuts(
    df: DataFrame, numeric_cols: Sequence[str], n_bins: int = 32
) -> DataFrame:
    """Return approximate equal-frequency bin boundaries as ``feature, cut_no, cut_value``."""
    return (
        _sketch_quantiles(df, numeric_cols, n_bins)
        .selectExpr(
            f"{string_array(numeric_cols)}[feature_no] AS feature",
            "posexplode(quantiles)",
        )
        .filter(f"pos BETWEEN 1 AND {n_bins - 1}")
        .selectExpr("feature", "bigint(pos) AS cut_no", "col AS cut_value")
    )


def approximate_best_splits(df: DataFrame, roles: Roles) -> DataFrame:
    """Return a near-optimal split per numeric feature as ``feature, threshold, gain, n_left, n_right``.

    The first pass sketches each class's distribution to select thresholds. The second computes exact
    counts on both sides of each threshold. Shuffle size does not grow with feature cardinality.
    """
    n_numeric = len(roles.numeric)
    label_expr = f"{cast_to_string(roles.label)} AS label"
    sketches = checkpoint(
        _sketch_quantiles(df, roles.numeric, _DISTRIBUTION_STEPS, label_expr)
    )
    max_counts = sketches.count() * (_DISTRIBUTION_STEPS + 1)
    # Quantiles are weighted equally within a class, except that the minimum and maximum get half weight.
    approx_counts = (
        sketches.selectExpr("*", "0L AS node", "posexplode(quantiles) AS (step, value)")
        .groupBy("node", "feature_no", "value", "label")
        .agg(expr(f"sum(n * IF(step IN (0, {_DISTRIBUTION_STEPS}), 1, 2)) AS n"))
    )
    candidates = splits.generate_candidate_splits(approx_counts, n_numeric, max_counts)
    best_splits = splits.select_best_splits(candidates, ["node", "feature_no"]).select(
        "feature_no", "value"
    )
    thresholds = {
        feature_no: literal(value) for feature_no, value in best_splits.collect()
    }

    def binarize_feature(feature_no: int, name: str) -> str:
        threshold = thresholds.get(feature_no, INFINITY)
        return f"IF({cast_to_double(name)} <= {threshold}, {threshold}, {INFINITY})"

    features_expr = array_of(
        (binarize_feature(*feature) for feature in enumerate(roles.numeric)), "DOUBLE"
    )
    exact_counts = splits.value_counts(
        df.selectExpr("0L AS node", label_expr, f"{features_expr} AS features")
    )
    return splits.generate_candidate_splits(
        exact_counts, n_numeric, max_counts
    ).selectExpr(
        f"{string_array(roles.numeric)}[feature_no] AS feature",
        "value AS threshold",
        "gain",
        "n_left",
        "n_right",
    )


def _sketch_quantiles(
    df: DataFrame, numeric_cols: Sequence[str], n_steps: int, *group_exprs: str
) -> DataFrame:
    """Compute the row count ``n`` and approximate ``quantiles`` (min to max) per group and ``feature_no``."""
    require_columns(df.columns, numeric_cols)
    probabilities = array_of(
        (literal(step / n_steps) for step in range(n_steps + 1)), "DOUBLE"
    )
    values_expr = array_of(map(cast_to_double, numeric_cols), "DOUBLE")
    unpivoted_df = df.selectExpr(
        *group_exprs, f"posexplode({values_expr}) AS (feature_no, value)"
    )
    return unpivoted_df.groupBy(unpivoted_df.columns[:-1]).agg(
        expr("count(*) AS n"),
        expr(
            f"percentile_approx(value, {probabilities}, {_SKETCH_ACCURACY}) AS quantiles"
        ),
    )
