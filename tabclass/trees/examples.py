"""Encode rows as numeric training examples, and decode splits back to feature names and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabclass.functions.sql_text import string_array
from tabclass.functions.validity import all_present
from tabclass.operators.encoding import UNSEEN_INDEX, Encoder

# An indicator is 0 or 1, so its only threshold is the midpoint.
INDICATOR_THRESHOLD = 0.5


def encode_examples(
    df: DataFrame, encoder: Encoder, *passthrough_exprs: str
) -> DataFrame:
    """Select ``passthrough_exprs``, the class index as ``label``, and the encoder's compact ``features``.

    ``feature_no`` is an index into that array. A row with a missing numeric feature or an unknown class
    fails the job rather than being dropped.
    """
    is_valid = f"{all_present(df, encoder.roles.numeric)} AND _label != {UNSEEN_INDEX}"
    error_expr = (
        "raise_error('a training row lacks a numeric feature or a known class')"
    )
    indexed_df = encoder.index(df, {encoder.roles.label: "_label"})
    return encoder.compact(
        indexed_df, *passthrough_exprs, f"IF({is_valid}, _label, {error_expr}) AS label"
    )


def decode_splits(splits_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``feature``, ``category`` and ``threshold``, derived from ``feature_no, value, next_value``."""
    roles = encoder.roles
    index_exprs = {
        name: f"IF(feature_no = {feature_no}, value, NULL)"
        for feature_no, name in enumerate(roles.categorical, len(roles.numeric))
    }
    return encoder.decode(splits_df, index_exprs, "category").selectExpr(
        "*",
        f"get({string_array(roles.features)}, feature_no) AS feature",
        f"""CASE WHEN feature_no < {len(roles.numeric)} THEN {midpoint("value", "next_value")}
                 WHEN feature_no IS NOT NULL THEN {INDICATOR_THRESHOLD}D END AS threshold""",
    )


def midpoint(low: str, high: str) -> str:
    """Return a SQL expression for the midpoint of two values, or ``low`` if they are adjacent doubles."""
    mid_expr = f"{low} / 2 + {high} / 2"
    return f"IF({mid_expr} < {high}, {mid_expr}, {low})"
