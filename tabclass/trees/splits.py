"""The exact search for Gini splits, as aggregations and windows.

Rows are first reduced to counts per node, feature, value and class. Gini gain depends on the classes
only through each side's sum of squared class counts, and those sums can be accumulated value by
value. The plan is therefore the same for two classes as for thousands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tabclass.functions.sql_text import explode_with_index
from tabclass.operators import ordering
from tabclass.operators.encoding import UNSEEN_INDEX

# Gains that differ by no more than this are equal.
TIE_TOLERANCE = 1e-12

_SEARCH = ("node", "feature_no")


def unpivot_features(examples: DataFrame) -> DataFrame:
    """One row of ``node, label, feature_no, value`` per example and feature."""
    return examples.selectExpr(
        "node", "label", explode_with_index("features", "feature_no", "value")
    )


def value_counts(examples: DataFrame) -> DataFrame:
    """Count the examples, as ``n``, by ``node, feature_no, value, label``; or add up such partial counts."""
    cells = (
        unpivot_features(examples).withColumn("n", lit(1))
        if "features" in examples.columns
        else examples
    )
    return cells.groupBy(*_SEARCH, "value", "label").agg(expr("sum(n) AS n"))


def max_value_counts(stored_counts: DataFrame, n_rows: int) -> int:
    """A bound on the counts that one feature of one node has. Small tables need no job to tell."""
    if n_rows <= ordering.WINDOW_ROWS:
        return n_rows
    return stored_counts.groupBy(*_SEARCH).count().agg(F.max("count")).first()[0]


def generate_candidate_splits(
    counts: DataFrame, n_numeric: int, max_counts: int
) -> DataFrame:
    """Every test that divides a node: ``node, feature_no, value, next_value, gain, n_left, n_right``.

    A numeric feature sends the rows up to ``value`` left. A categorical one sends the rows with the
    category ``value`` right.
    """
    is_numeric = f"feature_no < {n_numeric}"
    arranged = ordering.partition_for_window(counts, _SEARCH, "value", max_counts)

    # Decimals keep the squares exact: they outgrow a bigint at three billion rows, and differences
    # of doubles would lose the small side of a lopsided split.
    n = "CAST(n AS DECIMAL(18, 0))"
    square_step = f"{n} * IF({is_numeric}, 2 * n_through - n, n)"
    steps = (
        ordering.add_running_totals(arranged, [*_SEARCH, "label"], "value", ["n"])
        .groupBy(*ordering.window_partition_columns(arranged, _SEARCH), "value")
        .agg(
            expr("sum(n) AS n"),
            expr(f"sum({square_step}) AS square"),
            expr(f"sum({n} * n_total) AS product"),
        )
    )

    # With s and t for a class's rows on the side and in the node, ``square`` sums s * s and
    # ``product`` sums s * t. The other side's sum of (t - s) * (t - s) follows from them.
    amounts = ["n", "square", "product"]
    side = {name: f"IF({is_numeric}, {name}_through, {name})" for name in amounts}
    rest_square = f"product_total - 2 * {side['product']} + {side['square']}"
    gain = f"""(double({side["square"]}) / {side["n"]}
                + double({rest_square}) / (n_total - {side["n"]})
                - double(product_total) / n_total) / n_total"""
    n_left = f"IF({is_numeric}, n_through, n_total - n)"
    return (
        ordering.add_running_totals(steps, _SEARCH, "value", amounts)
        .filter(f"{side['n']} < n_total AND ({is_numeric} OR value != {UNSEEN_INDEX})")
        .selectExpr(
            *ordering.window_partition_columns(arranged, _SEARCH),
            "value",
            "next_value",
            f"greatest({gain}, 0D) AS gain",
            f"{n_left} AS n_left",
            f"n_total - {n_left} AS n_right",
        )
    )


def select_best_splits(
    candidates: DataFrame, per: Sequence[str] = ("node",)
) -> DataFrame:
    """Each group's first candidate, by feature and value, whose gain ties with the largest."""
    # Only a candidate that beats all earlier ones of its feature can be the first of a tie. This
    # leaves a handful per feature even when every gain is the same.
    nearby = f"PARTITION BY {', '.join(ordering.window_partition_columns(candidates, _SEARCH))} ORDER BY value"
    frame = f"{nearby} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    shortlist = candidates.selectExpr(
        "*",
        f"""gain > coalesce(max(gain) OVER ({frame} 1 PRECEDING), -1D)
            AND gain >= max(gain) OVER ({frame} UNBOUNDED FOLLOWING) - {TIE_TOLERANCE}D AS _listed""",
    ).filter("_listed")

    group = f"PARTITION BY {', '.join(per)}"
    return (
        shortlist.selectExpr(
            "*", f"gain >= max(gain) OVER ({group}) - {TIE_TOLERANCE}D AS _tied"
        )
        .filter("_tied")
        .selectExpr(
            "*", f"row_number() OVER ({group} ORDER BY feature_no, value) AS _place"
        )
        .filter("_place = 1")
        .drop("_listed", "_tied", "_place", "stripe")
    )
