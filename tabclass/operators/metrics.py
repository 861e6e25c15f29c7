"""Classification metrics.

Predictions are aggregated once by ``confusion_counts``; every metric is derived from that small table.
``by`` lists the columns to group evaluations by, such as the scorer. A group's classes are those that
appear in it as actual or predicted labels, and a metric with a zero denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabclass.functions.sql_text import (
    cast_to_string,
    literal,
    quote_identifiers,
    stack_columns,
)
from tabclass.operators.ordering import partition_for_window, add_running_totals
from tabclass.schema import require_columns
from tabclass.session import get_parallelism

_METRIC_NAMES = ("precision", "recall", "f1")
_HAS_BOTH_LABELS = "actual IS NOT NULL AND predicted IS NOT NULL"


def confusion_counts(
    df: DataFrame,
    actual: str = "actual",
    predicted: str = "predicted",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the row count ``n`` for each group, ``actual`` class and ``predicted`` class."""
    require_columns(df.columns, [*by, actual, predicted])
    label_exprs = (
        f"{cast_to_string(actual)} AS actual",
        f"{cast_to_string(predicted)} AS predicted",
    )
    labels_df = df.selectExpr(*quote_identifiers(by), *label_exprs)
    return _aggregate(labels_df, [*by, "actual", "predicted"], "count(*) AS n")


def accuracy(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, also formatted to two decimals in ``shown``. Pairs with a null are skipped."""
    totals_df = _aggregate(
        counts_df,
        by,
        f"coalesce(sum(n) FILTER (WHERE {_HAS_BOTH_LABELS}), 0) AS n",
        f"coalesce(sum(n) FILTER (WHERE NOT ({_HAS_BOTH_LABELS})), 0) AS n_skipped",
        "coalesce(sum(n) FILTER (WHERE actual = predicted), 0) AS n_right",
    )
    # format_number rounds the double's exact binary value, so 0.175 is formatted as 0.17.
    accuracy_expr = "try_divide(n_right, n)"
    return totals_df.selectExpr(
        "*",
        f"{accuracy_expr} AS accuracy",
        f"format_number({accuracy_expr}, 2) AS shown",
    )


def class_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``label, precision, recall, f1, support`` for each class."""
    return _per_class_metrics(counts_df, by).selectExpr(
        *quote_identifiers(by), "label", *_METRIC_NAMES, "support"
    )


def report_averages(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the class report's summary rows by ``kind``: accuracy, macro average and weighted average."""
    averages_df = _aggregate(
        _per_class_metrics(counts_df, by),
        by,
        "sum(support) AS support",
        "sum(hits) / sum(support) AS accuracy",
        *(f"avg({metric}) AS macro_{metric}" for metric in _METRIC_NAMES),
        *(
            f"sum({metric} * support) / sum(support) AS weighted_{metric}"
            for metric in ("precision", "f1")
        ),
    )
    columns_by_kind = {
        "accuracy": "accuracy, accuracy, accuracy",
        "macro avg": "macro_precision, macro_recall, macro_f1",
        "weighted avg": "weighted_precision, accuracy, weighted_f1",
    }
    return averages_df.filter("support > 0").selectExpr(
        *quote_identifiers(by),
        stack_columns(columns_by_kind, "kind", ", ".join(_METRIC_NAMES)),
        "support",
    )


def full_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Union the per-class rows (kind ``class``) with the averages, which get an empty label."""
    per_class_df = class_report(counts_df, by).selectExpr(
        *quote_identifiers(by), "'class' AS kind", "label", *_METRIC_NAMES, "support"
    )
    return per_class_df.unionByName(
        report_averages(counts_df, by).selectExpr("*", "'' AS label")
    )


def summary_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n``, ``accuracy`` and ``macro_f1`` for each group."""
    return _aggregate(
        _per_class_metrics(counts_df, by),
        by,
        "sum(support) AS n",
        "sum(hits) / sum(support) AS accuracy",
        "avg(f1) AS macro_f1",
    )


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the dense confusion matrix as ``actual, predicted, n``. ``confusion_counts`` is the sparse form."""
    cells_df = counts_df.filter(_HAS_BOTH_LABELS).selectExpr(
        *quote_identifiers(by), "actual", "predicted", "n"
    )
    group_expr = f"struct({', '.join([*quote_identifiers(by), '0'])}) AS _group"
    classes_df = (
        cells_df.selectExpr(group_expr, "explode(array(actual, predicted)) AS label")
        .distinct()
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY _group ORDER BY label) AS class_no",
            "count(*) OVER (PARTITION BY _group) AS n_classes",
        )
    )
    # Repartition by class before exploding, so the zero cells of a large matrix are generated in parallel.
    grid_df = classes_df.repartition(
        get_parallelism(counts_df.sparkSession), "_group", "label"
    ).selectExpr(
        "_group", "label AS actual", "explode(sequence(1, int(n_classes))) AS class_no"
    )
    predicted_labels_df = classes_df.selectExpr(
        "_group", "class_no", "label AS predicted"
    )
    zeros_df = grid_df.join(predicted_labels_df, ["_group", "class_no"]).selectExpr(
        *(f"_group.{name}" for name in quote_identifiers(by)),
        "actual",
        "predicted",
        "0L",
    )
    return _aggregate(
        cells_df.union(zeros_df), [*by, "actual", "predicted"], "sum(n) AS n"
    )


def accuracy_interval(
    counts_df: DataFrame, by: Sequence[str] = (), confidence: float = 0.95
) -> DataFrame:
    """Return accuracy's bootstrap confidence interval as ``n, accuracy, low, high``, without resampling.

    The number of correct predictions in a resample is binomially distributed. Its quantiles are
    approximated with the Cornish-Fisher expansion, which is accurate to within one prediction.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"the confidence must lie between 0 and 1, not {confidence}")
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    centre_expr = f"n_right + IF(n_right IN (0, n), 0, {literal((z * z - 1) / 6)} * (1 - 2 * accuracy))"
    margin_expr = f"{literal(z)} * sqrt(n_right * (1 - accuracy))"
    return (
        accuracy(counts_df, by)
        .filter("n > 0")
        .selectExpr(
            *quote_identifiers(by),
            "n",
            "accuracy",
            f"greatest(0, least(n_right, rint({centre_expr} - {margin_expr}))) / n AS low",
            f"least(n, greatest(n_right, rint({centre_expr} + {margin_expr}))) / n AS high",
        )
    )


def cutoff_curve(
    df: DataFrame, score_expr: str, is_positive: str, max_scores: int
) -> DataFrame:
    """Compute precision, recall and false positive rate with each distinct score as an inclusive ``cutoff``.

    ``is_positive`` is a SQL condition, and ``max_scores`` is an upper bound on the number of distinct scores.
    """
    scored_df = df.selectExpr(f"{score_expr} AS cutoff", f"{is_positive} AS is_hit")
    counts_df = _aggregate(
        scored_df, ["cutoff"], "count(*) AS n", "count_if(is_hit) AS hits"
    )
    return (
        add_running_totals(
            partition_for_window(counts_df, [], "cutoff", max_scores),
            [],
            "cutoff",
            ["n", "hits"],
        )
        .selectExpr(
            "*",
            "n_total - n_through + n AS n_selected",
            "hits_total - hits_through + hits AS n_hits",
        )
        .selectExpr(
            "cutoff",
            "n_selected",
            "n_hits",
            f"{_safe_divide('n_hits', 'n_selected')} AS precision",
            f"{_safe_divide('n_hits', 'hits_total')} AS recall",
            f"{_safe_divide('n_selected - n_hits', 'n_total - hits_total')} AS false_positive_rate",
        )
    )


def _per_class_metrics(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class metrics, unpivoting each count to its actual and predicted class to avoid a join."""
    unpivoted_df = counts_df.filter(_HAS_BOTH_LABELS).selectExpr(
        *quote_identifiers(by),
        """stack(2, actual, n, 0L, IF(actual = predicted, n, 0L),
                    predicted, 0L, n, 0L) AS (label, support, guesses, hits)""",
    )
    sum_exprs = (f"sum({name}) AS {name}" for name in ("support", "guesses", "hits"))
    return _aggregate(unpivoted_df, [*by, "label"], *sum_exprs).selectExpr(
        "*",
        f"{_safe_divide('hits', 'guesses')} AS precision",
        f"{_safe_divide('hits', 'support')} AS recall",
        f"{_safe_divide('2 * hits', 'guesses + support')} AS f1",
    )


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _aggregate(df: DataFrame, by: Sequence[str], *agg_exprs: str) -> DataFrame:
    return df.groupBy(*quote_identifiers(by)).agg(*map(expr, agg_exprs))
