"""Model validation: baselines, cross-validation, depth sweeps, learning curves, ablations and backtests.

Jobs that need several trees tag each training row with the ``model_id`` of every tree it is used to
train. All trees are then fitted and scored together rather than in sequential jobs.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from tabclass.functions.sql_text import (
    array_of,
    cast_to_string,
    literal,
    quote_identifier,
)
from tabclass.operators import metrics
from tabclass.operators.encoding import Encoder
from tabclass.operators.sampling import assign_folds, hold_out
from tabclass.operators.selection import filter_complete_rows
from tabclass.plans.training import (
    DEFAULT_SETTINGS,
    Settings,
    fit_on_split,
    predict_labelled,
    prepare_training_data,
)
from tabclass.schema import Roles, require_columns
from tabclass.session import run_concurrently
from tabclass.sources.tables import create_literal_table
from tabclass.storage.scratch import checkpoint
from tabclass.storage.versions import Version, Versions
from tabclass.trees.comparison import accuracy_by_depth
from tabclass.trees.model import Trees


def majority_baseline(
    table: DataFrame, roles: Roles, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return holdout metrics for a baseline that always predicts the majority training class."""
    split = hold_out(
        filter_complete_rows(table, roles), roles.key, settings.fraction, settings.seed
    )
    by_class = split.marked.groupBy(expr(f"{cast_to_string(roles.label)} AS actual"))
    class_counts = checkpoint(
        by_class.agg(
            expr("count_if(NOT is_test) AS n_train"), expr("count_if(is_test) AS n")
        )
    )
    majority_class = literal(
        class_counts.orderBy(desc("n_train"), "actual").first().actual
    )
    counts = class_counts.filter("n > 0").selectExpr(
        "actual", f"{majority_class} AS predicted", "n"
    )
    return metrics.summary_metrics(counts).selectExpr(
        f"{majority_class} AS majority_class",
        f"{literal(split.n_train)} AS n_train",
        "n AS n_test",
        "accuracy",
        "macro_f1",
    )


def cross_validate(
    table: DataFrame,
    roles: Roles,
    output: str,
    n_folds: int = 5,
    settings: Settings = DEFAULT_SETTINGS,
) -> Version:
    """Run k-fold cross-validation, scoring each row with the tree trained on the other folds.

    Publishes the out-of-fold ``predictions``, per-fold ``accuracy`` and a ``summary`` across folds.
    """
    spark = table.sparkSession
    complete_df = filter_complete_rows(table, roles)
    encoder, folds_df = run_concurrently(
        spark,
        lambda: Encoder.fit(complete_df, roles),
        lambda: assign_folds(complete_df, roles.key, n_folds, settings.seed),
    )
    train_df = _with_model_ids(
        folds_df, f"array_remove(sequence(0L, {n_folds - 1}L), fold)"
    )
    trees = Trees.fit_each(train_df, encoder, settings.limits)
    predictions = predict_labelled(
        trees, folds_df.withColumn("model_id", col("fold")), "fold"
    )

    with Versions(spark, output).publish() as version:
        counts = metrics.confusion_counts(
            version.write("predictions", predictions), by=["fold"]
        )
        fold_accuracy = version.write("accuracy", metrics.accuracy(counts, ["fold"]))
        statistics = ("mean", "stddev", "min", "max")
        version.write(
            "summary",
            fold_accuracy.selectExpr(
                *(f"{s}(accuracy) AS {s}_accuracy" for s in statistics)
            ),
        )
    return version


def depth_sweep(
    table: DataFrame,
    roles: Roles,
    depths: Sequence[int],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return training and holdout accuracy for each maximum depth, using a single fit."""
    limits = replace(settings.limits, max_depth=max(depths))
    fit_result = fit_on_split(table, roles, replace(settings, limits=limits))
    n_train = literal(fit_result.split.n_train)
    n_test = literal(fit_result.split.n_test)
    return accuracy_by_depth(
        fit_result.model.tree, fit_result.split.test, sorted(set(depths))
    ).selectExpr(
        "max_depth",
        f"{n_train} AS n_train",
        f"{n_test} AS n_test",
        "n_leaves",
        f"train_right / {n_train} AS train_accuracy",
        f"test_right / {n_test} AS test_accuracy",
        "row_number() OVER (ORDER BY test_right DESC, max_depth) = 1 AS is_best",
    )


def learning_curve(
    table: DataFrame,
    roles: Roles,
    percents: Sequence[int],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the holdout accuracy of trees fitted on nested training subsets of increasing size."""
    percents = sorted(set(percents))
    if not (percents and 0 < percents[0] and percents[-1] <= 100):
        raise ValueError(f"percentages from 1 to 100 are needed, not {percents}")
    encoder, split = prepare_training_data(table, roles, settings)
    train_sizes = [
        math.ceil(Fraction(percent * split.n_train, 100)) for percent in percents
    ]
    subset_conditions = split.order.among_first(
        [split.n_test + size for size in train_sizes]
    )
    first_model_cases = " ".join(
        f"WHEN {condition} THEN {model_id}L"
        for model_id, condition in enumerate(subset_conditions)
    )
    last_model_id = literal(len(train_sizes) - 1)

    train_df = _with_model_ids(
        split.train, f"sequence(CASE {first_model_cases} END, {last_model_id})"
    )
    trees = Trees.fit_each(train_df, encoder, settings.limits)
    scores = _evaluate_models(
        trees, _explode_by_model(split.test, f"sequence(0L, {last_model_id})")
    )
    return _summarize_models(
        scores, zip(percents, train_sizes), ["train_percent", "n_train"]
    )


def feature_ablation(
    table: DataFrame,
    roles: Roles,
    variants: Mapping[str, Collection[str]],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return holdout accuracy per variant. ``variants`` maps each variant name to the features to drop."""
    require_columns(
        roles.features, (name for dropped in variants.values() for name in dropped)
    )
    encoder, split = prepare_training_data(table, roles, settings)
    model_ids_expr = f"sequence(0L, {len(variants) - 1}L)"
    train_df = _with_model_ids(split.train, model_ids_expr)
    trees = Trees.fit_each(
        train_df, encoder, settings.limits, dict(enumerate(variants.values()))
    )

    slot_counts = {
        variant: encoder.n_slots
        - sum(encoder.widths.get(name, 1) for name in set(dropped))
        for variant, dropped in variants.items()
    }
    scores = _evaluate_models(trees, _explode_by_model(split.test, model_ids_expr))
    return _summarize_models(scores, slot_counts.items(), ["variant", "n_slots"])


def backtest_by_quarter(
    table: DataFrame, roles: Roles, time_col: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each calendar quarter after the first, fit on all earlier rows and test on that quarter.

    The trees share one category encoding. This causes no data leakage, because a tree only splits on
    categories present in its own training rows. Shared bins would leak, so thresholds are always exact.
    """
    require_columns(table.columns, [time_col])
    dated_df = filter_complete_rows(table, roles).filter(
        f"{quote_identifier(time_col)} IS NOT NULL"
    )
    df = dated_df.selectExpr(
        "*",
        f"4L * year({quote_identifier(time_col)}) + quarter({quote_identifier(time_col)}) - 1 AS _quarter",
    )
    encoder, quarter_counts = run_concurrently(
        table.sparkSession,
        lambda: Encoder.fit(df, roles),
        lambda: sorted(df.groupBy("_quarter").count().collect()),
    )
    quarters_expr = array_of(
        (literal(quarter) for quarter, _ in quarter_counts), "BIGINT"
    )
    later_quarters_expr = f"slice({quarters_expr}, int(array_position({quarters_expr}, _quarter)) + 1, {len(quarter_counts)})"
    train_df = _with_model_ids(df, later_quarters_expr)
    trees = Trees.fit_each(train_df, encoder, replace(settings.limits, max_bins=None))

    train_counts = trees.nodes.filter("node_path = 'T'").selectExpr(
        "model_id", "n AS n_train"
    )
    scores = _evaluate_models(trees, df.withColumn("model_id", col("_quarter")))
    quarter_start_expr = "make_date(int(floor(model_id / 4)), int(pmod(model_id, 4)) * 3 + 1, 1) AS quarter_start"
    return train_counts.join(scores, "model_id").selectExpr(
        quarter_start_expr, "n_train", "n_test", "n_right"
    )


def _with_model_ids(df: DataFrame, model_ids_expr: str) -> DataFrame:
    """Add a ``model_id`` array listing the trees each row trains, without duplicating rows."""
    return df.withColumn("model_id", expr(model_ids_expr))


def _explode_by_model(df: DataFrame, model_ids_expr: str) -> DataFrame:
    """Explode each row into one row per ``model_id`` in the array expression."""
    return df.withColumn("model_id", expr(f"explode({model_ids_expr})"))


def _evaluate_models(trees: Trees, test_df: DataFrame) -> DataFrame:
    predictions = predict_labelled(trees, test_df, "model_id")
    return predictions.groupBy("model_id").agg(
        expr("count(*) AS n_test"), expr("count_if(actual = predicted) AS n_right")
    )


def _summarize_models(
    scores: DataFrame, metadata: Iterable[tuple], columns: list[str]
) -> DataFrame:
    """Join each model's ``metadata``, indexed by ``model_id``, with its ``n_test`` and ``accuracy``."""
    rows = [(model_id, *values) for model_id, values in enumerate(metadata)]
    models_df = create_literal_table(scores.sparkSession, rows, ["model_id", *columns])
    return models_df.join(scores, "model_id").selectExpr(
        *columns, "n_test", "n_right / n_test AS accuracy"
    )
