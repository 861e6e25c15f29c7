"""Model validation queries that measure the reliability and sensitivity of holdout accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.campaign import ECONOMY_FEATURES, HISTORY_FEATURES, ROLES
from tabclass.plans import validation
from tabclass.queries import sql_parts as sql
from tabclass.sources.tables import read_table
from tabclass.storage.scratch import resolve_output_path

DEPTHS = (1, 2, 3, 5, 8, 12, 20, 30)
TRAIN_PERCENTS = (10, 25, 50, 100)
# Duration is only known after a call (data leakage), so a model that uses it cannot plan calls.
DROPPED_FEATURES = {
    "all": (),
    "no_duration": ("duration",),
    "no_history": HISTORY_FEATURES,
    "no_economy": ECONOMY_FEATURES,
}


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that always predicts the majority class of the training set."""
    return validation.majority_baseline(read_table(spark, data_dir, "contacts"), ROLES)


MAJORITY_BASELINE_SQL = f"""
WITH {sql.TRAIN_TEST_SPLIT_CTE}, guessed AS (
    SELECT *, (SELECT y FROM split WHERE NOT is_test GROUP BY y ORDER BY count(*) DESC, y LIMIT 1) AS guess
    FROM split
), totals AS (
    SELECT guess AS majority_class,
           count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
           count(*) FILTER (is_test AND y = guess) AS hits,
           count(DISTINCT y) FILTER (is_test AND y != guess) AS other_classes
    FROM guessed GROUP BY guess)
SELECT majority_class, n_train, n_test, hits / n_test AS accuracy,
       2 * hits / (n_test + hits) / (other_classes + 1) AS macro_f1
FROM totals
"""


def cross_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run 5-fold cross-validation and return the out-of-fold prediction for every complete contact."""
    contacts_df = read_table(spark, data_dir, "contacts")
    return validation.cross_validate(
        contacts_df, ROLES, resolve_output_path(spark, output)
    ).read("predictions")


def depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and holdout accuracy by maximum depth, to detect overfitting and tune depth."""
    return validation.depth_sweep(
        read_table(spark, data_dir, "contacts"), ROLES, DEPTHS
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout accuracy by training set size, to show whether more data would help."""
    return validation.learning_curve(
        read_table(spark, data_dir, "contacts"), ROLES, TRAIN_PERCENTS
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout accuracy after dropping the duration, campaign history or economic features."""
    return validation.feature_ablation(
        read_table(spark, data_dir, "contacts"), ROLES, DROPPED_FEATURES
    )


def backtest_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past data and test on the next quarter, since a random split hides temporal drift."""
    return validation.backtest_by_quarter(
        read_table(spark, data_dir, "contacts"), ROLES, "called_at"
    )
