"""Training jobs: encode a labelled table, split off a holdout set, fit a tree and generate predictions."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from tabclass.functions.sql_text import (
    cast_to_string,
    quote_identifier,
    quote_identifiers,
)
from tabclass.operators.encoding import Encoder
from tabclass.operators.sampling import (
    DEFAULT_TEST_FRACTION,
    DEFAULT_SEED,
    HoldoutSplit,
    to_exact_fraction,
    hold_out,
)
from tabclass.operators.selection import filter_complete_rows, filter_incomplete_rows
from tabclass.plans.reporting import write_metrics
from tabclass.schema import Roles, require_columns
from tabclass.session import run_concurrently
from tabclass.storage.scratch import checkpoint, materialize
from tabclass.storage.versions import Version, Versions
from tabclass.trees.classifier import Classifier
from tabclass.trees.growth import DEFAULT_LIMITS, Limits
from tabclass.trees.model import Trees

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Settings:
    """Train/test split parameters and tree growth limits."""

    fraction: float = DEFAULT_TEST_FRACTION
    seed: int = DEFAULT_SEED
    limits: Limits = DEFAULT_LIMITS

    def __post_init__(self) -> None:
        to_exact_fraction(self.fraction)


DEFAULT_SETTINGS = Settings()


@dataclass(frozen=True)
class FitResult:
    """A fitted model and the train/test split used to fit it."""

    model: Classifier
    split: HoldoutSplit

    def predict_holdout(self) -> DataFrame:
        """Return the key, ``actual`` and ``predicted`` for every holdout row."""
        return predict_labelled(self.model.tree, self.split.test)

    def predict_all(self) -> DataFrame:
        """Return the key, ``is_test``, ``actual`` and ``predicted`` for every complete row."""
        return predict_labelled(self.model.tree, self.split.marked, "is_test")

    def predict_first(self) -> DataFrame:
        """Return the prediction for the complete row with the lowest key. Only that row is scored."""
        roles = self.model.roles
        labelled_df = self.split.rows.selectExpr(
            quote_identifiers([roles.key, *roles.labelled])
        )
        return predict_labelled(
            self.model.tree,
            materialize(labelled_df.orderBy(quote_identifier(roles.key)).limit(1), 1),
        )


def predict_labelled(trees: Trees, df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Score labelled rows and return the key, ``extra_exprs``, ``actual`` and ``predicted``."""
    roles = trees.roles
    routed_df = trees.route(
        df,
        quote_identifier(roles.key),
        *extra_exprs,
        f"{cast_to_string(roles.label)} AS actual",
    )
    return routed_df.drop("node_path", "yes_share").withColumnRenamed(
        "node_class", "predicted"
    )


def prepare_training_data(
    table: DataFrame, roles: Roles, settings: Settings = DEFAULT_SETTINGS
) -> tuple[Encoder, HoldoutSplit]:
    """Fit the encoder on all complete rows, including the holdout, and split them into train and test sets."""
    require_columns(table.columns, [roles.key])
    complete_df = filter_complete_rows(table, roles)

    def split_by_key() -> HoldoutSplit:
        # The completeness filter reads every column, so run the split's passes on checkpointed keys.
        keys_df = checkpoint(complete_df.selectExpr(quote_identifier(roles.key)))
        return replace(
            hold_out(keys_df, roles.key, settings.fraction, settings.seed),
            rows=complete_df,
        )

    encoder, split = run_concurrently(
        table.sparkSession, lambda: Encoder.fit(complete_df, roles), split_by_key
    )
    return encoder, split


def fit_on_split(
    table: DataFrame, roles: Roles, settings: Settings = DEFAULT_SETTINGS
) -> FitResult:
    """Fit a tree on the training split of the complete rows, without publishing anything."""
    encoder, split = prepare_training_data(table, roles, settings)
    return FitResult(
        Classifier(encoder, Trees.fit(split.train, encoder, settings.limits)), split
    )


def train_and_evaluate(
    table: DataFrame,
    roles: Roles,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    sparse_matrix: bool = False,
) -> Version:
    """Publish a model with its holdout ``predictions``, their metrics and a ``quarantine``."""
    spark = table.sparkSession
    with Versions(spark, output).publish() as version:
        fit_result = _fit_and_quarantine(table, roles, settings, version)

        def evaluate() -> None:
            write_metrics(
                version,
                version.write("predictions", fit_result.predict_holdout()),
                sparse_matrix,
            )

        run_concurrently(spark, lambda: fit_result.model.write_to(version), evaluate)
    return version


def train_and_score(
    table: DataFrame, roles: Roles, output: str, settings: Settings = DEFAULT_SETTINGS
) -> Version:
    """Publish a model with ``predictions`` for all complete rows, and a ``quarantine``.

    The predicted class of the row with the lowest key is recorded in the version notes as ``first_prediction``.
    """
    spark = table.sparkSession
    with Versions(spark, output).publish() as version:
        fit_result = _fit_and_quarantine(table, roles, settings, version)
        predictions, _ = run_concurrently(
            spark,
            lambda: version.write("predictions", fit_result.predict_all()),
            lambda: fit_result.model.write_to(version),
        )
        first_row = predictions.orderBy(quote_identifier(roles.key)).first()
        version.notes["first_prediction"] = first_row.predicted
        log.info(
            "predicted class for %s %s: %s",
            roles.key,
            first_row[roles.key],
            first_row.predicted,
        )
    return version


def retrain_and_promote(
    table: DataFrame,
    saved_tree: Trees,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> Version:
    """Publish a new tree if it outperforms ``saved_tree`` on the holdout set, otherwise the saved tree.

    A ``decision`` table with both scores is published in the same version.
    """
    roles = saved_tree.roles
    fit_result = fit_on_split(table, roles, settings)
    baseline_df = saved_tree.route(fit_result.split.test).withColumnRenamed(
        "node_class", "_saved_class"
    )
    scores = fit_result.model.tree.route(
        baseline_df, "_saved_class", quote_identifier(roles.label)
    ).selectExpr(
        "count(*) AS n_test",
        f"count_if(_saved_class = {cast_to_string(roles.label)}) AS saved_right",
        f"count_if(node_class = {cast_to_string(roles.label)}) AS new_right",
    )
    with Versions(table.sparkSession, output).publish(
        settings=asdict(settings)
    ) as version:
        decision = version.write(
            "decision", scores.selectExpr("*", "new_right > saved_right AS promoted")
        )
        best_model = (
            fit_result.model
            if decision.first().promoted
            else Classifier(fit_result.model.encoder, saved_tree)
        )
        best_model.write_to(version)
    return version


def _fit_and_quarantine(
    table: DataFrame, roles: Roles, settings: Settings, version: Version
) -> FitResult:
    fit_result, _ = run_concurrently(
        table.sparkSession,
        lambda: fit_on_split(table, roles, settings),
        lambda: version.write("quarantine", filter_incomplete_rows(table, roles)),
    )
    version.notes.update(
        settings=asdict(settings),
        n_train=fit_result.split.n_train,
        n_test=fit_result.split.n_test,
    )
    return fit_result
