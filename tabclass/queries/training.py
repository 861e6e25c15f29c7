"""Queries that train decision trees on the labelled contacts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabclass.campaign import CATEGORICAL, FEATURES, ROLES
from tabclass.operators.encoding import Encoder
from tabclass.plans import training
from tabclass.plans.scoring import score_records
from tabclass.plans.training import DEFAULT_SETTINGS, FitResult, Settings
from tabclass.queries.inputs import read_complete_contacts, load_latest_tree
from tabclass.schema import Roles
from tabclass.sources.tables import read_table
from tabclass.storage.scratch import resolve_output_path
from tabclass.trees.classifier import Classifier
from tabclass.trees.explain import gain_importance
from tabclass.trees.growth import NO_LIMITS, Limits
from tabclass.trees.model import Trees

_NODE_OUTPUT_COLUMNS = (
    "node_path",
    "feature",
    "category",
    "threshold",
    "n",
    "node_class AS predicted",
)


def train_and_evaluate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main pipeline: encode features, hold out 20%, fit a tree and report holdout metrics."""
    contacts_df = read_table(spark, data_dir, "contacts")
    version = training.train_and_evaluate(
        contacts_df, ROLES, resolve_output_path(spark, output)
    )
    return version.read("class_report")


def train_and_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit on the training set, then score every complete contact."""
    contacts_df = read_table(spark, data_dir, "contacts")
    return training.train_and_score(
        contacts_df, ROLES, resolve_output_path(spark, output)
    ).read("predictions")


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted class of every contact in the holdout set."""
    return _fit_on_contacts(spark, data_dir).predict_holdout()


def predict_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree and score the first complete contact as a sanity check."""
    return _fit_on_contacts(spark, data_dir).predict_first()


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree with a maximum depth of 30 on the training set and return its nodes."""
    return _fit_on_contacts(spark, data_dir).model.tree.nodes.selectExpr(
        *_NODE_OUTPUT_COLUMNS
    )


def exact_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow a tree until every leaf is pure or cannot be split, and return its nodes."""
    return _fit_on_contacts(
        spark, data_dir, Settings(limits=NO_LIMITS)
    ).model.tree.nodes.selectExpr(*_NODE_OUTPUT_COLUMNS)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gain-based importance of each input column in the fitted tree."""
    return gain_importance(_fit_on_contacts(spark, data_dir).model.tree)


def predict_new(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a model and score each request, rejecting those with unseen categories."""
    model = _fit_on_contacts(spark, data_dir).model
    requests_df = read_table(spark, data_dir, "prospects")
    version = score_records(
        model, requests_df, "request_id", resolve_output_path(spark, output), "refuse"
    )
    return version.read("predictions").select("request_id", "status", "predicted")


def reload_and_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload a model, then score requests, including those with unseen categories."""
    output = resolve_output_path(spark, output)
    _fit_on_contacts(spark, data_dir).model.save(f"{output}/model")

    model = Classifier.load(spark, f"{output}/model")
    requests_df = read_table(spark, data_dir, "prospects")
    version = score_records(
        model, requests_df, "request_id", f"{output}/scores", "ignore"
    )
    scored_df = version.read("predictions").filter("status = 'scored'")
    return scored_df.select("request_id", "n_unseen", "predicted")


def train_other_label(
    spark: SparkSession,
    data_dir: str,
    label: str = "job",
    categorical: Sequence[str] = CATEGORICAL,
    max_depth: int = 8,
) -> DataFrame:
    """Train with one of the features as the label and return the holdout predictions."""
    roles = Roles.assign(
        FEATURES, label, [name for name in categorical if name != label]
    )
    settings = Settings(limits=replace(DEFAULT_SETTINGS.limits, max_depth=max_depth))
    return training.fit_on_split(
        read_complete_contacts(spark, data_dir), roles, settings
    ).predict_holdout()


def tree_per_branch(
    spark: SparkSession, data_dir: str, max_depth: int = 3
) -> DataFrame:
    """Fit one shallow tree per branch, using exact splits on all of that branch's complete contacts."""
    contacts_df = read_complete_contacts(spark, data_dir).filter(
        "branch_id IS NOT NULL"
    )
    keyed_df = contacts_df.withColumnRenamed("branch_id", "model_id")
    trees = Trees.fit_each(keyed_df, Encoder.fit(contacts_df, ROLES), Limits(max_depth))
    return trees.nodes.selectExpr("model_id AS branch_id", *_NODE_OUTPUT_COLUMNS)


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare a newly fitted tree with the latest saved one on the holdout set and publish the better."""
    contacts_df = read_table(spark, data_dir, "contacts")
    saved_tree = load_latest_tree(spark, data_dir)
    return training.retrain_and_promote(
        contacts_df, saved_tree, resolve_output_path(spark, output)
    ).read("decision")


def _fit_on_contacts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> FitResult:
    return training.fit_on_split(
        read_table(spark, data_dir, "contacts"), ROLES, settings
    )
