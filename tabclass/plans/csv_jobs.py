"""Entry points for training and scoring on a folder of CSV files.

Each job is a sequence of steps that publish versioned outputs. A rerun with the same files and settings
skips the completed steps; if either has changed, the dependent steps are recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import SparkSession

from tabclass.functions.sql_text import literal
from tabclass.plans.ingest import parse_csv, write_csv_records
from tabclass.plans.reporting import write_metrics
from tabclass.plans.training import (
    DEFAULT_SETTINGS,
    Settings,
    fit_on_split,
    predict_labelled,
)
from tabclass.schema import Field, Roles, require_columns
from tabclass.sources import csv_files
from tabclass.storage.folders import Folder
from tabclass.storage.versions import Version, Versions
from tabclass.trees.classifier import read_tree
from tabclass.trees.growth import Limits
from tabclass.trees.model import Trees

_LINE_KEY = "_line_key"


@dataclass(frozen=True)
class CsvTrainingResult:
    """The versions published by ``train_from_csv``, each in a subfolder named after its field."""

    records: Version
    model: Version
    results: Version


def train_from_csv(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    fields: Sequence[Field],
    label_col: str,
    categorical_cols: Sequence[str],
    fraction: float = DEFAULT_SETTINGS.fraction,
    seed: int = DEFAULT_SETTINGS.seed,
    limits: Limits = DEFAULT_SETTINGS.limits,
    sparse_matrix: bool = False,
) -> CsvTrainingResult:
    """Load the complete records, fit and save a model, and evaluate it on the holdout set."""
    roles = Roles.assign(
        [field.name for field in fields], label_col, categorical_cols, key=_LINE_KEY
    )
    settings = Settings(fraction, seed, limits)

    records_version = Versions(spark, f"{output_folder}/records").ensure(
        [
            csv_files.compute_folder_fingerprint(spark, input_folder),
            list(map(astuple, fields)),
        ],
        lambda version: write_csv_records(
            version, input_folder, fields, required=roles.labelled
        ),
    )
    # Key rows by relative path and line number, so the split does not depend on the folder's location.
    relative_path_expr = f"substring_index(file, {literal(Folder(spark, input_folder).url_path() + '/')}, -1)"
    records_df = records_version.read("records").selectExpr(
        "*", f"{relative_path_expr} || ':' || line_no AS {_LINE_KEY}"
    )

    def fit_model(version: Version) -> None:
        fit_result = fit_on_split(records_df, roles, settings)
        fit_result.model.write_to(version)
        version.notes.update(
            is_test=fit_result.split.is_test, fields=list(map(asdict, fields))
        )

    model_version = Versions(spark, f"{output_folder}/model").ensure(
        [records_version.folder.name, asdict(roles), asdict(settings)], fit_model
    )

    def evaluate_model(version: Version) -> None:
        test_df = records_df.filter(model_version.notes["is_test"])
        predictions_df = predict_labelled(
            read_tree(model_version), test_df, "file", "line_no"
        ).drop(_LINE_KEY)
        write_metrics(
            version, version.write("predictions", predictions_df), sparse_matrix
        )

    results_version = Versions(spark, f"{output_folder}/results").ensure(
        [model_version.folder.name, sparse_matrix], evaluate_model
    )
    return CsvTrainingResult(records_version, model_version, results_version)


def get_training_fields(model_version: Version) -> list[Field]:
    """Return the CSV schema a model was trained on, or its feature fields if no schema was saved."""
    if "fields" in model_version.notes:
        return [Field(**entry) for entry in model_version.notes["fields"]]
    roles = Roles(**model_version.notes["roles"])
    return [
        Field(name, "double" if name in roles.numeric else "string")
        for name in roles.features
    ]


def score_from_csv(
    spark: SparkSession,
    input_folder: str,
    tree: Trees,
    output_folder: str,
    fields: Sequence[Field],
) -> Version:
    """Score the valid records and publish them as ``predictions``; invalid records go to ``quarantine``.

    Only the tree's features are read; a label or any other column in the files is ignored.
    """
    require_columns((field.name for field in fields), tree.roles.features)
    feature_fields = [field for field in fields if field.name in tree.roles.features]

    def write_predictions(version: Version) -> None:
        parsed_df = parse_csv(
            csv_files.read_text(spark, input_folder),
            feature_fields,
            required=tree.roles.numeric,
        )
        output_cols = [
            *(field.name for field in feature_fields),
            "model_id",
            "node_path",
            "predicted",
            "yes_share",
        ]
        version.write_divided(
            tree.route(parsed_df).withColumnRenamed("node_class", "predicted"),
            predictions=csv_files.accepted_subset(output_cols),
            quarantine=csv_files.REJECTED_SUBSET,
        )

    folder_fingerprint = csv_files.compute_folder_fingerprint(spark, input_folder)
    inputs = [
        folder_fingerprint,
        list(map(astuple, feature_fields)),
        tree.fingerprint(),
    ]
    return Versions(spark, output_folder).ensure(inputs, write_predictions)
