"""Train a decision tree on a folder of CSV files, or score such a folder with a saved tree."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tabclass import campaign
from tabclass.plans.csv_jobs import score_from_csv, train_from_csv, get_training_fields
from tabclass.plans.ingest import infer_fields
from tabclass.plans.training import DEFAULT_SETTINGS
from tabclass.schema import Field, MissingColumnError
from tabclass.session import build_session
from tabclass.storage.versions import NoPublishedVersionError, Version, Versions
from tabclass.trees.classifier import read_tree
from tabclass.trees.growth import Limits

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabclass").setLevel(logging.INFO)
    try:
        options.run(build_session(f"tabclass {options.command}"), options)
    except (MissingColumnError, NoPublishedVersionError) as exc:
        raise SystemExit(f"tabclass: {exc}") from exc


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    fields = _fields(spark, options)
    string_cols = [
        field.name
        for field in fields
        if not field.is_number and field.name != options.label
    ]
    run = train_from_csv(
        spark,
        options.input,
        options.output,
        fields,
        options.label,
        string_cols if options.categorical is None else options.categorical,
        options.fraction,
        options.seed,
        Limits(options.max_depth, options.max_bins),
        options.sparse_matrix,
    )
    print(f"Hold-out accuracy: {run.results.read('accuracy').first().shown}")
    run.results.read("class_report").orderBy("label", "kind").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    run.results.read("confusion_matrix").orderBy("actual", "predicted").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    _print_table_paths(run.records, run.model, run.results)


def _run_score_command(spark: SparkSession, options: argparse.Namespace) -> None:
    model = Versions(spark, options.model).current()
    fields = _fields(spark, options) if options.fields else get_training_fields(model)
    version = score_from_csv(
        spark, options.input, read_tree(model), options.output, fields
    )
    version.read("predictions").groupBy("predicted").count().orderBy("predicted").show(
        _MAX_DISPLAY_ROWS
    )
    _print_table_paths(version)


def _locate(spark: SparkSession, options: argparse.Namespace) -> None:
    versions = Versions(spark, options.folder)
    _print_table_paths(versions.current())
    for path in versions.unused_paths():
        print(f"no longer used: {path}")


def _print_table_paths(*versions: Version) -> None:
    for version in versions:
        for name in sorted(version.tables):
            print(f"{name}: {version.folder_of(name).path}")


def _fields(spark: SparkSession, options: argparse.Namespace) -> Sequence[Field]:
    if options.fields == "infer":
        return infer_fields(spark, options.input)
    if options.fields in (None, "campaign"):
        return campaign.FIELDS
    return [
        Field(**entry)
        for entry in json.loads(Path(options.fields).read_text(encoding="utf-8"))
    ]


def _parse_limit(text: str) -> int | None:
    return None if text == "none" else int(text)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", required=True, help="folder of CSV files with header rows"
    )
    common_parser.add_argument(
        "--output", required=True, help="folder in which the results are published"
    )
    common_parser.add_argument(
        "--fields",
        help="'campaign', 'infer', or a JSON file with each column's name, data_type and raw_name"
        " (default: 'campaign' for train, and those of the model for score)",
    )

    parser = argparse.ArgumentParser(prog="tabclass", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    train = subparsers.add_parser(
        "train", parents=[common_parser], help="fit, save and evaluate a tree"
    )
    train.add_argument(
        "--label", default=campaign.ROLES.label, help="column to predict"
    )
    train.add_argument(
        "--categorical",
        nargs="*",
        help="features to encode (default: all text columns)",
    )
    train.add_argument(
        "--fraction",
        type=float,
        default=DEFAULT_SETTINGS.fraction,
        help="share to hold out",
    )
    train.add_argument(
        "--seed", type=int, default=DEFAULT_SETTINGS.seed, help="seed of the split"
    )
    train.add_argument(
        "--max-depth",
        type=_parse_limit,
        default=DEFAULT_SETTINGS.limits.max_depth,
        help="or 'none'",
    )
    train.add_argument(
        "--max-bins",
        type=_parse_limit,
        help="quantiles tried per feature (default: all values)",
    )
    train.add_argument(
        "--sparse-matrix",
        action="store_true",
        help="leave zeros out of the confusion matrix",
    )
    train.set_defaults(run=_train)

    score = subparsers.add_parser(
        "score", parents=[common_parser], help="predict a class for every line"
    )
    score.add_argument(
        "--model", required=True, help="model folder, such as <train output>/model"
    )
    score.set_defaults(run=_run_score_command)

    locate = subparsers.add_parser(
        "locate", help="show where a folder's current tables lie"
    )
    locate.add_argument("folder", help="a folder in which a job has published")
    locate.set_defaults(run=_locate)
    return parser
