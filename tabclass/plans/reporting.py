"""Publish predictions together with their evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from tabclass.operators import metrics
from tabclass.session import run_concurrently
from tabclass.storage.scratch import LOCAL_ROWS
from tabclass.storage.versions import Version, Versions


def write_metrics(
    version: Version, predictions: DataFrame, sparse_matrix: bool = False
) -> None:
    """Write ``accuracy``, ``class_report`` and ``confusion_matrix`` with one scan of the predictions.

    The dense matrix has a cell for every pair of classes. For a label with thousands of classes, set
    ``sparse_matrix`` to omit the zero counts.
    """
    observation = Observation()
    counts = version.write(
        "pair_counts",
        metrics.confusion_counts(predictions).observe(observation, count("*")),
    )
    [n_rows] = observation.get.values()
    if n_rows <= LOCAL_ROWS:
        # Coalesce a small table to one partition to avoid further shuffles.
        counts = counts.coalesce(1)
    version.write_all(
        accuracy=metrics.accuracy(counts),
        class_report=metrics.full_report(counts),
        confusion_matrix=(
            counts.dropna() if sparse_matrix else metrics.confusion_matrix(counts)
        ),
    )


def publish_results(
    predictions: DataFrame, output: str, sparse_matrix: bool = False
) -> Version:
    """Publish rows with ``actual`` and ``predicted`` columns as Parquet and CSV, along with their metrics."""
    spark = predictions.sparkSession
    with Versions(spark, output).publish() as version:
        saved_predictions = version.write("predictions", predictions)
        run_concurrently(
            spark,
            lambda: version.write("predictions_csv", saved_predictions, "csv"),
            lambda: write_metrics(version, saved_predictions, sparse_matrix),
        )
    return version
