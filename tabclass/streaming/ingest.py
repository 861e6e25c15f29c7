"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabclass.functions.validity import all_present
from tabclass.plans.ingest import parse_csv
from tabclass.schema import Field
from tabclass.session import cached, run_concurrently
from tabclass.sources import csv_files
from tabclass.sources.cells import IS_OK
from tabclass.storage.loaded_table import IncrementalTable
from tabclass.streaming.feed import StreamHandle, start_foreach_batch

_FILE_STATS_SCHEMA = (
    "file STRING, n_loaded BIGINT, n_rejected BIGINT, n_complete BIGINT"
)


def ingest_csv(
    spark: SparkSession,
    folder: str,
    fields: Sequence[Field],
    output: str,
    every: str | None = None,
) -> StreamHandle:
    """Append each new file's lines to ``<output>/records`` or ``<output>/quarantine``.

    The returned handle reads ``<output>/files``, which holds the data row counts per file. Files
    must be placed in the input folder atomically, for example by moving them there.
    """
    records_table, quarantine_table, stats_table = (
        IncrementalTable(spark, f"{output}/{name}")
        for name in ("records", "quarantine", "files")
    )

    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        # Cache the batch: its size is bounded, and it feeds three separately committed tables.
        with cached(parse_csv(raw_df, fields)) as parsed_df:
            run_concurrently(
                raw_df.sparkSession,
                lambda: records_table.apply(
                    batch_id,
                    csv_files.accepted_subset(field.name for field in fields).of(
                        parsed_df
                    ),
                ),
                lambda: quarantine_table.apply(
                    batch_id, csv_files.REJECTED_SUBSET.of(parsed_df)
                ),
            )
            stats_table.apply(batch_id, _compute_file_stats(parsed_df, fields))

    def read_file_stats() -> DataFrame:
        return (
            spark.createDataFrame([], _FILE_STATS_SCHEMA)
            if stats_table.last_load() is None
            else stats_table.read()
        )

    return StreamHandle(
        start_foreach_batch(
            csv_files.stream_text(spark, folder), process_batch, output, every
        ),
        read_file_stats,
    )


def _compute_file_stats(parsed_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    is_complete = all_present(parsed_df, [field.name for field in fields])
    return parsed_df.groupBy("file").agg(
        expr(f"count_if({IS_OK}) AS n_loaded"),
        expr(f"count_if(line_no > 0 AND {csv_files.IS_REJECTED}) AS n_rejected"),
        expr(f"count_if({is_complete}) AS n_complete"),
    )
