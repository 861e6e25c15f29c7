"""Ingestion jobs that parse text into a typed table and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tabclass.functions.number_text import TYPES_BY_RANK
from tabclass.functions.sql_text import string_array
from tabclass.functions.validity import all_present, missing_column_names
from tabclass.schema import Field
from tabclass.sources import csv_files
from tabclass.sources.batches import conform_batches
from tabclass.sources.cells import STATUS_TO_REASON, IS_OK
from tabclass.sources.positional import parse_records
from tabclass.sources.tables import column_types
from tabclass.storage.scratch import scratch_folder
from tabclass.storage.versions import TableSubset, Version, Versions


def load_records(
    records_df: DataFrame, fields: Sequence[Field], output_folder: str
) -> Version:
    """Parse positional records and publish the ``records``, ``column_types`` and ``quarantine`` tables."""
    field_names = [field.name for field in fields]
    with Versions(records_df.sparkSession, output_folder).publish() as version:
        version.write_divided(
            parse_records(records_df, fields),
            records=TableSubset(IS_OK, ["record_id", *field_names]),
            quarantine=TableSubset(
                f"NOT {IS_OK}",
                ["record_id", "cells", "status", "offending"],
                STATUS_TO_REASON,
            ),
        )
        version.write("column_types", column_types(version.read("records")))
    return version


def load_batches(
    batches_df: DataFrame, fields: Sequence[Field], output_folder: str
) -> Version:
    """Publish columnar batches as ``records``, with rejected batches and records in ``quarantine``.

    The quarantine lists a batch's absent fields in ``missing`` and a record's invalid numbers in ``offending``.
    """
    key_cols = ["batch_id", "record_no"]
    with Versions(batches_df.sparkSession, output_folder).publish() as version:
        version.write_divided(
            conform_batches(batches_df, fields),
            records=TableSubset(IS_OK, [*key_cols, *(field.name for field in fields)]),
            quarantine=TableSubset(
                f"NOT {IS_OK}",
                [*key_cols, "status", "missing", "offending"],
                STATUS_TO_REASON,
            ),
        )
    return version


def load_csv(
    spark: SparkSession, input_folder: str, fields: Sequence[Field], output_folder: str
) -> Version:
    """Parse a folder of CSV files and publish the typed ``records`` and ``quarantine`` tables."""
    with Versions(spark, output_folder).publish() as version:
        write_csv_records(version, input_folder, fields)
    return version


def infer_fields(spark: SparkSession, input_folder: str) -> list[Field]:
    """Infer the schema of a CSV folder: the columns common to all headers, each with its widest type."""
    ranked_types_expr = string_array(TYPES_BY_RANK)
    with scratch_folder(spark) as scratch:
        lines_df = csv_files.assign_line_numbers(
            csv_files.read_text(spark, input_folder)
        )
        types_df = (scratch / "types").write(csv_files.infer_types(lines_df))
        columns_df = types_df.groupBy("column_name").agg(
            expr("count(DISTINCT file) AS n_files"),
            expr("min(position) AS position"),
            expr(
                f"max_by(data_type, IF(n_values > 0, array_position({ranked_types_expr}, data_type), 0)) AS widest"
            ),
        )
        common_columns_df = columns_df.filter(
            col("n_files") == types_df.filter("position = 0").count()
        )
        return [
            Field(row.column_name, row.widest)
            for row in common_columns_df.orderBy("position", "column_name").collect()
        ]


def write_csv_records(
    version: Version,
    input_folder: str,
    fields: Sequence[Field],
    required: Sequence[str] = (),
) -> None:
    """Parse a folder of CSV files and write the ``records`` and ``quarantine`` tables to ``version``."""
    version.write_divided(
        parse_csv(
            csv_files.read_text(version.folder.spark, input_folder), fields, required
        ),
        records=csv_files.accepted_subset(field.name for field in fields),
        quarantine=csv_files.REJECTED_SUBSET,
    )


def parse_csv(
    text_df: DataFrame, fields: Sequence[Field], required: Sequence[str] = ()
) -> DataFrame:
    """Parse CSV lines. Otherwise valid rows that lack a ``required`` value get the status ``incomplete``."""
    parsed_df = csv_files.parse_lines(csv_files.assign_line_numbers(text_df), fields)
    is_incomplete = f"{IS_OK} AND NOT {all_present(parsed_df, required)}"
    validation_cols = {
        "status": expr(f"IF({is_incomplete}, 'incomplete', status)"),
        "offending": expr(
            f"IF({is_incomplete}, {missing_column_names(parsed_df, required)}, offending)"
        ),
    }
    return parsed_df.withColumns(validation_cols)
