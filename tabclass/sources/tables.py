"""Read Parquet tables stored in a single folder, each as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabclass.functions.sql_text import literal, quote_identifiers

# Process a backlog in micro-batches of bounded size, and pick up files regardless of their age.
STREAM_OPTIONS = {"maxBytesPerTrigger": 64 << 30, "maxFileAge": "36500d"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read the table's existing files, and any added later, as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).options(**STREAM_OPTIONS)
    # Use a glob pattern so that the path can be either a single file or a directory.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], columns: Sequence[str]
) -> DataFrame:
    """Build a small inline table of job metadata, such as column names, to join results to."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(
        f"VALUES {values} AS given({', '.join(quote_identifiers(columns))})"
    )


def column_types(df: DataFrame) -> DataFrame:
    """Return ``position, column_name, data_type`` for each column of ``df``."""
    rows = [(position, *column) for position, column in enumerate(df.dtypes)]
    return create_literal_table(
        df.sparkSession, rows, ["position", "column_name", "data_type"]
    )
