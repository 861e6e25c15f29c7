"""Queries that parse raw text into typed records and profile tables before use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.campaign import COLUMNS, FEATURE_FIELDS, FEATURES, FIELDS, ROLES
from tabclass.operators import profiling
from tabclass.plans.ingest import load_batches, load_records
from tabclass.queries import sql_parts as sql
from tabclass.sources import csv_files
from tabclass.sources.batches import find_missing_fields
from tabclass.sources.tables import read_table
from tabclass.storage.scratch import resolve_output_path
from tabclass.storage.versions import Version


def _union_with_quarantine(load: Version, *key: str) -> DataFrame:
    """Union the loaded records (status ``ok``) with the quarantined ones (rejection reason as status)."""
    quarantined_df = load.read("quarantine").selectExpr(*key, "reason AS status")
    valid_df = load.read("records").selectExpr("*", "'ok' AS status")
    return quarantined_df.unionByName(valid_df, allowMissingColumns=True)


def load_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the schema to the positional records. Return each record's status and, if valid, its values."""
    records = read_table(spark, data_dir, "positional_records")
    return _union_with_quarantine(
        load_records(records, FIELDS, resolve_output_path(spark, output)), "record_id"
    )


LOAD_TABLE_SQL = f"""
WITH named AS (
    SELECT DISTINCT record_id, len(cells) AS n_cells,
           {", ".join(f"nullif(cells[{position}], '') AS {name}" for position, name in enumerate(COLUMNS, 1))}
    FROM positional_records
), checked AS (
    SELECT *, CASE WHEN n_cells IS DISTINCT FROM {len(COLUMNS)} THEN 'bad_length'
                   WHEN {sql.has_invalid_number(FIELDS)} THEN 'bad_number' ELSE 'ok' END AS status
    FROM named)
SELECT record_id, status, {sql.cast_columns(FIELDS, "status = 'ok'")} FROM checked
"""


def conform_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Conform column-oriented batches to the training table's feature schema."""
    batches = read_table(spark, data_dir, "column_batches")
    version = load_batches(batches, FEATURE_FIELDS, resolve_output_path(spark, output))
    return _union_with_quarantine(version, "batch_id", "record_no")


_FEATURE_LISTS = ", ".join(
    f"any_value(cells) FILTER (raw_name = '{field.raw_name}') AS {field.name}"
    for field in FEATURE_FIELDS
)

CONFORM_RECORDS_SQL = f"""
WITH lists AS (
    SELECT batch_id, {_FEATURE_LISTS} FROM column_batches GROUP BY batch_id
), batches AS (
    SELECT *, CASE WHEN {" OR ".join(f"{name} IS NULL" for name in FEATURES)} THEN 'missing_column'
                   WHEN {" OR ".join(f"len({name}) != len(age)" for name in FEATURES)} THEN 'ragged'
              END AS problem
    FROM lists
), named AS (
    SELECT batch_id, record_no, problem,
           {", ".join(f"nullif({name}[record_no + 1], '') AS {name}" for name in FEATURES)}
    FROM (SELECT *, unnest(IF(problem IS NULL, range(len(age)), [-1])) AS record_no FROM batches)
), checked AS (
    SELECT *, coalesce(problem, IF({sql.has_invalid_number(FEATURE_FIELDS)}, 'bad_number', 'ok')) AS status
    FROM named)
SELECT batch_id, record_no, status, {sql.cast_columns(FEATURE_FIELDS, "status = 'ok'")} FROM checked
"""


def missing_batch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features missing from each rejected batch, so that its sender can supply them."""
    return find_missing_fields(
        read_table(spark, data_dir, "column_batches"), FEATURE_FIELDS
    )


MISSING_BATCH_FEATURES_SQL = f"""
SELECT batch_id, unnest({[field.raw_name for field in FEATURE_FIELDS]}) AS raw_name FROM column_batches
EXCEPT SELECT batch_id, raw_name FROM column_batches
"""


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV export from all of its values."""
    table = read_table(spark, data_dir, "csv_lines")
    lines = csv_files.lines_from_table(table, "file_id", "line_no", "line_text")
    return csv_files.infer_types(lines).withColumnRenamed("file", "file_id")


INFER_SCHEMA_SQL = f"""
WITH {sql.CSV_FIELDS_CTE}, cells AS (
    SELECT file_id, unnest(range(len(cells))) AS position, unnest(cells) AS cell
    FROM fields JOIN headers USING (file_id)
    WHERE line_no > 0 AND len(cells) = len(names) AND cells != names
), header_fields AS (
    SELECT file_id, unnest(range(len(names))) AS position, unnest(names) AS column_name FROM headers)
SELECT file_id, position, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and({sql.number("cell", "bigint")} IS NOT NULL AND '.' NOT IN cell) THEN 'bigint'
            WHEN bool_and({sql.number("cell", "double")} IS NOT NULL) THEN 'double'
            ELSE 'string' END AS data_type,
       count(cell) AS n_values
FROM header_fields LEFT JOIN (FROM cells WHERE cell NOT IN ('', 'NA')) USING (file_id, position)
GROUP BY ALL
"""


def inspect_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the training table, flagging constant features or a single-class label."""
    return profiling.profile_columns(read_table(spark, data_dir, "contacts"), ROLES)


INSPECT_COLUMNS_SQL = " UNION ALL ".join(f"""
SELECT '{field.name}' AS column_name, '{field.data_type}' AS data_type,
       '{"numeric" if field.is_number else "label" if field.name == "y" else "categorical"}' AS role,
       count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct,
       {"min(v)" if field.is_number else "NULL"}::DOUBLE AS min_value,
       {"max(v)" if field.is_number else "NULL"}::DOUBLE AS max_value,
       count(DISTINCT v) = 1 AS is_constant
FROM (SELECT IF({f"isfinite({field.name}::DOUBLE)" if field.is_number else "true"}, {field.name}, NULL) AS v
      FROM contacts)""" for field in FIELDS)


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to avoid accidentally one-hot encoding an identifier."""

    def estimate_cardinality(table_name: str, key: str) -> DataFrame:
        table = read_table(spark, data_dir, table_name)
        counts = profiling.estimate_distinct_counts(
            table, [key, "branch_id", *FEATURES]
        )
        return counts.selectExpr(f"'{table_name}' AS table_name", "*")

    return estimate_cardinality("contacts", "row_id").union(
        estimate_cardinality("prospects", "request_id")
    )
