"""Read CSV exports whose headers may differ between files.

Large files are read in input splits like any text file; no step gathers a whole file into one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from tabclass.functions.csv_text import (
    NULL_MARKERS,
    split_fields,
    strip_byte_order_mark,
)
from tabclass.functions.number_text import TYPES_BY_RANK, type_rank
from tabclass.functions.sql_text import all_of, literal, string_array
from tabclass.operators.joins import lookup_join
from tabclass.schema import Field
from tabclass.session import with_fixed_partitions
from tabclass.sources.cells import STATUS_TO_REASON, IS_OK, cast_and_validate
from tabclass.sources.tables import STREAM_OPTIONS
from tabclass.storage.scratch import checkpoint
from tabclass.storage.versions import TableSubset

# Valid headers and empty lines are neither accepted nor rejected.
IS_REJECTED = "status NOT IN ('ok', 'header', 'empty')"
REJECTED_SUBSET = TableSubset(
    IS_REJECTED, ["file", "line_no", "text", "status", "offending"], STATUS_TO_REASON
)

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_TEXT_COLUMNS = (
    "_metadata.file_path AS file",
    "_metadata.file_block_start AS split_start",
    "IF(endswith(value, chr(13)), left(value, length(value) - 1), value) AS text",
)


class CsvLines(NamedTuple):
    """Numbered lines in ``rows`` (``file, line_no, text``) and parsed line 0s in ``headers`` (``file, names``)."""

    rows: DataFrame
    headers: DataFrame


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read a directory as text for ``assign_line_numbers``. Handles LF and CRLF line endings."""
    return spark.read.options(**_TEXT_OPTIONS).text(path).selectExpr(*_TEXT_COLUMNS)


def stream_text(spark: SparkSession, path: str) -> DataFrame:
    """Streaming version of ``read_text``. A micro-batch always contains whole files."""
    reader = spark.readStream.options(**STREAM_OPTIONS, **_TEXT_OPTIONS)
    return reader.text(path).selectExpr(*_TEXT_COLUMNS)


def assign_line_numbers(text_df: DataFrame) -> CsvLines:
    """Add per-file line numbers to a scan from ``read_text``, without materialising the lines.

    Lines within an input split get consecutive IDs on read. A first pass records each split's line count,
    first ID and first line. Line numbers are then derived from the counts of the file's preceding splits.
    """
    indexed_df = with_fixed_partitions(text_df).withColumn(
        "id", monotonically_increasing_id()
    )
    # collect_set forces hash aggregation. With only the string aggregate, Spark would sort the lines.
    split_stats_df = checkpoint(
        indexed_df.groupBy("file", "split_start").agg(
            expr("count(*) AS n"),
            expr("min(id) AS first_id"),
            expr("min_by(text, id) AS text"),
            expr("collect_set(split_start = 0)[0] AS opens_file"),
        )
    )
    lines_before = "sum(n) OVER (PARTITION BY file ORDER BY split_start) - n"
    offsets_df = split_stats_df.selectExpr(
        "file", "split_start", f"{lines_before} - first_id AS shift"
    )
    joined_df = lookup_join(indexed_df, offsets_df, ["file", "split_start"], "inner")
    lines_df = joined_df.selectExpr("file", "id + shift AS line_no", "text")
    return CsvLines(lines_df, _parse_headers(split_stats_df.filter("opens_file")))


def lines_from_table(
    df: DataFrame, file_col: str, line_no_col: str, text_col: str
) -> CsvLines:
    """Build deduplicated ``CsvLines`` from the given columns of a table of archived lines."""
    cleaned_text = (
        f"IF({line_no_col} = 0, {strip_byte_order_mark(text_col)}, {text_col})"
    )
    lines_df = df.selectExpr(
        f"{file_col} AS file", f"{line_no_col} AS line_no", f"{cleaned_text} AS text"
    ).distinct()
    return CsvLines(lines_df, _parse_headers(lines_df.filter("line_no = 0")))


def compute_folder_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file is added, removed or rewritten. Reads only metadata."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    summary_df = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return ":".join(map(str, summary_df.first()))


def parse_lines(lines: CsvLines, fields: Sequence[Field]) -> DataFrame:
    """Return every line with its ``status`` and, if the status is ``ok``, its typed fields.

    Columns are matched by raw name in any order, and extra columns are ignored. A whole file is rejected
    for ``no_header``, or for ``bad_header`` if the header is malformed CSV or does not contain each field
    exactly once. A single line is rejected for ``bad_quoting``, ``bad_length``, ``repeated_header`` or
    ``bad_number``.
    """
    raw_names = string_array(field.raw_name for field in fields)
    layouts_df = lines.headers.selectExpr(
        "file",
        "size(names) AS width",
        f"forall({raw_names}, wanted -> size(filter(names, name -> name = wanted)) = 1) AS is_usable",
        f"transform({raw_names}, wanted -> int(array_position(names, wanted)) - 1) AS positions",
    )
    cell_exprs = [
        f"get(cells, get(positions, {index}))" for index in range(len(fields))
    ]
    is_repeated_header = all_of(
        f"{cell} = {literal(f.raw_name)}" for cell, f in zip(cell_exprs, fields)
    )
    problem_expr = f"""CASE WHEN text = '' THEN 'empty'
                       WHEN positions IS NULL THEN 'no_header'
                       WHEN is_usable IS NOT TRUE THEN 'bad_header'
                       WHEN line_no = 0 THEN 'header'
                       WHEN cells IS NULL THEN 'bad_quoting'
                       WHEN size(cells) != width THEN 'bad_length'
                       WHEN {is_repeated_header} THEN 'repeated_header' END"""
    parsed_df = (
        lookup_join(lines.rows, checkpoint(layouts_df), ["file"])
        .selectExpr("*", f"{split_fields('text')} AS cells")
        .selectExpr("*", f"{problem_expr} AS problem")
    )
    return cast_and_validate(
        parsed_df, fields, cell_exprs, ["file", "line_no", "text"], NULL_MARKERS
    )


def accepted_subset(columns: Iterable[str]) -> TableSubset:
    """Return the subset that selects ``file``, ``line_no`` and ``columns`` from valid lines."""
    return TableSubset(IS_OK, ["file", "line_no", *columns])


def infer_types(lines: CsvLines) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each ``file``.

    Only well-formed CSV lines with the same number of fields as the header are considered.
    """
    headers_df = checkpoint(lines.headers.filter("names IS NOT NULL"))
    null_literals = ", ".join(map(literal, NULL_MARKERS))
    is_data_row = (
        "line_no > 0 AND text != '' AND size(cells) = size(names) AND cells != names"
    )
    column_stats_df = (
        lookup_join(lines.rows, headers_df, ["file"], "inner")
        .selectExpr("*", f"{split_fields('text')} AS cells")
        .selectExpr(
            "file", f"posexplode(IF({is_data_row}, cells, NULL)) AS (position, cell)"
        )
        .filter(f"cell NOT IN ({null_literals})")
        .groupBy("file", "position")
        .agg(expr(f"max({type_rank('cell')}) AS rank"), expr("count(*) AS n_values"))
    )
    columns_df = headers_df.selectExpr(
        "file", "posexplode(names) AS (position, column_name)"
    )
    return columns_df.join(column_stats_df, ["file", "position"], "left").selectExpr(
        "file",
        "CAST(position AS BIGINT) AS position",
        "column_name",
        f"coalesce(get({string_array(TYPES_BY_RANK)}, rank), 'string') AS data_type",
        "coalesce(n_values, 0) AS n_values",
    )


def _parse_headers(first_lines_df: DataFrame) -> DataFrame:
    return first_lines_df.filter("text != ''").selectExpr(
        "file", f"{split_fields('text')} AS names"
    )
