"""Column-oriented record batches, with one ``cells`` array per ``batch_id`` and ``raw_name``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabclass.functions.sql_text import string_array
from tabclass.schema import Field, require_columns
from tabclass.sources.cells import cast_and_validate

# Split arrays into chunks of this size so a very large batch is distributed across tasks.
CHUNK_CELLS = 1_024


def conform_batches(batches_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Transpose batches into one typed row per batch and array index (``record_no``, zero-based).

    Columns not in ``fields`` are ignored and identical copies of a column are deduplicated. A whole
    batch is rejected, as a single row with ``record_no`` -1, if fields are missing (``missing_column``,
    with their raw names in ``missing``) or if its arrays differ in length (``ragged``).
    """
    require_columns(batches_df.columns, ["batch_id", "raw_name", "cells"])
    raw_names = string_array(field.raw_name for field in fields)
    is_required = f"array_contains({raw_names}, raw_name)"

    # Every chunk stores the length of its full array, and every batch has a chunk 0, so each chunk
    # group can determine independently whether its batch is rejected. This avoids a join.
    last_chunk_no = (
        f"IF({is_required}, int(greatest(size(cells) - 1, 0) DIV {CHUNK_CELLS}), 0)"
    )
    chunk_slice = f"slice(cells, chunk_no * {CHUNK_CELLS} + 1, {CHUNK_CELLS})"
    chunk_struct = f"IF({is_required}, struct(raw_name, size(cells) AS length, {chunk_slice} AS cells), NULL)"
    chunks_df = (
        batches_df.selectExpr(
            "batch_id",
            f"posexplode(transform(sequence(0, {last_chunk_no}), chunk_no -> {chunk_struct})) AS (chunk_no, piece)",
        )
        .groupBy("batch_id", "chunk_no")
        .agg(expr("sort_array(collect_set(piece)) AS pieces"))
        .selectExpr("*", f"array_except({raw_names}, pieces.raw_name) AS missing")
        .selectExpr(
            "*",
            """CASE WHEN size(missing) > 0 THEN 'missing_column'
                    WHEN array_min(pieces.length) < array_max(pieces.length) THEN 'ragged'
               END AS problem""",
        )
    )

    offsets = """CASE WHEN problem IS NOT NULL THEN IF(chunk_no = 0, array(-1), NULL)
                      WHEN pieces[0].length > 0 THEN sequence(0, size(pieces[0].cells) - 1) END"""
    records_df = chunks_df.selectExpr(
        "batch_id",
        "missing",
        "problem",
        f"""inline(transform({offsets}, at -> named_struct(
                'record_no', chunk_no * {CHUNK_CELLS}L + at,
                'cells', transform(pieces, piece -> get(piece.cells, at)))))""",
    )
    sorted_raw_names = sorted(field.raw_name for field in fields)
    cell_exprs = [
        f"get(cells, {sorted_raw_names.index(field.raw_name)})" for field in fields
    ]
    return cast_and_validate(
        records_df, fields, cell_exprs, keep=["batch_id", "record_no", "missing"]
    )


def find_missing_fields(batches_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return ``batch_id`` and ``raw_name`` for each field missing from a batch, without reading ``cells``."""
    raw_names = string_array(field.raw_name for field in fields)
    present_expr = f"collect_set(raw_name) FILTER (WHERE array_contains({raw_names}, raw_name)) AS present"
    present_df = batches_df.groupBy("batch_id").agg(expr(present_expr))
    return present_df.selectExpr(
        "batch_id", f"explode(array_except({raw_names}, present)) AS raw_name"
    )
