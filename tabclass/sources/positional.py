"""Parse records given as string arrays whose elements follow the declared column order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabclass.schema import Field, require_columns
from tabclass.sources.cells import cast_and_validate


def parse_records(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Deduplicate records and parse each ``record_id``'s ``cells`` into named, typed columns.

    An array that is null or does not have exactly one cell per field gets the status ``bad_length``.
    """
    require_columns(records.columns, ["record_id", "cells"])
    length_check = f"IF(size(cells) = {len(fields)}, NULL, 'bad_length') AS problem"
    checked_df = (
        records.select("record_id", "cells").distinct().selectExpr("*", length_check)
    )
    cell_exprs = [f"get(cells, {position})" for position in range(len(fields))]
    return cast_and_validate(
        checked_df, fields, cell_exprs, keep=["record_id", "cells"]
    )
