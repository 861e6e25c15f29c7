"""Running counts for monitoring data drift and model accuracy.

Each monitor is a streaming aggregation whose updated groups are upserted into a table. Counts only
increase, so the highest count identifies a group's latest version. There is no watermark: late rows
are still counted under their event date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabclass.functions.sql_text import cast_to_string, literal, stack_columns
from tabclass.operators.encoding import Encoder, index_categories, aggregate_by_category
from tabclass.operators.metrics import confusion_counts
from tabclass.operators.selection import filter_complete_rows
from tabclass.schema import Roles
from tabclass.storage.loaded_table import IncrementalTable
from tabclass.streaming.feed import (
    StreamHandle,
    deduplicate_stream,
    start_foreach_batch,
    write_batch,
)


def track_vocabulary(
    labelled_df: DataFrame, roles: Roles, output: str, every: str | None = None
) -> StreamHandle:
    """Maintain the count of complete rows per category and class in ``<output>/vocabulary``.

    A new category shifts the indexes of those after it, so ``category_index`` is computed on read.
    """
    complete_df = filter_complete_rows(labelled_df, roles).selectExpr(
        "*", f"{cast_to_string(roles.label)} AS _label"
    )
    counts_df = aggregate_by_category(
        complete_df, roles.categorical, ["count(*) AS n"], by=["_label"]
    )
    key_cols = ["column_name", "category", "label"]
    handle = _upsert_counts(
        counts_df.withColumnRenamed("_label", "label"),
        key_cols,
        "n",
        output,
        "vocabulary",
        every,
    )

    def read_vocabulary() -> DataFrame:
        vocab_df = handle.read()
        categories_df = vocab_df.select("column_name", "category").distinct()
        index_df = index_categories(categories_df, max_width=vocab_df.count())
        return vocab_df.join(index_df, ["column_name", "category"]).select(
            *key_cols, "category_index", "n"
        )

    return StreamHandle(handle.query, read_vocabulary)


def track_unseen_categories(
    requests: DataFrame, encoder: Encoder, output: str, every: str | None = None
) -> StreamHandle:
    """Maintain daily request counts and unseen-category counts per feature in ``<output>/unseen``."""
    features = list(enumerate(encoder.roles.categorical))
    date_expr = "date(coalesce(sent_at, arrived_at)) AS sent_on"
    flagged_df = deduplicate_stream(
        encoder.mark_unseen(requests).selectExpr("request_id", date_expr, "unseen"),
        "request_id",
    )
    daily_df = flagged_df.groupBy("sent_on").agg(
        expr("count(*) AS n"),
        *(
            expr(f"count_if(array_contains(unseen, {literal(name)})) AS n{i}")
            for i, name in features
        ),
    )
    unpivot_expr = stack_columns(
        {name: f"n, n{i}" for i, name in features},
        "column_name",
        "n_requests, n_unseen",
    )
    counts_df = daily_df.selectExpr("sent_on", unpivot_expr)
    return _upsert_counts(
        counts_df, ["sent_on", "column_name"], "n_requests", output, "unseen", every
    )


def track_confusion(
    pairs: DataFrame, output: str, every: str | None = None
) -> StreamHandle:
    """Maintain each scorer's daily confusion matrix of ``actual`` vs. ``guess`` in ``<output>/cells``.

    Rows are deduplicated by ``pair_id``. Each scorer's ``day_accuracy`` is computed on read.
    """
    dated_df = pairs.selectExpr(
        "pair_id", "date(scored_at) AS scored_on", "scorer", "actual", "guess"
    )
    valid_df = deduplicate_stream(
        dated_df.dropna(subset=["actual", "guess"]), "pair_id"
    )
    counts_df = confusion_counts(
        valid_df, predicted="guess", by=["scored_on", "scorer"]
    )
    handle = _upsert_counts(
        counts_df,
        ["scored_on", "scorer", "actual", "predicted"],
        "n",
        output,
        "cells",
        every,
    )
    daily_window = "OVER (PARTITION BY scored_on, scorer)"
    accuracy_expr = f"sum(IF(actual = predicted, n, 0)) {daily_window} / sum(n) {daily_window} AS day_accuracy"
    return StreamHandle(
        handle.query, lambda: handle.read().selectExpr("*", accuracy_expr)
    )


def _upsert_counts(
    counts_df: DataFrame,
    key_cols: list[str],
    count_col: str,
    output: str,
    table_name: str,
    every: str | None,
) -> StreamHandle:
    table = IncrementalTable(
        counts_df.sparkSession, f"{output}/{table_name}", key_cols, version=[count_col]
    )
    query = start_foreach_batch(
        counts_df,
        lambda batch_df, batch_id: write_batch(table, batch_id, batch_df),
        output,
        every,
    )
    return StreamHandle(query, table.read)
