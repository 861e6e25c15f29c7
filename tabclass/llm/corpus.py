"""Helpers for selecting document text and document keys from an input DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame

DOC_ID = "CAST(doc_id AS BIGINT) AS doc_id"
TEXT = "coalesce(CAST(text AS STRING), '')"
# Struct equality is null-safe for fields, so this join key also matches documents with a null ID.
DOC_KEY = f"struct({DOC_ID}, xxhash64({TEXT}) AS version) AS doc"
# Sorts document keys by ID, nulls last.
DOC_SORT_KEY = "struct(doc.doc_id IS NULL AS unnamed, doc)"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(DOC_ID, f"{TEXT} AS text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key, which distinguishes documents with duplicate IDs, and a non-null ``text``."""
    return docs.selectExpr(DOC_KEY, f"{TEXT} AS text")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and a ``given`` struct containing all input columns."""
    return docs.selectExpr(DOC_KEY, "struct(*) AS given")
