"""Synthetic texts and DataFrames for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import get_physical_plan

_SYLLABLES = [
    "ba",
    "do",
    "fen",
    "gri",
    "ho",
    "ju",
    "ka",
    "lor",
    "mi",
    "né",
    "pra",
    "sül",
    "tes",
    "vo",
    "win",
]
_STOP_WORDS = ["the", "a", "is", "of", "and", "to"]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc given count start term score spans fingerprint length rank a.b".split()
)


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate one line of synthetic words, about 30% of which are English stop words."""
    rng = random.Random(seed)
    words = []
    for _ in range(n_words):
        if rng.random() < 0.3:
            words.append(rng.choice(_STOP_WORDS))
        else:
            words.append("".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))))
    return " ".join(words)


LONG_TEXT = generate_text(1_000, 150_000)

# Covers null and duplicate IDs, duplicate rows, texts without words, and one very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, generate_text(1)),
    (4, generate_text(1)),
    (4, generate_text(2)),
    (5, generate_text(1)),
    (None, generate_text(3)),
    (None, None),
    (-(2**63), "\U0001f600 \ufeff漢字 \x00 İß"),
    (2**63 - 1, LONG_TEXT),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from (id, text) tuples."""
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_edge_case_table(spark: SparkSession) -> DataFrame:
    return table(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
