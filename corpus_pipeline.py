"""Preprocessing pipeline that turns raw documents into a sequence packing plan for training.

Every stage takes a Spark session, the output of the previous stage, and the directory containing the
corpus tables. All stages except the last preserve the input columns. See ``tabclass.llm`` for how null
IDs and text, duplicate rows, extra columns and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tabclass.llm import decontamination, packing, queries, simhash
from tabclass.llm.secret_scan import SecretScanner
from tabclass.session import ensure_min_partitions
from tabclass.sources.tables import read_table
from tabclass.storage.folders import Folder
from tabclass.storage.scratch import resolve_output_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on the labelled documents in ``sf_dir``.

    Null text is treated as an empty string, and duplicate rows get the same prediction.
    """
    return queries.train_quality_classifier(spark, sf_dir).keep_accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the smallest ID. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap the benchmark. Rows with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. No rows are dropped, and null text stays null."""
    redacted_df = SecretScanner.fit(docs).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 4,096 tokens. Null or empty text counts as one token."""
    return packing.pack_documents(
        docs, queries.load_packing_vocabulary(spark), capacity=4096
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan.

    Each stage writes Parquet to a subdirectory of ``output`` named after the stage, which the next stage
    reads. ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = Folder(spark, resolve_output_path(spark, output))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (output_dir / name).write(
            stage(spark, ensure_min_partitions(docs), sf_dir)
        )
    return docs
