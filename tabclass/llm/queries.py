"""Predefined corpus queries. Each takes a SparkSession and the directory containing the input tables.

The tables are ``documents`` (``doc_id, text``), ``benchmark`` (``item_id, text``) and ``labels``
(``doc_id, quality``). Vocabulary files are read from the directory set by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tabclass.llm import (
    decontamination,
    packing,
    pseudonyms,
    repeats,
    simhash,
    token_matrices,
)
from tabclass.llm.quality import QualityClassifier
from tabclass.llm.secret_scan import PATTERN_KINDS, SecretScanner
from tabclass.llm.spotsig_matching import near_duplicate_classes
from tabclass.llm.tokens import Vocabulary, resolve_tokenizer_path
from tabclass.session import ensure_min_partitions
from tabclass.sources.tables import read_table
from tabclass.storage.scratch import resolve_output_path

log = logging.getLogger(__name__)

# Spark config that holds the pseudonymization key. Spark redacts configs with "secret" in the name from its logs.
PSEUDONYM_KEY_SETTING = "spark.tabclass.pseudonyms.secret"
_DEMO_KEY = "public key for trial runs"

# Selects the 20% of documents whose labels are held out to evaluate the quality classifier.
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def load_packing_vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary(spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1)


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier, excluding the holdout labels."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_CONDITION})")
    return QualityClassifier.fit(read_documents(spark, data_dir), labels)


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Replace personal numbers, dates and email addresses in every document with consistent pseudonyms."""
    key = key or spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_KEY_SETTING,
        )
    return pseudonyms.pseudonymize(read_documents(spark, data_dir), key or _DEMO_KEY)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    hex_fingerprint = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr("doc_id", hex_fingerprint, "component_id")


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk when packed into 4,096-token training sequences."""
    return packing.pack_documents(
        read_documents(spark, data_dir), load_packing_vocabulary(spark), capacity=4096
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.detect_contamination(
        read_documents(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_items)) AS n_near_items",
    )


def training_sequences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as packed rows of 4,096 byte-level token ids, and return the stored rows."""
    vocabulary = Vocabulary(
        spark,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=50256,
        special_as_text=True,
    )
    docs = read_documents(spark, data_dir)
    return token_matrices.write_token_matrices(
        docs, vocabulary, resolve_output_path(spark, output)
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and return each text with its removed spans."""
    return repeats.remove_duplicate_passages(read_documents(spark, data_dir))


def spotsig_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, using a SpotSigs similarity threshold of 0.8."""
    return near_duplicate_classes(read_documents(spark, data_dir), threshold=0.8)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of those detected by regex."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = read_documents(spark, data_dir)
    counts = (
        f"bigint(size(filter(spans, span -> span.kind = '{k}'))) AS n_{k}"
        for k in PATTERN_KINDS
    )
    pattern_spans = serialize_spans("filter(spans, span -> span.kind != 'random')")
    columns = (
        "doc_id",
        *counts,
        f"sha2({pattern_spans}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )
    return (
        SecretScanner.fit(docs).scan(docs, whole_assignments=True).selectExpr(*columns)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is in the holdout set."""
    scores = train_quality_classifier(spark, data_dir).score(
        read_documents(spark, data_dir)
    )
    return scores.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )
