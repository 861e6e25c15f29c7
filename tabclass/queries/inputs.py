"""Shared helpers that load the campaign tables for the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.campaign import FEATURES, ROLES, STREAM_SCHEMAS
from tabclass.operators.encoding import Encoder
from tabclass.operators.selection import filter_complete_rows, filter_scorable_rows
from tabclass.sources.tables import read_table, stream_table
from tabclass.trees.model import Trees


def read_complete_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contacts that have no missing features or label."""
    return filter_complete_rows(read_table(spark, data_dir, "contacts"), ROLES)


def fit_contacts_encoder(spark: SparkSession, data_dir: str) -> Encoder:
    return Encoder.fit(read_complete_contacts(spark, data_dir), ROLES)


def read_scorable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the requests that have no missing numeric features."""
    requests = filter_scorable_rows(read_table(spark, data_dir, "prospects"), ROLES)
    return requests.selectExpr("request_id", *FEATURES).distinct()


def saved_trees(spark: SparkSession, data_dir: str) -> Trees:
    """Load the trees saved from earlier campaigns."""
    return Trees(read_table(spark, data_dir, "saved_trees"), ROLES)


def load_latest_tree(spark: SparkSession, data_dir: str) -> Trees:
    return saved_trees(spark, data_dir).newest()


def read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream using its declared schema."""
    return stream_table(spark, data_dir, name, STREAM_SCHEMAS[name])
