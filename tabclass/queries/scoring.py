"""Queries that run inference with a saved tree, without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabclass.campaign import FEATURE_FIELDS, FEATURES, ROLES
from tabclass.plans import incremental, scoring
from tabclass.plans.reporting import publish_results
from tabclass.plans.training import predict_labelled
from tabclass.queries import sql_parts as sql
from tabclass.queries.inputs import read_complete_contacts, load_latest_tree
from tabclass.queries.loading import CONFORM_RECORDS_SQL
from tabclass.sources.tables import read_table
from tabclass.storage.scratch import resolve_output_path


def predict_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every contact with the latest tree. Rows missing a numeric feature get null predictions."""
    scored_df = load_latest_tree(spark, data_dir).score(
        read_table(spark, data_dir, "contacts")
    )
    return scored_df.select("row_id", "node_path", "predicted", "yes_share")


PREDICT_ALL_SQL = f"""
WITH RECURSIVE {sql.build_routing_ctes("contacts", "row_id")}
SELECT row_id, node_path, node_class AS predicted, yes_share FROM routed
"""


def score_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score column-oriented record batches, quarantining malformed ones."""
    tree = load_latest_tree(spark, data_dir)
    batches_df = read_table(spark, data_dir, "column_batches")
    version = scoring.score_batches(
        tree, batches_df, FEATURE_FIELDS, resolve_output_path(spark, output)
    )
    return version.read("predictions").select(
        "batch_id", "record_no", "status", "predicted"
    )


SCORE_BATCHES_SQL = f"""
WITH RECURSIVE records AS (
    SELECT *, batch_id || ':' || record_no AS record FROM ({CONFORM_RECORDS_SQL}) WHERE record_no >= 0
), {sql.build_routing_ctes("records", "record")}
SELECT batch_id, record_no, IF({sql.ALL_NUMERIC_FINITE}, 'scored', 'bad_number') AS status,
       node_class AS predicted
FROM routed
"""


def write_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish predictions and metrics, then read back and summarise the Parquet and CSV predictions."""
    predictions_df = predict_labelled(
        load_latest_tree(spark, data_dir), read_complete_contacts(spark, data_dir)
    )
    version = publish_results(predictions_df, resolve_output_path(spark, output))
    parquet_df = version.read("predictions").selectExpr("'parquet' AS file_format", "*")
    csv_df = version.read("predictions_csv").selectExpr("'csv' AS file_format", "*")
    return (
        parquet_df.union(csv_df)
        .groupBy("file_format", "actual", "predicted")
        .agg(expr("count(*) AS n"), expr("min(row_id) AS first_row_id"))
    )


WRITE_RESULTS_SQL = f"""
WITH RECURSIVE {sql.COMPLETE_ROWS_CTE}, {sql.build_routing_ctes("complete", "row_id")}
SELECT unnest(['parquet', 'csv']) AS file_format, y AS actual, node_class AS predicted,
       count(*) AS n, min(row_id) AS first_row_id
FROM routed GROUP BY y, node_class
"""


def best_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's top 20 prospects, ranked by the latest tree's positive-class probability."""
    return scoring.build_call_lists(
        load_latest_tree(spark, data_dir), read_table(spark, data_dir, "prospects")
    )


BEST_PROSPECTS_SQL = f"""
WITH RECURSIVE {sql.LATEST_REQUESTS_CTE}, {sql.build_routing_ctes("latest", "request_id")}
SELECT branch_id,
       row_number() OVER (PARTITION BY branch_id ORDER BY yes_share DESC, prospect_id) AS call_rank,
       prospect_id, request_id, yes_share
FROM routed WHERE branch_id IS NOT NULL AND {sql.ALL_NUMERIC_FINITE} QUALIFY call_rank <= 20
"""


def upsert_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally upsert each prospect's latest prediction from new, updated and late requests."""
    requests_df = read_table(spark, data_dir, "prospects")
    tree = load_latest_tree(spark, data_dir)
    table = incremental.upsert_predictions(
        requests_df, tree, resolve_output_path(spark, output)
    )
    return table.read().drop("sent_at")


UPSERT_PREDICTIONS_SQL = f"""
WITH RECURSIVE {sql.LATEST_REQUESTS_CTE}, {sql.build_routing_ctes("latest", "request_id")}
SELECT prospect_id, request_id, node_class AS predicted, yes_share FROM routed
"""


def merge_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build training rows by incrementally merging outcomes, including late corrections, with requests."""
    requests_df, outcomes_df = (
        read_table(spark, data_dir, name) for name in ("prospects", "outcomes")
    )
    table = incremental.merge_outcomes(
        requests_df, outcomes_df, ROLES, resolve_output_path(spark, output)
    )
    return table.read().drop("decided_at")


MERGE_OUTCOMES_SQL = f"""
WITH {sql.LABELLED_REQUESTS_CTE}
SELECT prospect_id, request_id, outcome_id, {", ".join(FEATURES)}, y FROM labelled
"""
