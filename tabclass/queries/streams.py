"""Queries that read the input tables as streams.

Each query processes all available files and returns its output table. Rerunning with the same
``output`` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.campaign import ROLES
from tabclass.queries import sql_parts as sql
from tabclass.queries.inputs import (
    read_input_stream,
    fit_contacts_encoder,
    load_latest_tree,
)
from tabclass.storage.scratch import resolve_output_path
from tabclass.streaming import monitors, scoring


def stream_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming request once with the latest saved tree."""
    requests_df = read_input_stream(spark, data_dir, "prospects")
    tree = load_latest_tree(spark, data_dir)
    return scoring.score_requests(
        requests_df, tree, resolve_output_path(spark, output)
    ).finish()


STREAM_SCORE_SQL = f"""
WITH RECURSIVE {sql.DISTINCT_REQUESTS_CTE}, {sql.build_routing_ctes("requests", "request_id")}
SELECT request_id, prospect_id, IF({sql.ALL_NUMERIC_FINITE}, 'scored', 'bad_number') AS status,
       node_class AS predicted
FROM routed
"""


def stream_match_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each prediction to the same prospect's outcomes within 30 days after the request."""
    requests_df, outcomes_df = (
        read_input_stream(spark, data_dir, name) for name in ("prospects", "outcomes")
    )
    tree = load_latest_tree(spark, data_dir)
    return scoring.match_outcomes(
        requests_df, outcomes_df, tree, resolve_output_path(spark, output)
    ).finish()


STREAM_MATCH_OUTCOMES_SQL = f"""
WITH RECURSIVE {sql.DISTINCT_REQUESTS_CTE}, {sql.build_routing_ctes("requests", "request_id")}
SELECT DISTINCT request_id, outcome_id, o.y AS actual, node_class AS predicted,
       o.y = node_class AS is_right
FROM routed r JOIN outcomes o ON r.prospect_id = o.prospect_id
WHERE {sql.ALL_NUMERIC_FINITE} AND o.y IS NOT NULL AND decided_at BETWEEN sent_at AND sent_at + INTERVAL 30 DAY
"""


def stream_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the vocabulary and per-category class counts from the stream of labelled contacts."""
    contacts_df = read_input_stream(spark, data_dir, "contacts")
    return monitors.track_vocabulary(
        contacts_df, ROLES, resolve_output_path(spark, output)
    ).finish()


STREAM_VOCABULARY_SQL = f"""
WITH {sql.COMPLETE_ROWS_CTE}
SELECT column_name, category, y AS label,
       dense_rank() OVER (PARTITION BY column_name ORDER BY category) - 1 AS category_index,
       count(*) AS n
FROM {sql.unpivot_categorical("complete")} GROUP BY column_name, category, y
"""


def stream_unseen_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count requests with unseen categories per day, to signal when the model needs retraining."""
    requests_df = read_input_stream(spark, data_dir, "prospects")
    encoder = fit_contacts_encoder(spark, data_dir)
    return monitors.track_unseen_categories(
        requests_df, encoder, resolve_output_path(spark, output)
    ).finish()


STREAM_UNSEEN_CATEGORIES_SQL = f"""
WITH {sql.COMPLETE_ROWS_CTE}, {sql.VOCABULARY_CTE}, {sql.DISTINCT_REQUESTS_CTE}
SELECT coalesce(sent_at, arrived_at)::DATE AS sent_on, column_name,
       count(*) AS n_requests, count(*) - count(slot) AS n_unseen
FROM {sql.unpivot_categorical("requests")} LEFT JOIN vocabulary USING (column_name, category)
GROUP BY ALL
"""


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each scorer's daily confusion matrix and accuracy from streamed actual/predicted labels."""
    label_pairs_df = read_input_stream(spark, data_dir, "label_pairs")
    return monitors.track_confusion(
        label_pairs_df, resolve_output_path(spark, output)
    ).finish()


STREAM_CONFUSION_MATRIX_SQL = f"""
WITH {sql.VALID_LABEL_PAIRS_CTE}, days AS (
    SELECT *, scored_at::DATE AS scored_on,
           avg((actual = guess)::INT) OVER (PARTITION BY scored_at::DATE, scorer) AS day_accuracy
    FROM judged)
SELECT scored_on, scorer, actual, guess AS predicted, count(*) AS n, day_accuracy FROM days GROUP BY ALL
"""
