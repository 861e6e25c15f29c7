"""Queries that separate the label from the features and build the feature matrix."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabclass.campaign import CATEGORICAL, FEATURES, ROLES
from tabclass.operators import drift, selection
from tabclass.operators.encoding import Encoder
from tabclass.queries import sql_parts as sql
from tabclass.queries.inputs import (
    read_complete_contacts,
    fit_contacts_encoder,
    read_scorable_requests,
)
from tabclass.sources.tables import read_table

_DOUBLES = ", ".join(f"{name}::DOUBLE AS {name}" for name in ROLES.numeric)


def drop_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and features of every contact, without the label."""
    return selection.drop_label(read_table(spark, data_dir, "contacts"), ROLES)


DROP_LABEL_SQL = f"SELECT row_id, {', '.join(FEATURES)} FROM contacts"


def select_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and label of every contact, without the features."""
    return selection.select_label(read_table(spark, data_dir, "contacts"), ROLES)


SELECT_LABEL_SQL = "SELECT row_id, y FROM contacts"


def select_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete contacts with columns ordered by role: numeric, categorical, label."""
    return selection.select_by_role(read_complete_contacts(spark, data_dir), ROLES)


SELECT_BY_ROLE_SQL = f"""
WITH {sql.COMPLETE_ROWS_CTE} SELECT row_id, {_DOUBLES}, {", ".join(CATEGORICAL)}, y AS label FROM complete
"""


def numeric_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric block of the feature matrix: the unscaled numeric features of complete contacts."""
    return selection.numeric_passthrough(read_complete_contacts(spark, data_dir), ROLES)


NUMERIC_PASSTHROUGH_SQL = (
    f"WITH {sql.COMPLETE_ROWS_CTE} SELECT row_id, {_DOUBLES} FROM complete"
)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoder and return each categorical feature's sorted values with their slots and counts."""
    return fit_contacts_encoder(spark, data_dir).vocabulary()


CATEGORY_VOCABULARY_SQL = (
    f"WITH {sql.COMPLETE_ROWS_CTE}, {sql.VOCABULARY_CTE} SELECT * FROM vocabulary"
)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active one-hot index for each complete contact and categorical feature."""
    contacts = read_complete_contacts(spark, data_dir)
    return Encoder.fit(contacts, ROLES).one_hot(contacts, "row_id")


ONE_HOT_SQL = f"""
WITH {sql.COMPLETE_ROWS_CTE}, {sql.VOCABULARY_CTE}
SELECT row_id, column_name, category_index AS hot_index, width
FROM {sql.unpivot_categorical("complete")}
JOIN (SELECT *, count(*) OVER (PARTITION BY column_name) AS width FROM vocabulary)
    USING (column_name, category)
"""


def _feature_matrix_sql(source: str, key: str) -> str:
    return f"""
SELECT {key}, slot, value FROM {sql.unpivot_numeric(source)} WHERE value != 0
UNION ALL
SELECT {key}, slot, 1 FROM {sql.unpivot_categorical(source)} JOIN vocabulary USING (column_name, category)
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the training table's feature matrix."""
    contacts = read_complete_contacts(spark, data_dir)
    return Encoder.fit(contacts, ROLES).matrix(contacts, "row_id")


ASSEMBLE_FEATURES_SQL = f"WITH {sql.COMPLETE_ROWS_CTE}, {sql.VOCABULARY_CTE} {_feature_matrix_sql('complete', 'row_id')}"


def encode_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the requests using the training feature layout; unseen categories encode as all zeros."""
    return fit_contacts_encoder(spark, data_dir).matrix(
        read_scorable_requests(spark, data_dir), "request_id"
    )


ENCODE_NEW_RECORDS_SQL = f"""
WITH {sql.COMPLETE_ROWS_CTE}, {sql.VOCABULARY_CTE}, {sql.DISTINCT_REQUESTS_CTE}, usable AS (FROM requests WHERE {sql.ALL_NUMERIC_FINITE})
{_feature_matrix_sql("usable", "request_id")}
"""


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each complete contact's label as its index in sorted order, then decode it again."""
    contacts = read_complete_contacts(spark, data_dir)
    encoder = Encoder.fit(contacts, replace(ROLES, categorical=()))
    indexed_df = encoder.index(contacts, {"y": "label_index"}).select(
        "row_id", "label_index"
    )
    return encoder.decode(indexed_df, {"y": "label_index"}, "decoded")


LABEL_INDEX_SQL = f"""
WITH {sql.COMPLETE_ROWS_CTE}
SELECT row_id, dense_rank() OVER (ORDER BY y) - 1 AS label_index, y AS decoded FROM complete
"""


def unseen_categories(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report request categories missing from the encoder's vocabulary. With ``strict``, raise if any exist."""
    encoder = fit_contacts_encoder(spark, data_dir)
    requests = read_table(spark, data_dir, "prospects")
    if strict:
        encoder.require_seen(requests)
    return encoder.unseen_report(requests, "request_id")


UNSEEN_CATEGORIES_SQL = f"""
WITH {sql.COMPLETE_ROWS_CTE}, {sql.VOCABULARY_CTE}, {sql.DISTINCT_REQUESTS_CTE}
SELECT column_name, category, count(*) AS n, min(request_id) AS first_request_id
FROM {sql.unpivot_categorical("requests")} ANTI JOIN vocabulary USING (column_name, category)
GROUP BY ALL
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the complete contacts and the requests."""
    requests = (
        read_table(spark, data_dir, "prospects")
        .select("request_id", *FEATURES)
        .distinct()
    )
    return drift.feature_drift(read_complete_contacts(spark, data_dir), requests, ROLES)


FEATURE_DRIFT_SQL = f"""
WITH {sql.COMPLETE_ROWS_CTE}, {sql.DISTINCT_REQUESTS_CTE}, sides AS (
    SELECT {", ".join(FEATURES)}, false AS is_new FROM complete
    UNION ALL SELECT {", ".join(FEATURES)}, true FROM requests
), cells AS (
    SELECT feature, IF(isfinite(value), value, NULL) AS number, NULL AS category, is_new
    FROM {sql.unpivot_numeric("sides")}
    UNION ALL SELECT column_name, NULL, category, is_new FROM {sql.unpivot_categorical("sides")}
), counts AS (
    SELECT feature, number, category, count(*) FILTER (NOT is_new) AS a, count(*) FILTER (is_new) AS b
    FROM cells WHERE number IS NOT NULL OR category IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT *, a / nullif(sum(a) OVER whole, 0) - b / nullif(sum(b) OVER whole, 0) AS gap
    FROM counts WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, coalesce(sum(a), 0)::BIGINT AS n_labelled, coalesce(sum(b), 0)::BIGINT AS n_new,
       (SELECT count(*) FROM requests) - n_new AS n_missing,
       IF(count(number) > 0, max(abs(gap_so_far)), sum(abs(gap)) / 2) AS distance
FROM (SELECT unnest({list(FEATURES)}) AS feature)
LEFT JOIN (SELECT *, sum(gap) OVER (PARTITION BY feature ORDER BY number) AS gap_so_far FROM gaps)
USING (feature)
GROUP BY feature
"""
