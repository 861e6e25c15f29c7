"""Queries for train/holdout splits and for finding split thresholds on features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.campaign import CATEGORICAL, ROLES
from tabclass.operators import profiling, sampling
from tabclass.plans.training import prepare_training_data
from tabclass.queries import sql_parts as sql
from tabclass.queries.inputs import read_complete_contacts
from tabclass.sources.tables import read_table
from tabclass.trees import screening

_GAIN_DECIMALS = 9


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the complete contacts in a deterministic, unstratified split."""
    split = sampling.hold_out(read_complete_contacts(spark, data_dir), "row_id")
    return split.marked.select("row_id", "is_test")


HOLDOUT_SPLIT_SQL = f"WITH {sql.TRAIN_TEST_SPLIT_CTE} SELECT row_id, is_test FROM split"


def stable_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of all contacts, keeping each row's assignment stable as the table grows."""
    split_df = sampling.assign_stable_holdout(
        read_table(spark, data_dir, "contacts"), "row_id"
    )
    return split_df.select("row_id", "is_test")


STABLE_HOLDOUT_SPLIT_SQL = """
SELECT row_id, md5('42:' || row_id) < repeat('3', 32) AS is_test FROM contacts
"""


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and holdout counts per class and category, flagging values absent from training."""
    split = sampling.hold_out(read_complete_contacts(spark, data_dir), "row_id")
    return profiling.split_balance(split, [*CATEGORICAL, "y"])


SPLIT_BALANCE_SQL = f"""
WITH {sql.TRAIN_TEST_SPLIT_CTE}
SELECT column_name, category,
       count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
       n_test / count(*) AS test_share, n_train = 0 AS holdout_only
FROM {sql.unpivot_categorical("split", [*CATEGORICAL, "y"])} GROUP BY column_name, category
"""


def gini_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact threshold with the highest Gini gain on the training set for each feature slot."""
    encoder, split = prepare_training_data(
        read_table(spark, data_dir, "contacts"), ROLES
    )
    best_splits_df = screening.best_split_per_slot(split.train, encoder, split.n_train)
    return best_splits_df.withColumn("gain", F.round("gain", _GAIN_DECIMALS))


GINI_SPLITS_SQL = f"""
WITH {sql.TRAIN_TEST_SPLIT_CTE}, {sql.VOCABULARY_CTE}, train AS (FROM split WHERE NOT is_test),
classes AS (SELECT y, count(*) AS total FROM train GROUP BY y),
hot AS (
    SELECT slot, y, count(*) AS n
    FROM {sql.unpivot_categorical("train")} JOIN vocabulary USING (column_name, category) GROUP BY slot, y
), indicators AS (
    SELECT slot, column_name AS feature, category, y, coalesce(hot.n, 0) AS ones, total - ones AS zeros
    FROM (SELECT * EXCLUDE (n), unnest((SELECT list(y) FROM classes)) AS y FROM vocabulary)
    JOIN classes USING (y) LEFT JOIN hot USING (slot, y)
), counts AS (
    SELECT slot, feature, NULL AS category, value, y, count(*) AS n
    FROM {sql.unpivot_numeric("train")} GROUP BY ALL
    UNION ALL SELECT slot, feature, category, 0, y, zeros FROM indicators WHERE zeros > 0
    UNION ALL SELECT slot, feature, category, 1, y, ones FROM indicators WHERE ones > 0
), cuts AS (
    SELECT slot, feature, category, value,
           (value + lead(value) OVER (PARTITION BY slot ORDER BY value)) / 2 AS threshold
    FROM counts GROUP BY slot, feature, category, value
), sides AS (
    SELECT slot, c.feature, c.category, threshold, total,
           sum(coalesce(n, 0)) OVER (PARTITION BY slot, y ORDER BY value) AS l, total - l AS r
    FROM (SELECT *, unnest((SELECT list(y) FROM classes)) AS y FROM cuts) c
    JOIN classes USING (y) LEFT JOIN counts USING (slot, value, y)
), gains AS (
    SELECT slot, feature, category, threshold, sum(l)::BIGINT AS n_left,
           1 - sum(total * total) / sum(total) ** 2
             - sum(l) / sum(total) * (1 - sum(l * l) / sum(l) ** 2)
             - sum(r) / sum(total) * (1 - sum(r * r) / sum(r) ** 2) AS exact_gain
    FROM sides WHERE threshold IS NOT NULL GROUP BY ALL
), tied AS (FROM gains QUALIFY exact_gain >= max(exact_gain) OVER (PARTITION BY slot) - 1e-12)
SELECT slot, feature, category, threshold, round(abs(exact_gain), {_GAIN_DECIMALS}) AS gain, n_left
FROM tied QUALIFY threshold = min(threshold) OVER (PARTITION BY slot)
"""


def approx_split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantile boundaries that divide each numeric feature into 32 bins."""
    return screening.compute_quantile_cuts(
        read_complete_contacts(spark, data_dir), ROLES.numeric, n_bins=32
    )


def approx_gini_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a near-optimal threshold and its exact Gini gain for each numeric feature."""
    best_splits_df = screening.approximate_best_splits(
        read_complete_contacts(spark, data_dir), ROLES
    )
    return best_splits_df.withColumn("gain", F.round("gain", _GAIN_DECIMALS))
