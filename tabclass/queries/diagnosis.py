"""Queries that explain the saved trees and evaluate them on labelled data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.campaign import ROLES
from tabclass.operators import metrics
from tabclass.operators.outcomes import label_requests
from tabclass.operators.selection import filter_scorable_rows
from tabclass.queries import sql_parts as sql
from tabclass.queries.inputs import (
    read_complete_contacts,
    load_latest_tree,
    saved_trees,
    read_scorable_requests,
)
from tabclass.sources.tables import read_table
from tabclass.trees import comparison, explain, pruning

_ROUTED_CONTACTS = (
    f"{sql.COMPLETE_ROWS_CTE}, {sql.build_routing_ctes('complete', 'row_id')}"
)


def decision_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's decision path through the latest tree, with the split evaluated at each step."""
    tree = load_latest_tree(spark, data_dir)
    requests = read_scorable_requests(spark, data_dir)
    return explain.decision_paths(tree, requests, "request_id")


DECISION_PATHS_SQL = f"""
WITH RECURSIVE {sql.DISTINCT_REQUESTS_CTE}, {sql.build_routing_ctes("requests", "request_id")}, steps AS (
    SELECT *, (lead(node_path) OVER (PARTITION BY request_id ORDER BY node_path))[-1] AS went FROM walk)
SELECT request_id, length(node_path) - 1 AS step,
       IF(went IS NULL, NULL, t.feature) AS feature,
       IF(went IS NULL, NULL, t.category) AS category,
       IF(went IS NULL, NULL, t.threshold) AS threshold,
       IF(went IS NULL, NULL, {sql.split_value_expr("r", "t")}) AS tested_value,
       went, node_class
FROM steps JOIN requests r USING (request_id) JOIN saved_trees t USING (model_id, node_path)
"""


def leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the latest tree's leaves as customer segments, with their size and observed success rate."""
    return explain.leaf_rules(
        load_latest_tree(spark, data_dir), read_complete_contacts(spark, data_dir)
    )


LEAF_RULES_SQL = f"""
WITH RECURSIVE {_ROUTED_CONTACTS}, segments AS (
    SELECT model_id, node_path, count(*) AS n, count(*) FILTER (y = 'yes') / count(*) AS yes_rate
    FROM routed GROUP BY ALL)
SELECT s.node_path, feature, IF(feature IN {sql.NUMERIC}, NULL, t.category) AS category,
       max(threshold) FILTER (starts_with(s.node_path, t.node_path || 'R')) AS above,
       min(threshold) FILTER (starts_with(s.node_path, t.node_path || 'L')) AS at_most, n, yes_rate
FROM segments s JOIN saved_trees t
    ON t.model_id = s.model_id AND t.node_path < s.node_path AND starts_with(s.node_path, t.node_path)
GROUP BY ALL
"""


def errors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tree's error rate for each value of each categorical feature."""
    tree = load_latest_tree(spark, data_dir)
    labelled_df = read_complete_contacts(spark, data_dir)
    return comparison.errors_by_category(tree, labelled_df)


ERRORS_BY_CATEGORY_SQL = f"""
WITH RECURSIVE {_ROUTED_CONTACTS}
SELECT column_name, category, count(*) AS n, count(*) FILTER (node_class != y) AS n_wrong,
       n_wrong / n AS error_rate
FROM {sql.unpivot_categorical("routed")} GROUP BY column_name, category
"""


def cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tree's precision, recall and false positive rate for class yes at each threshold."""
    tree = load_latest_tree(spark, data_dir)
    routed_df = tree.route(read_complete_contacts(spark, data_dir))
    return metrics.cutoff_curve(
        routed_df, "yes_share", "y = 'yes'", max_scores=tree.n_nodes()
    )


CUTOFF_CURVE_SQL = f"""
WITH RECURSIVE {_ROUTED_CONTACTS}, selected AS (
    SELECT DISTINCT yes_share AS cutoff,
           count(*) OVER (ORDER BY yes_share DESC) AS n_selected,
           count(*) FILTER (y = 'yes') OVER (ORDER BY yes_share DESC) AS n_hits,
           count(*) FILTER (y = 'yes') OVER () AS positives,
           count(*) FILTER (y != 'yes') OVER () AS negatives
    FROM routed)
SELECT cutoff, n_selected, n_hits, n_hits / n_selected AS precision,
       IF(positives = 0, 0, n_hits / positives) AS recall,
       IF(negatives = 0, 0, (n_selected - n_hits) / negatives) AS false_positive_rate
FROM selected
"""


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop in the latest tree's accuracy when each feature is permuted across rows."""
    tree = load_latest_tree(spark, data_dir)
    labelled_df = read_complete_contacts(spark, data_dir)
    return explain.permutation_importance(tree, labelled_df)


def compare_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved trees pairwise on the same labelled contacts."""
    return comparison.compare_trees(
        saved_trees(spark, data_dir), read_complete_contacts(spark, data_dir)
    )


COMPARE_TREES_SQL = f"""
WITH RECURSIVE {sql.COMPLETE_ROWS_CTE}, {sql.build_routing_ctes("complete", "row_id", all_trees=True)}
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n,
       count(*) FILTER (a.node_class = b.node_class) AS n_agree,
       count(*) FILTER (a.node_class = a.y AND b.node_class = a.y) AS both_right,
       count(*) FILTER (a.node_class = a.y AND b.node_class != a.y) AS only_a_right,
       count(*) FILTER (a.node_class != a.y AND b.node_class = a.y) AS only_b_right
FROM routed a JOIN routed b ON a.row_id = b.row_id AND a.model_id < b.model_id
GROUP BY ALL
"""


def evaluate_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved tree on the requests whose ground-truth labels were reported later."""
    requests, outcomes = (
        read_table(spark, data_dir, name) for name in ("prospects", "outcomes")
    )
    labelled_df = filter_scorable_rows(label_requests(requests, outcomes, ROLES), ROLES)
    return saved_trees(spark, data_dir).route_through_all(
        labelled_df,
        lambda routed_df: metrics.confusion_counts(
            routed_df, "y", "node_class", by=["model_id"]
        ),
    )


EVALUATE_OUTCOMES_SQL = f"""
WITH RECURSIVE {sql.LABELLED_REQUESTS_CTE}, {sql.build_routing_ctes("labelled", "request_id", all_trees=True)}
SELECT model_id, y AS actual, node_class AS predicted, count(*) AS n
FROM routed WHERE {sql.ALL_NUMERIC_FINITE} GROUP BY ALL
"""


def prune_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the saved trees, keeping only splits that reduce error on the labelled contacts."""
    return pruning.prune(
        saved_trees(spark, data_dir), read_complete_contacts(spark, data_dir)
    )
