"""Queries that evaluate the predictions of external scorers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.operators import metrics
from tabclass.queries import sql_parts as sql
from tabclass.sources.tables import read_table

_BY_SCORER = ("scorer",)
_BY_BRANCH = ("scorer", "branch_id")


def _load_confusion_counts(
    spark: SparkSession, data_dir: str, by: tuple[str, ...] = _BY_SCORER
) -> DataFrame:
    """Deduplicate the label pairs and count them by actual and predicted class within each group."""
    label_pairs = read_table(spark, data_dir, "label_pairs").select(
        "pair_id", *by, "actual", "guess"
    )
    return metrics.confusion_counts(label_pairs.distinct(), predicted="guess", by=by)


def _class_metrics_sql(by: str) -> str:
    return f"""{sql.VALID_LABEL_PAIRS_CTE}, tallies AS (
    SELECT {by}, label,
           count(*) FILTER (actual = label) AS support, count(*) FILTER (guess = label) AS guesses,
           count(*) FILTER (actual = guess) AS hits
    FROM (SELECT *, unnest(list_distinct([actual, guess])) AS label FROM judged) GROUP BY ALL
), scores AS (
    SELECT *, IF(guesses = 0, 0, hits / guesses) AS precision,
           IF(support = 0, 0, hits / support) AS recall, 2 * hits / (guesses + support) AS f1
    FROM tallies)"""


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's accuracy, both as a number and formatted to two decimal places."""
    return metrics.accuracy(_load_confusion_counts(spark, data_dir), _BY_SCORER)


ACCURACY_SQL = """
SELECT scorer, count(actual = guess) AS n, count(*) - n AS n_skipped,
       count(*) FILTER (actual = guess) AS n_right, n_right / nullif(n, 0) AS accuracy,
       printf('%.2f', accuracy) AS shown
FROM (SELECT DISTINCT * FROM label_pairs) GROUP BY scorer
"""


def accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 95% bootstrap confidence interval for each scorer's accuracy."""
    return metrics.accuracy_interval(
        _load_confusion_counts(spark, data_dir), _BY_SCORER
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and support per scorer and class."""
    return metrics.class_report(_load_confusion_counts(spark, data_dir), _BY_SCORER)


CLASS_REPORT_SQL = f"""
WITH {_class_metrics_sql("scorer")} SELECT scorer, label, precision, recall, f1, support FROM scores
"""


def report_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's accuracy, macro average and weighted average."""
    return metrics.report_averages(_load_confusion_counts(spark, data_dir), _BY_SCORER)


REPORT_AVERAGES_SQL = f"""
WITH {_class_metrics_sql("scorer")}
SELECT scorer, 'macro avg' AS kind, avg(precision) AS precision, avg(recall) AS recall,
       avg(f1) AS f1, sum(support)::BIGINT AS support
FROM scores GROUP BY scorer
UNION ALL
SELECT scorer, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM scores GROUP BY scorer
UNION ALL
SELECT scorer, 'accuracy', avg(hit), avg(hit), avg(hit), count(*)
FROM (SELECT scorer, (actual = guess)::INT AS hit FROM judged) GROUP BY scorer
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's confusion matrix, including zero counts."""
    return metrics.confusion_matrix(_load_confusion_counts(spark, data_dir), _BY_SCORER)


CONFUSION_MATRIX_SQL = f"""
WITH {_class_metrics_sql("scorer")}
SELECT a.scorer, a.label AS actual, p.label AS predicted, count(j.pair_id) AS n
FROM tallies a JOIN tallies p ON a.scorer = p.scorer
LEFT JOIN judged j ON j.scorer = a.scorer AND j.actual = a.label AND j.guess = p.label
GROUP BY ALL
"""


def metrics_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and macro F1 per scorer and branch, to show where a scorer underperforms."""
    return metrics.summary_metrics(
        _load_confusion_counts(spark, data_dir, _BY_BRANCH), _BY_BRANCH
    )


METRICS_BY_BRANCH_SQL = f"""
WITH {_class_metrics_sql("scorer, branch_id")}
SELECT scorer, branch_id, sum(support)::BIGINT AS n, sum(hits) / n AS accuracy, avg(f1) AS macro_f1
FROM scores GROUP BY scorer, branch_id
"""
