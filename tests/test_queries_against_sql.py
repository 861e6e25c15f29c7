"""Check every query that has a reference SQL statement against DuckDB's result for that statement."""

import pytest

from tabclass.queries import (
    diagnosis,
    evaluation,
    features,
    loading,
    scoring,
    splitting,
    streams,
    validation,
)
from tests.helpers import assert_matches_sql

CASES = {
    name.removesuffix("_SQL").lower(): (
        getattr(module, name.removesuffix("_SQL").lower()),
        statement,
    )
    for module in (
        diagnosis,
        evaluation,
        features,
        loading,
        scoring,
        splitting,
        streams,
        validation,
    )
    for name, statement in vars(module).items()
    if name.endswith("_SQL") and hasattr(module, name.removesuffix("_SQL").lower())
}

# Together, these queries cover every code path that depends on a size threshold.
SIZE_DEPENDENT_QUERIES = [
    "assemble_features",
    "category_vocabulary",
    "compare_trees",
    "conform_records",
    "cutoff_curve",
    "decision_paths",
    "evaluate_outcomes",
    "feature_drift",
    "gini_splits",
    "infer_schema",
    "leaf_rules",
    "predict_all",
    "stream_match_outcomes",
    "stream_unseen_categories",
    "unseen_categories",
]


def check(spark, name, data_dir):
    query, statement = CASES[name]
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_edge_cases(spark, small_dir, name):
    check(spark, name, small_dir)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_generated_tables(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_on_large_table_code_paths(spark, small_dir, as_if_huge, name):
    check(spark, name, small_dir)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_or_raises_on_empty_tables(spark, empty_dir, name):
    if name in ("holdout_split", "split_balance", "gini_splits", "majority_baseline"):
        with pytest.raises(ValueError, match="side empty"):
            check(spark, name, empty_dir)
    else:
        check(spark, name, empty_dir)
