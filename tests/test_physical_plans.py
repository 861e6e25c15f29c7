"""Tests for the physical plan properties that let jobs scale to very large tables."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tabclass.operators.joins import checkpoint_with_size, lookup_join, size_in_bytes
from tabclass.operators.ordering import partition_for_window, add_running_totals
from tabclass.queries import diagnosis, evaluation, features, scoring, splitting
from tabclass.session import create_child_session
from tabclass.trees import subtree, walker
from tests.helpers import assert_rows, get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        features.select_by_role,
        features.one_hot,
        features.assemble_features,
        features.label_index,
        splitting.holdout_split,
        splitting.stable_holdout_split,
        scoring.predict_all,
    ],
)
def test_row_wise_queries_avoid_shuffles_joins_and_python_udfs(
    spark, sample_dir, query
):
    assert not re.search(
        "Exchange|Join|Python|Arrow", get_physical_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query",
    [evaluation.confusion_matrix, diagnosis.compare_trees, diagnosis.evaluate_outcomes],
)
def test_pairwise_queries_avoid_cross_joins(spark, sample_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(query(spark, sample_dir))
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(splitting.stable_holdout_split(spark, sample_dir))
    assert "ReadSchema: struct<row_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(" in get_physical_plan(
        features.select_by_role(spark, sample_dir)
    )


def test_top_n_applies_partial_limit_before_each_shuffle(spark, sample_dir):
    plan = get_physical_plan(scoring.best_prospects(spark, sample_dir))
    assert (
        len(re.findall("WindowGroupLimit .* Partial", plan))
        == plan.count("Exchange")
        == 2
    )


def test_lookup_is_broadcast_only_if_measured_size_is_under_threshold(
    spark, monkeypatch
):
    lookup_df = spark.range(100).selectExpr(
        "id", "array(named_struct('note', repeat('x', 1000))) AS notes"
    )
    assert 100_000 < size_in_bytes(lookup_df) < 120_000
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(spark.range(5), lookup_df, ["id"])
    )
    monkeypatch.setattr("tabclass.operators.joins.BROADCAST_BYTES", 100_000)
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(spark.range(5), lookup_df, ["id"])
    )


def test_unique_key_lookup_uses_shuffled_hash_join_if_partitions_fit_in_memory(
    spark, monkeypatch
):
    df = spark.range(0, 200, 3)
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS note")
    monkeypatch.setattr("tabclass.operators.joins.BROADCAST_BYTES", 50_000)
    joined_df = lookup_join(df, lookup_df, ["id"], is_unique=True)
    assert "ShuffledHashJoin" in get_physical_plan(
        joined_df
    ) and "Sort" not in get_physical_plan(joined_df)
    assert_rows(joined_df, df.join(lookup_df, "id", "left"))
    monkeypatch.setattr("tabclass.operators.joins.BROADCAST_BYTES", 5_000)
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(df, lookup_df, ["id"], is_unique=True)
    )


def test_shuffle_lookup_spreads_skewed_and_null_keys_across_partitions(
    fixed_partitions, as_if_huge
):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    df = fixed_partitions.range(0, 6_000, numPartitions=32).selectExpr(key_expr)
    lookup_df = fixed_partitions.range(3_000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(df, lookup_df, ["key"])
    assert_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1_000
    )


def test_running_totals_split_skewed_group(spark, as_if_huge):
    df = spark.range(200).selectExpr(
        "IF(id < 150, 0, id % 7) AS shop", "id AS day", "id % 5 AS sold"
    )
    totals_df = add_running_totals(
        partition_for_window(df, ["shop"], "day", 160), ["shop"], "day", ["sold"]
    )
    assert (
        totals_df.groupBy("shop", "stripe").count().agg(F.max("count")).first()[0] < 30
    )
    assert_rows(
        totals_df.drop("stripe"), add_running_totals(df, ["shop"], "day", ["sold"])
    )


def test_child_session_inherits_config_without_modifying_parent(spark):
    # A second builder leaves application-level configs in the session, where they cannot be set again.
    SparkSession.builder.config("spark.driver.memory", "3g").config(
        "fs.example.key", "kept"
    ).getOrCreate()
    child = create_child_session(spark, {"spark.sql.shuffle.partitions": "9"})
    assert (
        child.conf.get("spark.sql.shuffle.partitions"),
        child.conf.get("fs.example.key"),
    ) == ("9", "kept")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_executor_code_unpickles_without_package_installed(tmp_path):
    pickled_code = cloudpickle.dumps(
        (subtree.grow_subtree, subtree.TreeParams, walker.TreeWalker)
    )
    script = "import pickle, sys; sys.modules['tabclass'] = None; pickle.loads(sys.stdin.buffer.read())"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_code, cwd=tmp_path, check=True
    )


@pytest.mark.parametrize("condition", ["true", "id < 0", "false"])
def test_checkpoint_with_size_matches_size_in_bytes(spark, condition):
    words_df = (
        spark.range(500)
        .filter(condition)
        .selectExpr("id % 7 AS key", "string(nullif(id, 3)) AS word")
    )
    df = (
        words_df.groupBy("key")
        .agg({"word": "collect_list"})
        .toDF("key", "words")
        .join(words_df, "key")
    )
    checkpointed_df, n_bytes = checkpoint_with_size(df)
    assert (checkpointed_df.count(), n_bytes) == (df.count(), size_in_bytes(df))
