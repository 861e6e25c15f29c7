"""Jobs return the same result when Spark has to recompute lost shuffle output."""

import pytest

from tabclass.operators.joins import lookup_join
from tabclass.queries import scoring, training
from tests.helpers import assert_rows, simulate_shuffle_loss


def test_shuffle_loss_triggers_task_recomputation(spark):
    n_task_runs = spark.sparkContext.accumulator(0)

    def count_task_runs(batches):
        n_task_runs.add(1)
        yield from batches

    df = spark.range(0, 2_000_000, numPartitions=4).mapInArrow(
        count_task_runs, "id bigint"
    )
    with simulate_shuffle_loss(spark):
        assert df.distinct().selectExpr("id DIV 2").distinct().count() == 1_000_000
    assert n_task_runs.value > 4


def test_salted_join_does_not_drop_or_duplicate_rows(spark, as_if_huge):
    df = (
        spark.range(0, 60_000, numPartitions=8)
        .selectExpr("IF(id % 3 = 0, 7, id) AS key")
        .repartition(8)
    )
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    with simulate_shuffle_loss(spark):
        joined_rows = lookup_join(df, lookup_df, ["key"]).collect()
    assert_rows(joined_rows, df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("query", [training.train_and_score, scoring.merge_outcomes])
def test_job_output_is_unchanged_by_shuffle_loss(spark, sample_dir, query):
    with simulate_shuffle_loss(spark):
        recomputed_rows = query(spark, sample_dir).collect()
    assert_rows(recomputed_rows, query(spark, sample_dir))
