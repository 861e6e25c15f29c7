"""Splits have exact sizes and are independent of partitioning."""

import pytest

from tabclass.operators.sampling import assign_folds, hold_out, assign_stable_holdout
from tests import brute_force as slow
from tests.helpers import assert_rows


def ids(df):
    return {row.id for row in df.collect()}


@pytest.mark.parametrize("partitions", [1, 7])
def test_holdout_is_independent_of_partitioning(spark, partitions):
    split = hold_out(spark.range(49).repartition(partitions), "id")
    assert (split.n_train, split.n_test) == (39, 10)
    assert ids(split.test) == {8, 19, 26, 27, 38, 40, 43, 45, 46, 47}
    assert ids(split.train) == set(range(49)) - ids(split.test)


@pytest.mark.parametrize(
    ("n", "fraction", "n_test"),
    [(2, 0.2, 1), (100, 0.07, 7), (25, 0.28, 7), (11, 0.9, 10)],
)
def test_holdout_size_rounds_up_without_floating_point_error(
    spark, n, fraction, n_test
):
    assert hold_out(spark.range(n), "id", fraction).test.count() == n_test


def test_multi_pass_holdout_matches_reference(spark, as_if_huge):
    _, expected = slow.split([{"id": i} for i in range(20_001)], "id")
    assert ids(hold_out(spark.range(20_001), "id").test) == {
        row["id"] for row in expected
    }


def test_seed_changes_split(spark):
    assert ids(hold_out(spark.range(49), "id", seed=1).test) != ids(
        hold_out(spark.range(49), "id").test
    )


@pytest.mark.parametrize(
    ("n", "fraction"), [(0, 0.2), (1, 0.2), (5, 0.9), (9, 0), (9, 1), (9, float("nan"))]
)
def test_holdout_rejects_invalid_size_or_fraction(spark, n, fraction):
    with pytest.raises(ValueError):
        hold_out(spark.range(n), "id", fraction)


def test_holdout_rejects_null_key(spark):
    with pytest.raises(ValueError, match="null"):
        hold_out(spark.range(9).selectExpr("nullif(id, 3) AS id"), "id")


def test_holdout_rejects_duplicate_key_spanning_split_boundary(spark):
    duplicate_keys_df = spark.range(30).selectExpr("id DIV 3 AS id")
    assert hold_out(duplicate_keys_df, "id", 0.2).test.count() == 6
    with pytest.raises(ValueError, match="must be unique"):
        hold_out(duplicate_keys_df, "id", 0.25)


def test_stable_holdout_keeps_assignments_when_rows_are_added(spark):
    ids_before, ids_after = (
        ids(assign_stable_holdout(spark.range(n), "id").filter("is_test"))
        for n in (1_000, 10_000)
    )
    assert ids_before == {row_id for row_id in ids_after if row_id < 1_000}
    assert len(ids_after) == pytest.approx(2_000, abs=150)


def test_fold_sizes_differ_by_at_most_one_row(spark):
    fold_sizes = assign_folds(spark.range(13), "id", 5).groupBy("fold").count()
    assert_rows(fold_sizes, [(0, 3), (1, 3), (2, 2), (3, 3), (4, 2)])
    with pytest.raises(ValueError, match="cannot fill"):
        assign_folds(spark.range(4), "id", 5)
