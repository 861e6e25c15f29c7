"""Tests that fitted trees match a brute-force reference under every split execution strategy."""

import math
import random
from fractions import Fraction
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tabclass import campaign
from tabclass.operators.encoding import Encoder
from tabclass.queries.inputs import read_complete_contacts
from tabclass.schema import Roles
from tabclass.storage.scratch import get_shared_folder
from tabclass.trees import crown, growth, subtree
from tabclass.trees.growth import Limits, grow
from tabclass.trees.model import Trees
from tabclass.trees.splits import generate_candidate_splits
from tests import brute_force as slow
from tests.helpers import assert_rows

ROLES = Roles("y", ("a", "b"), ("c",))
SCHEMA = "model_id LONG, a DOUBLE, b DOUBLE, c STRING, y STRING"
NODE_FIELDS = (
    "node_path",
    "feature",
    "category",
    "threshold",
    "node_class",
    "yes_share",
    "n",
    "n_majority",
    "gain",
)


@pytest.fixture(params=["in tasks", "from fetched counts", "by windows"])
def task_rows(request, monkeypatch):
    """Return the per-task row limit. A limit of 1 forces every split to use counts aggregated by Spark."""
    if request.param == "by windows":
        monkeypatch.setattr("tabclass.trees.crown.FETCHED_NUMBERS", 0)
    return None if request.param == "in tasks" else 1


def table(*columns, model_id=0):
    return [
        dict(model_id=model_id, a=float(a), b=float(b), c=c, y=y)
        for a, b, c, y in zip(*columns)
    ]


def make_noisy_rows(n_rows, model_id=0, classes=("no", "no", "yes", "later")):
    choices = random.Random(n_rows).choices
    columns = (
        choices(range(40), k=n_rows),
        choices([-1, -0.0, 0.0, 2.5], k=n_rows),
        choices("pqrs", k=n_rows),
        choices(classes, k=n_rows),
    )
    return table(*columns, model_id=model_id)


def assert_tree_matches_brute_force(
    spark, rows, task_rows, max_depth=None, roles=ROLES
):
    df = spark.createDataFrame(rows, SCHEMA)
    nodes_df = grow(df, Encoder.fit(df, roles), Limits(max_depth, task_rows=task_rows))
    nodes = nodes_df.select("model_id", *NODE_FIELDS).collect()
    expected = [
        (model_id, *(node[name] for name in NODE_FIELDS))
        for model_id in {row["model_id"] for row in rows}
        for node in slow.fit(
            [row for row in rows if row["model_id"] == model_id], roles, max_depth
        ).values()
    ]
    assert_rows(nodes, expected)
    return {node.node_path: node for node in nodes}


def test_thresholds_are_midpoints_and_ties_pick_lowest_category(spark, task_rows):
    shops = ["web"] * 4 + ["shop", "web", "web", "shop"]
    rows = table(
        [10, 20, 30, 40, 20, 60, 70, 80], [0] * 8, shops, ["no"] * 4 + ["yes"] * 4
    )
    nodes = assert_tree_matches_brute_force(spark, rows, task_rows)
    assert (nodes["T"].feature, nodes["T"].threshold, nodes["TL"].category) == (
        "a",
        50,
        "shop",
    )


def test_node_is_split_even_at_zero_gain(spark, task_rows):
    rows = table([0, 0, 1, 1], [0, 1, 0, 1], "pppp", ["no", "yes", "yes", "no"])
    assert len(assert_tree_matches_brute_force(spark, rows, task_rows)) == 7


def test_thresholds_separate_adjacent_and_extreme_doubles(spark, task_rows):
    just_above_one = math.nextafter(1, 2)
    rows = table(
        [just_above_one, math.nextafter(just_above_one, 2), 1.6e308, 1.7e308],
        [0] * 4,
        "pppp",
        "wxyz",
    )
    assert len(assert_tree_matches_brute_force(spark, rows, task_rows)) == 7


def test_duplicate_features_with_mixed_labels_form_one_leaf(spark):
    rows = table([1] * 30 + [2], [0] * 31, "p" * 31, ["yes", "no"] * 15 + ["later"])
    nodes = assert_tree_matches_brute_force(spark, rows, task_rows=5)
    assert (nodes["TL"].feature, nodes["TL"].node_class) == (None, "no")


def test_fits_multiple_trees_of_different_sizes(spark):
    rows = (
        make_noisy_rows(120, 5)
        + make_noisy_rows(40, -2)
        + make_noisy_rows(7, 0)
        + make_noisy_rows(30, 9, ["no"])
    )
    assert_tree_matches_brute_force(spark, rows, task_rows=25)


def test_large_table_code_paths_match_brute_force(spark, as_if_huge):
    rows = make_noisy_rows(90, 1, classes=[*"abcdefg", "yes"]) + make_noisy_rows(30, 2)
    assert_tree_matches_brute_force(spark, rows, task_rows=20, max_depth=2)


def test_never_splits_on_null_category(spark, task_rows):
    rows = table(
        [0] * 6, [0] * 6, [None, None, "p", "p", "q", "q"], ["yes", "yes"] + ["no"] * 4
    )
    assert_tree_matches_brute_force(spark, rows, task_rows)


@pytest.mark.parametrize("roles", [Roles("y", ("a",), ()), Roles("y", (), ("c",))])
def test_supports_numeric_only_or_categorical_only_features(spark, roles):
    assert_tree_matches_brute_force(spark, make_noisy_rows(25), None, roles=roles)


def test_zero_max_depth_produces_single_leaf(spark):
    assert list(
        assert_tree_matches_brute_force(spark, make_noisy_rows(25), None, max_depth=0)
    ) == ["T"]


def test_empty_input_produces_no_trees(spark):
    assert assert_tree_matches_brute_force(spark, [], None) == {}


def test_depth_is_unlimited_without_max_depth(spark):
    rows = table(range(80), [0] * 80, "p" * 80, ["no", "yes"] * 40)
    assert max(map(len, assert_tree_matches_brute_force(spark, rows, None))) == 80


def test_task_size_does_not_change_tree_on_sample_data(spark, sample_dir):
    df = read_complete_contacts(spark, sample_dir).withColumn("model_id", lit(0))
    encoder = Encoder.fit(df, campaign.ROLES)
    assert_rows(grow(df, encoder, Limits(task_rows=700)), grow(df, encoder))


@pytest.mark.parametrize(
    ("bound", "value"), [("MAX_TREES", 1), ("MAX_NODES", 6), ("MAX_LEVELS", 3)]
)
def test_falls_back_to_window_functions_at_crown_limits(
    spark, monkeypatch, bound, value
):
    monkeypatch.setattr(crown, bound, value)
    assert_tree_matches_brute_force(
        spark,
        make_noisy_rows(90, 1) + make_noisy_rows(60, 2) + make_noisy_rows(5, 3),
        20,
        4,
    )


def test_speculative_splits_reduce_passes_without_changing_tree(spark):
    choices = random.Random(1).choices
    rows = table(
        choices(range(20), k=600),
        choices(range(20), k=600),
        choices("p" + "qrs" * 6, k=600),
        "n" * 600,
    )
    for row, is_noise in zip(rows, choices([True] + [False] * 40, k=600)):
        row["y"] = (
            "yes"
            if row["a"] == 19 or row["b"] == 0 or row["c"] == "p" or is_noise
            else "no"
        )

    def count_passes(n_speculative_splits):
        with (
            mock.patch.object(crown, "N_GUESSES", n_speculative_splits),
            mock.patch.object(
                crown.splits, "value_counts", wraps=crown.splits.value_counts
            ) as value_counts_spy,
        ):
            assert_tree_matches_brute_force(spark, rows, task_rows=200, max_depth=3)
        return value_counts_spy.call_count

    assert (count_passes(0), count_passes(4)) == (4, 2)


def make_continuous_df(spark, n_partitions):
    label_expr = "IF(a > 0.3 OR b = 2, 'yes', IF(id % 997 = 0, 'later', 'no')) AS y"
    df = spark.range(6_000, numPartitions=n_partitions)
    return df.selectExpr("sin(id) AS a", "id % 4 AS b", "'p' AS c", label_expr)


@pytest.mark.parametrize("max_bins", [None, 4_096])
def test_tree_is_independent_of_partitioning_and_size_limits(
    spark, monkeypatch, max_bins
):
    encoder = Encoder.fit(make_continuous_df(spark, 1), ROLES)

    def fit_nodes(n_partitions, task_rows):
        return Trees.fit(
            make_continuous_df(spark, n_partitions),
            encoder,
            Limits(6, max_bins, task_rows),
        ).nodes

    expected = fit_nodes(1, None).collect()
    assert_rows(fit_nodes(7, 500), expected)
    monkeypatch.setattr("tabclass.operators.ordering.WINDOW_ROWS", 1_000)
    monkeypatch.setattr("tabclass.trees.crown.FETCHED_NUMBERS", 0)
    assert_rows(fit_nodes(3, 3_000), expected)


def test_binned_feature_thresholds_are_exact_quantiles(spark):
    df = make_continuous_df(spark, 3)
    tree = Trees.fit(df, Encoder.fit(df, ROLES), Limits(max_bins=16))
    quantiles = sorted(row.a for row in df.collect())[374::375]
    assert {
        node.threshold for node in tree.nodes.filter("feature = 'a'").collect()
    } <= set(quantiles)
    leaves_df = tree.nodes.filter("feature IS NULL").select("node_path", "n")
    assert_rows(tree.route(df).groupBy("node_path").count(), leaves_df)


def test_task_size_is_capped_at_rows_per_core_on_skewed_data(spark, monkeypatch):
    original_finish = growth._TreeGrower.finish
    task_sizes = []

    def spy_finish(self, blocks_df):
        task_sizes.extend(
            n for *_, n in blocks_df.groupBy("model_id", "node_path").sum("n").collect()
        )
        return original_finish(self, blocks_df)

    monkeypatch.setattr(growth._TreeGrower, "finish", spy_finish)
    # The first splits are highly skewed: each separates only a few percent of the rows.
    label_expr = "IF(a >= 97 OR b = 0 OR pmod(hash(id), 20) = 0, 'yes', 'no') AS y"
    df = spark.range(40_000).selectExpr(
        "id % 100 AS a", "id % 37 AS b", "'p' AS c", label_expr
    )
    nodes_df = Trees.fit(df, Encoder.fit(df, ROLES)).nodes
    assert nodes_df.filter("node_path = 'TLR'").first().n > 37_000
    assert max(task_sizes) <= 40_000 / spark.sparkContext.defaultParallelism


def test_rows_train_multiple_trees_with_per_tree_feature_exclusions(spark, task_rows):
    model_id_lists = [[1, 2], [2, None, 2], [], [1, 2, 3], [1, 2], [1]]
    rows = [
        row | {"model_id": model_id_lists[i % 6]}
        for i, row in enumerate(make_noisy_rows(90))
    ]
    df = spark.createDataFrame(rows, SCHEMA.replace("LONG", "ARRAY<LONG>"))
    excluded_features = {2: ["a"], 3: ["a", "c"]}
    nodes_df = grow(
        df, Encoder.fit(df, ROLES), Limits(2, task_rows=task_rows), excluded_features
    )
    roles_by_model = {
        1: ROLES,
        None: ROLES,
        2: Roles("y", ("b",), ("c",)),
        3: Roles("y", ("b",), ()),
    }
    expected = [
        (model_id, *(node[name] for name in NODE_FIELDS))
        for model_id, roles in roles_by_model.items()
        for node in slow.fit(
            [row for row in rows if model_id in row["model_id"]], roles, 2
        ).values()
    ]
    assert_rows(nodes_df.select("model_id", *NODE_FIELDS), expected)


def test_shuffled_rows_use_about_one_byte_per_feature(spark, monkeypatch):
    original_finish = growth._TreeGrower.finish
    shuffle_sizes = []

    def spy_finish(self, blocks_df):
        shuffle_sizes.append(
            blocks_df.selectExpr("sum(n)", "sum(length(records))").first()
        )
        return original_finish(self, blocks_df)

    monkeypatch.setattr(growth._TreeGrower, "finish", spy_finish)
    assert_tree_matches_brute_force(spark, make_noisy_rows(120), None)
    assert shuffle_sizes == [(120, 4 * 120)]


def test_gains_stay_exact_for_trillions_of_rows(spark):
    # One outlier row among four trillion: squared counts overflow a bigint, and doubles would round the row away.
    cells = [
        (1.0, 0, 3 * 10**12),
        (1.0, 1, 7),
        (2.0, 0, 11),
        (2.0, 1, 10**12),
        (3.0, 0, 1),
    ]
    counts_df = spark.createDataFrame(cells, "value DOUBLE, label LONG, n LONG")
    candidates_df = generate_candidate_splits(
        counts_df.selectExpr("*", "0L AS node", "0 AS feature_no"), 1, len(cells)
    )

    def compute_purity(subset):
        class_counts = [
            sum(n for _, label, n in subset if label == class_id) for class_id in (0, 1)
        ]
        return Fraction(sum(n * n for n in class_counts), sum(class_counts))

    total = sum(n for *_, n in cells)
    expected_gains = [
        (compute_purity(cells[:i]) + compute_purity(cells[i:]) - compute_purity(cells))
        / total
        for i in (2, 4)
    ]
    assert [
        row.gain for row in candidates_df.orderBy("value").collect()
    ] == pytest.approx(expected_gains, abs=1e-15, rel=0)

    local_counts = np.array([[3 * 10**12, 11, 1], [7, 10**12, 0]])
    gains, _ = subtree.gini_gains(
        np.zeros(3, int), local_counts, local_counts.sum(axis=1, keepdims=True), True
    )
    assert gains[:2].tolist() == pytest.approx(expected_gains, abs=1e-15, rel=0)


@pytest.mark.parametrize("gap", [{"a": None}, {"b": float("nan")}, {"y": None}])
def test_fit_fails_on_missing_values_and_cleans_up_scratch_files(spark, gap):
    df = spark.createDataFrame(
        [*make_noisy_rows(5), make_noisy_rows(1)[0] | gap], SCHEMA
    )
    with pytest.raises(Exception, match="a training row lacks"):
        grow(df.coalesce(1), Encoder.fit(df, ROLES))
    assert (get_shared_folder(spark) / "scratch").random_children() == []


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*(st.integers(0, max_value) for max_value in (6, 1, 2, 3))),
        min_size=1,
        max_size=30,
    ),
    st.sampled_from([None, 1, 3]),
)
def test_subtrees_match_brute_force_on_arbitrary_rows(examples, max_depth):
    group = pa.Table.from_pylist(
        [
            dict(model_id=0, node_path="T", label=y, features=[float(a), b, c])
            for a, b, c, y in examples
        ]
    )
    nodes = subtree.grow_subtree(
        group, subtree.TreeParams(2, 0, max_depth, 1e-12)
    ).to_pylist()

    def get_split(node):
        if node["feature_no"] is None:
            return None, None, None
        if node["feature_no"] == 2:
            return "c", node["value"], 0.5
        return "ab"[node["feature_no"]], None, (node["value"] + node["next_value"]) / 2

    expected = slow.fit(table(*zip(*examples)), ROLES, max_depth).values()
    assert_rows(
        [
            (node["node_path"], *get_split(node), node["majority"], node["n"])
            for node in nodes
        ],
        [tuple(node[name] for name in (*NODE_FIELDS[:5], "n")) for node in expected],
    )
