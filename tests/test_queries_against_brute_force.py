"""Check queries that have no SQL equivalent against a pure Python reference on the hand-built tables."""

import math
import statistics
from collections import Counter
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from tabclass.campaign import CATEGORICAL, FEATURES, ROLES
from tabclass.queries import (
    diagnosis,
    evaluation,
    loading,
    splitting,
    training,
    validation,
)
from tabclass.storage.versions import Versions
from tabclass.trees.classifier import Classifier
from tests import brute_force as slow
from tests.helpers import assert_rows
from tests.small_campaign import TABLES

COMPLETE_ROWS = slow.complete(TABLES["contacts"], ROLES)
TRAIN, TEST = slow.split(COMPLETE_ROWS)
REFERENCE_TREE = slow.fit(TRAIN, ROLES, 30)
SAVED_TREES = slow.trees_by_model(TABLES["saved_trees"])
REQUESTS = list({row["request_id"]: row for row in TABLES["prospects"]}.values())


def to_node_rows(tree):
    columns = ("node_path", "feature", "category", "threshold", "n", "node_class")
    return [tuple(node[name] for name in columns) for node in tree.values()]


def expected_predictions(tree, rows, roles=ROLES):
    return [
        (row["row_id"], row[roles.label], slow.predict(tree, row, roles))
        for row in rows
    ]


def find_invalid_numbers(request):
    return [name for name in ROLES.numeric if not slow.is_present(request[name])]


def unseen(request):
    return [
        name
        for name in CATEGORICAL
        if request[name] not in {row[name] for row in COMPLETE_ROWS}
    ]


@pytest.fixture(scope="module")
def sample_contacts(sample_dir):
    return pq.read_table(f"{sample_dir}/contacts.parquet").to_pylist()


def test_tree_fit(spark, small_dir):
    assert_rows(training.tree_fit(spark, small_dir), to_node_rows(REFERENCE_TREE))


def test_exact_tree_fit(spark, small_dir):
    assert_rows(
        training.exact_tree_fit(spark, small_dir), to_node_rows(slow.fit(TRAIN, ROLES))
    )


def test_tree_per_branch(spark, small_dir, empty_dir):
    expected = [
        (branch_id, *node)
        for branch_id in {row["branch_id"] for row in COMPLETE_ROWS} - {None}
        for node in to_node_rows(
            slow.fit(
                [row for row in COMPLETE_ROWS if row["branch_id"] == branch_id],
                ROLES,
                3,
            )
        )
    ]
    assert_rows(training.tree_per_branch(spark, small_dir), expected)
    assert training.tree_per_branch(spark, empty_dir).isEmpty()


def test_train_and_evaluate_publishes_all_outputs_in_one_version(
    spark, small_dir, tmp_path
):
    report = training.train_and_evaluate(spark, small_dir, str(tmp_path))
    pair_counts = Counter(
        (actual, predicted)
        for _, actual, predicted in expected_predictions(REFERENCE_TREE, TEST)
    )
    labels = {label for pair in pair_counts for label in pair}
    accuracy = slow.n_right(REFERENCE_TREE, TEST, ROLES) / len(TEST)
    assert_rows(
        report.filter("kind = 'accuracy'"),
        [("accuracy", "", accuracy, accuracy, accuracy, len(TEST))],
    )
    supports = [(label, sum(row["y"] == label for row in TEST)) for label in labels]
    assert_rows(report.filter("kind = 'class'").select("label", "support"), supports)

    version = Versions(spark, str(tmp_path)).current()
    assert_rows(version.read("predictions"), expected_predictions(REFERENCE_TREE, TEST))
    assert_rows(
        version.read("confusion_matrix"),
        [(a, p, pair_counts[a, p]) for a in labels for p in labels],
    )
    assert version.read("accuracy").first().shown == f"{accuracy:.2f}"
    invalid_columns = [(["age"],), (["job"],), (["y"],), *[(["euribor3m"],)] * 4]
    assert_rows(version.read("quarantine").select("offending"), invalid_columns)
    assert Classifier.load(spark, str(tmp_path)).tree.n_nodes() == len(REFERENCE_TREE)


def test_train_and_score(spark, small_dir, tmp_path):
    expected = [
        (row_id, is_test, actual, predicted)
        for is_test, rows in ((False, TRAIN), (True, TEST))
        for row_id, actual, predicted in expected_predictions(REFERENCE_TREE, rows)
    ]
    assert_rows(training.train_and_score(spark, small_dir, str(tmp_path)), expected)
    assert (
        Versions(spark, str(tmp_path)).current().notes["first_prediction"]
        == min(expected)[3]
    )


def test_predict_holdout(spark, small_dir):
    assert_rows(
        training.predict_holdout(spark, small_dir),
        expected_predictions(REFERENCE_TREE, TEST),
    )


def test_predict_first(spark, small_dir):
    assert_rows(
        training.predict_first(spark, small_dir),
        [min(expected_predictions(REFERENCE_TREE, COMPLETE_ROWS))],
    )


def test_predict_new_rejects_unseen_categories(spark, small_dir, tmp_path):
    def get_status(request):
        return (
            "bad_number"
            if find_invalid_numbers(request)
            else "unseen" if unseen(request) else "scored"
        )

    expected = [
        (
            r["request_id"],
            get_status(r),
            (
                slow.predict(REFERENCE_TREE, r, ROLES)
                if get_status(r) == "scored"
                else None
            ),
        )
        for r in REQUESTS
    ]
    assert_rows(training.predict_new(spark, small_dir, str(tmp_path)), expected)
    quarantine = Versions(spark, str(tmp_path)).current().read("quarantine")
    rejected = [
        (r["request_id"], find_invalid_numbers(r) + unseen(r))
        for r in REQUESTS
        if get_status(r) != "scored"
    ]
    assert_rows(quarantine.select("request_id", "offending"), rejected)


def test_reload_and_score_tolerates_unseen_categories(spark, small_dir):
    valid_requests = [
        request for request in REQUESTS if not find_invalid_numbers(request)
    ]
    expected = [
        (r["request_id"], len(unseen(r)), slow.predict(REFERENCE_TREE, r, ROLES))
        for r in valid_requests
    ]
    assert_rows(training.reload_and_score(spark, small_dir), expected)


def test_feature_importance(spark, small_dir):
    splits = [node for node in REFERENCE_TREE.values() if node["feature"]]
    total_gain = sum(node["n"] * node["gain"] for node in splits)
    normalized_gains = {
        name: [n["n"] * n["gain"] / total_gain for n in splits if n["feature"] == name]
        for name in FEATURES
    }
    expected = [
        (name, len(gains), float(sum(gains)))
        for name, gains in normalized_gains.items()
    ]
    assert_rows(training.feature_importance(spark, small_dir), expected)


def test_train_other_label(spark, small_dir):
    roles = replace(ROLES, label="job", categorical=CATEGORICAL[1:])
    expected = expected_predictions(slow.fit(TRAIN, roles, 8), TEST, roles)
    assert_rows(training.train_other_label(spark, small_dir), expected)


def test_retrain_and_promote(spark, small_dir):
    saved_correct, new_correct = (
        slow.n_right(tree, TEST, ROLES)
        for tree in (SAVED_TREES[max(SAVED_TREES)], REFERENCE_TREE)
    )
    expected = (len(TEST), saved_correct, new_correct, new_correct > saved_correct)
    assert_rows(training.retrain_and_promote(spark, small_dir), [expected])


def test_cross_validate(spark, small_dir, tmp_path):
    folds = [
        (5 * rank // len(COMPLETE_ROWS), row)
        for rank, row in enumerate(slow.shuffle_by_hash(COMPLETE_ROWS))
    ]
    expected, accuracies = [], []
    for fold in range(5):
        tree = slow.fit([row for row_fold, row in folds if row_fold != fold], ROLES, 30)
        test_rows = [row for row_fold, row in folds if row_fold == fold]
        expected += [
            (row_id, fold, *classes)
            for row_id, *classes in expected_predictions(tree, test_rows)
        ]
        accuracies.append(slow.n_right(tree, test_rows, ROLES) / len(test_rows))
    assert_rows(validation.cross_validate(spark, small_dir, str(tmp_path)), expected)
    summary = (
        statistics.mean(accuracies),
        statistics.stdev(accuracies),
        min(accuracies),
        max(accuracies),
    )
    assert_rows(Versions(spark, str(tmp_path)).current().read("summary"), [summary])


def test_depth_sweep_matches_separate_fits(spark, small_dir):
    trees = {depth: slow.fit(TRAIN, ROLES, depth) for depth in validation.DEPTHS}
    best_depth = max(
        trees, key=lambda depth: (slow.n_right(trees[depth], TEST, ROLES), -depth)
    )
    expected = [
        (
            depth,
            len(TRAIN),
            len(TEST),
            (len(tree) + 1) // 2,
            slow.n_right(tree, TRAIN, ROLES) / len(TRAIN),
            slow.n_right(tree, TEST, ROLES) / len(TEST),
            depth == best_depth,
        )
        for depth, tree in trees.items()
    ]
    assert_rows(validation.depth_sweep(spark, small_dir), expected)


def test_learning_curve(spark, small_dir):
    expected = []
    for percent in validation.TRAIN_PERCENTS:
        n_train = math.ceil(percent * len(TRAIN) / 100)
        n_correct = slow.n_right(slow.fit(TRAIN[:n_train], ROLES, 30), TEST, ROLES)
        expected.append((percent, n_train, len(TEST), n_correct / len(TEST)))
    assert_rows(validation.learning_curve(spark, small_dir), expected)


def test_feature_ablation(spark, small_dir):
    expected = []
    for variant, dropped in validation.DROPPED_FEATURES.items():
        numeric = [name for name in ROLES.numeric if name not in dropped]
        categorical = [name for name in CATEGORICAL if name not in dropped]
        roles = replace(ROLES, numeric=numeric, categorical=categorical)
        n_slots = len(numeric) + sum(
            len({row[name] for row in COMPLETE_ROWS}) for name in categorical
        )
        n_correct = slow.n_right(slow.fit(TRAIN, roles, 30), TEST, roles)
        expected.append((variant, n_slots, len(TEST), n_correct / len(TEST)))
    assert_rows(validation.feature_ablation(spark, small_dir), expected)


def test_backtest_by_quarter(spark, small_dir, empty_dir):
    rows_with_quarter = [
        (date(called_at.year, (called_at.month - 1) // 3 * 3 + 1, 1), row)
        for row in COMPLETE_ROWS
        if (called_at := row["called_at"])
    ]
    expected = []
    for quarter in sorted({start for start, _ in rows_with_quarter})[1:]:
        train_rows = [row for start, row in rows_with_quarter if start < quarter]
        test_rows = [row for start, row in rows_with_quarter if start == quarter]
        n_correct = slow.n_right(slow.fit(train_rows, ROLES, 30), test_rows, ROLES)
        expected.append((quarter, len(train_rows), len(test_rows), n_correct))
    assert_rows(validation.backtest_by_quarter(spark, small_dir), expected)
    assert validation.backtest_by_quarter(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("huge", [False, True])
def test_prune_trees(spark, small_dir, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    expected = [
        (model_id, *node)
        for model_id, tree in SAVED_TREES.items()
        for node in slow.prune(tree, COMPLETE_ROWS, ROLES)
    ]
    assert_rows(diagnosis.prune_trees(spark, small_dir), expected)


def test_prune_deep_trees(spark, sample_dir, sample_contacts):
    trees = slow.trees_by_model(
        pq.read_table(f"{sample_dir}/saved_trees.parquet").to_pylist()
    )
    rows = slow.complete(sample_contacts, ROLES)
    expected = [
        (model_id, *node)
        for model_id, tree in trees.items()
        for node in slow.prune(tree, rows, ROLES)
    ]
    assert_rows(diagnosis.prune_trees(spark, sample_dir), expected)


def test_permutation_importance_is_close_to_expected_value(spark, small_dir):
    tree = SAVED_TREES[max(SAVED_TREES)]
    n = len(COMPLETE_ROWS)
    result = diagnosis.permutation_importance(spark, small_dir).collect()
    assert {row.feature for row in result} == set(FEATURES)
    for feature, base_accuracy, permuted_accuracy, accuracy_drop in result:
        permuted_rows = [
            row | {feature: other[feature]}
            for row in COMPLETE_ROWS
            for other in COMPLETE_ROWS
        ]
        assert base_accuracy == slow.n_right(tree, COMPLETE_ROWS, ROLES) / n
        assert permuted_accuracy == pytest.approx(
            slow.n_right(tree, permuted_rows, ROLES) / n**2, abs=1 / math.sqrt(n)
        )
        assert accuracy_drop == base_accuracy - permuted_accuracy
        assert accuracy_drop == 0 or feature in {
            node["feature"] for node in tree.values()
        }
    assert max(result, key=lambda row: row.accuracy_drop).feature == "duration"
    assert_rows(diagnosis.permutation_importance(spark, small_dir), result)


def test_accuracy_interval_contains_point_estimate(spark, small_dir):
    intervals = {
        row.scorer: row
        for row in evaluation.accuracy_interval(spark, small_dir).collect()
    }
    assert set(intervals) == {"mixed", "one class", "always wrong"}
    assert (
        0
        < intervals["mixed"].low
        < intervals["mixed"].accuracy
        < intervals["mixed"].high
        < 1
    )
    assert intervals["one class"][2:] == (1, 1, 1)
    assert intervals["always wrong"][2:] == (0, 0, 0)


@pytest.mark.parametrize("folder", ["small_dir", "sample_dir", "empty_dir"])
def test_approx_category_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = loading.approx_category_counts(spark, data_dir).collect()
    assert len(result) == 44
    for table, column, approx_count, is_high_cardinality in result:
        values = (
            pq.read_table(f"{data_dir}/{table}.parquet")[column].drop_null().to_pylist()
        )
        exact_count = len({"NaN" if value != value else value for value in values})
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)
        assert is_high_cardinality == (approx_count > 1000)


@pytest.mark.parametrize("folder", ["small_dir", "sample_dir", "empty_dir"])
def test_approx_split_candidates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = slow.complete(
        pq.read_table(f"{data_dir}/contacts.parquet").to_pylist(), ROLES
    )
    candidates = splitting.approx_split_candidates(spark, data_dir).collect()
    assert len(candidates) == (31 * len(ROLES.numeric) if rows else 0)
    for feature, quantile_index, threshold in candidates:
        values = [float(row[feature]) for row in rows]
        assert threshold in values
        assert (
            sum(value < threshold for value in values) / len(rows)
            <= quantile_index / 32 + 0.005
        )
        assert (
            sum(value <= threshold for value in values) / len(rows)
            >= quantile_index / 32 - 0.005
        )


@pytest.mark.parametrize("folder", ["small_dir", "sample_dir", "empty_dir"])
def test_approx_gini_splits(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = slow.complete(
        pq.read_table(f"{data_dir}/contacts.parquet").to_pylist(), ROLES
    )
    candidates = slow.candidate_splits(rows, replace(ROLES, categorical=()))
    result = splitting.approx_gini_splits(spark, data_dir).collect()
    assert sorted(row.feature for row in result) == sorted(
        {feature for feature, *_ in candidates}
    )
    for feature, threshold, gain, n_left, n_right in result:
        left_labels = [row["y"] for row in rows if row[feature] <= threshold]
        right_labels = [row["y"] for row in rows if row[feature] > threshold]
        assert (n_left, n_right) == (len(left_labels), len(right_labels))
        assert gain == pytest.approx(
            slow.gini_gain(left_labels, right_labels), abs=1e-9
        )
        assert (
            gain
            >= max(
                exact_gain for name, _, _, exact_gain in candidates if name == feature
            )
            - 0.002
        )
