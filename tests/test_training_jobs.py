"""Tests for fitting, saving and promoting models on tables other than the campaign dataset."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tabclass import (
    Classifier,
    Limits,
    MissingColumnError,
    Roles,
    Settings,
    UnseenCategoryError,
    Versions,
    campaign,
)
from tabclass.plans.training import (
    fit_on_split,
    retrain_and_promote,
    train_and_evaluate,
)
from tabclass.storage.versions import NoPublishedVersionError
from tabclass.trees.explain import gain_importance
from tabclass.trees.screening import approximate_best_splits, best_split_per_slot
from tests.helpers import assert_rows, crash_before_commit

# Column names with dots, backticks and SQL keywords, including two that differ only by dot vs. underscore.
ROLES = Roles("label", ("a.b", "a_b"), ("default", "odd `name`"), key="the id")


def make_rule_based_table(spark, n_rows):
    """Build a table labelled "yes" when `a.b` exceeds 6 or `default` is "arrears"."""
    return spark.range(n_rows).selectExpr(
        "id AS `the id`",
        "id % 10 AS `a.b`",
        "float(id % 7) AS a_b",
        "IF(id % 3 = 0, 'arrears', 'none') AS default",
        "id % 2 = 0 AS `odd ``name```",
        "IF(id % 10 > 6 OR id % 3 = 0, 'yes', 'no') AS label",
    )


@pytest.fixture(scope="module")
def table(spark):
    return make_rule_based_table(spark, 300)


@pytest.fixture(scope="module")
def model(table):
    return Classifier.fit(table, ROLES)


def test_model_learns_known_labelling_rule(table, tmp_path):
    version = train_and_evaluate(
        table, ROLES, str(tmp_path), Settings(fraction=0.25, seed=1)
    )
    assert_rows(version.read("accuracy"), [(75, 0, 75, 1.0, "1.00")])


@pytest.mark.parametrize(("sparse_matrix", "n_cells"), [(False, 4), (True, 2)])
def test_confusion_matrix_omits_zero_cells_when_sparse(
    table, tmp_path, sparse_matrix, n_cells
):
    version = train_and_evaluate(
        table, ROLES, str(tmp_path), sparse_matrix=sparse_matrix
    )
    assert version.read("confusion_matrix").selectExpr(
        "count(*)", "sum(n)"
    ).first() == (n_cells, 60)


def test_single_class_data_yields_one_leaf_and_perfect_accuracy(spark, tmp_path):
    roles = campaign.ROLES
    cardinalities = (11, 4, 7, 2, 3, 3, 1, 1, 1, 1)
    calls_df = spark.range(49).selectExpr(
        "id AS row_id",
        *(f"id AS {name}" for name in roles.numeric),
        *(
            f"'kind ' || id % {size} AS {name}"
            for name, size in zip(roles.categorical, cardinalities)
        ),
        "'no' AS y",
    )
    version = train_and_evaluate(calls_df, roles, str(tmp_path))
    model = Classifier.read_from(version)
    assert model.encoder.n_slots == 44
    assert_rows(model.tree.nodes.select("node_path", "n"), [("T", 39)])
    assert_rows(version.read("accuracy"), [(10, 0, 10, 1.0, "1.00")])
    assert_rows(version.read("confusion_matrix"), [("no", "no", 10)])
    assert_rows(
        gain_importance(model.tree), [(name, 0, 0.0) for name in roles.features]
    )

    unseen_df = calls_df.limit(1).withColumns(
        dict.fromkeys(["job", "education", "contact", "y"], lit("new"))
    )
    assert_rows(
        model.score(unseen_df, "ignore").select("n_unseen", "predicted"), [(3, "no")]
    )


def test_held_out_labels_do_not_leak_into_training(table):
    fit = fit_on_split(table, ROLES)
    relabelled_df = table.withColumn(
        "label", expr(f"IF({fit.split.is_test}, 'another', label)")
    )
    assert_rows(
        fit_on_split(relabelled_df, ROLES).model.tree.nodes, fit.model.tree.nodes
    )


def test_failed_job_publishes_nothing(table, tmp_path):
    with pytest.raises(MissingColumnError, match="a_b"):
        train_and_evaluate(table.drop("a_b"), ROLES, str(tmp_path))
    with pytest.raises(ValueError, match="side empty"):
        train_and_evaluate(table.limit(1), ROLES, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_policies_for_unseen_categories(model, table):
    unseen_df = (
        table.filter("`the id` = 9").withColumn("default", lit("new")).drop("label")
    )
    columns = ("status", "predicted", "n_unseen", "offending")
    assert_rows(
        model.score(unseen_df, "refuse").select(*columns),
        [("unseen", None, 1, ["default"])],
    )
    assert_rows(
        model.score(unseen_df, "ignore").select(*columns), [("scored", "yes", 1, [])]
    )
    with pytest.raises(UnseenCategoryError, match="default: 'new'"):
        model.score(unseen_df, "error")


def test_save_and_load_preserves_predictions(spark, model, table, tmp_path):
    model.save(str(tmp_path))
    loaded_model = Classifier.load(spark, str(tmp_path))
    assert loaded_model.roles == ROLES
    assert_rows(loaded_model.score(table), model.score(table))


def test_uncommitted_model_is_never_loaded(spark, model, tmp_path):
    with crash_before_commit("model"):
        model.save(f"{tmp_path}/model")
    with pytest.raises(NoPublishedVersionError):
        Classifier.load(spark, f"{tmp_path}/model")


def test_promotion_requires_improvement_and_crash_keeps_current_model(
    spark, model, table, tmp_path
):
    folder = f"{tmp_path}/model"
    single_leaf_tree = Classifier.fit(table, ROLES, Limits(max_depth=0)).tree
    tie_decision = (
        retrain_and_promote(table, model.tree, folder).read("decision").first()
    )
    assert tie_decision == (60, 60, 60, False)

    with crash_before_commit("model"):
        retrain_and_promote(table, single_leaf_tree, folder)
    assert_rows(Classifier.load(spark, folder).tree.nodes, model.tree.nodes)

    assert (
        retrain_and_promote(table, single_leaf_tree, folder)
        .read("decision")
        .first()
        .promoted
    )
    assert (
        Versions(spark, folder).current().read("nodes").agg(F.max("n")).first()[0]
        == 240
    )


def test_approximate_splits_are_near_optimal_on_continuous_features(spark):
    roles = Roles("y", ("smooth", "spike", "rare", "constant"), ())
    df = spark.range(60_000).selectExpr(
        "sin(id) AS smooth",
        "IF(id % 3 = 0, 0.25, cos(id * 7)) AS spike",
        "int(id = 77) AS rare",
        "1 AS constant",
        "IF(smooth > 0.9991, 'later', IF((spike < 0.25) = (id % 11 > 0), 'yes', 'no')) AS y",
    )
    encoder = Classifier.fit(df, roles, Limits(max_depth=0)).encoder
    exact_gains = dict(
        best_split_per_slot(df, encoder, 60_000).select("feature", "gain").collect()
    )
    approx_gains = dict(
        approximate_best_splits(df, roles).select("feature", "gain").collect()
    )
    assert set(approx_gains) == set(exact_gains) == {"smooth", "spike", "rare"}
    assert all(
        -1e-12 <= exact_gains[name] - approx_gains[name] <= 0.002
        for name in exact_gains
    )
