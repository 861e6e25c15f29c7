"""All three routing strategies assign each row to the same node, even in malformed trees."""

import pyarrow.parquet as pq
import pytest

from tabclass.campaign import ROLES
from tabclass.operators.encoding import Encoder
from tabclass.queries import diagnosis
from tabclass.queries.inputs import read_complete_contacts, saved_trees
from tabclass.schema import MissingColumnError, Roles
from tabclass.sources.tables import read_table
from tabclass.trees.model import Trees
from tabclass.trees.pruning import apply_pruning, prune
from tests import brute_force as slow
from tests import small_campaign
from tests.helpers import assert_matches_sql, assert_rows, get_physical_plan


@pytest.fixture(params=["expression", "broadcast", "join"])
def router(request, monkeypatch):
    if request.param != "expression":
        monkeypatch.setattr("tabclass.trees.model.INLINE_NODES", 0)
    if request.param == "join":
        monkeypatch.setattr("tabclass.trees.model.BROADCAST_TREE_BYTES", 0)
        monkeypatch.setattr("tabclass.operators.joins.BROADCAST_BYTES", 1_000)
    return request.param


@pytest.mark.parametrize("folder", ["small_dir", "sample_dir"])
def test_routing_matches_reference_traversal(spark, request, router, folder):
    data_dir = request.getfixturevalue(folder)
    rows, nodes = (
        pq.read_table(f"{data_dir}/{t}.parquet").to_pylist()
        for t in ("contacts", "saved_trees")
    )
    columns = ("node_path", "node_class", "yes_share")

    def get_end_node_values(tree, row):
        if not all(slow.is_present(row[name]) for name in ROLES.numeric):
            return None, None, None
        return map(slow.find_end_node(tree, row, ROLES).get, columns)

    trees = slow.trees_by_model(nodes).items()
    routed_df = saved_trees(spark, data_dir).route_through_all(
        read_table(spark, data_dir, "contacts")
    )
    plan = get_physical_plan(routed_df)
    assert ("ArrowEvalPython" in plan, "SortMergeJoin" in plan) == (
        router == "broadcast",
        router == "join",
    )
    assert_rows(
        routed_df.select("row_id", "model_id", *columns),
        [
            (row["row_id"], model_id, *get_end_node_values(tree, row))
            for row in rows
            for model_id, tree in trees
        ],
    )


@pytest.mark.parametrize("traffic_share", [0.0, 1.0])
def test_large_fitted_trees_are_routed_by_branch(
    spark, sample_dir, monkeypatch, traffic_share
):
    train_df = read_complete_contacts(spark, sample_dir).selectExpr(
        "*", "row_id % 2 AS model_id"
    )
    nodes = Trees.fit_each(train_df, Encoder.fit(train_df, ROLES)).nodes.filter(
        "node_path != 'TLLR'"
    )
    df = read_table(spark, sample_dir, "contacts").repartition(5)
    df = df.selectExpr(
        "*", "explode(array(0, 1, 1, 7, NULL)) AS model_id", "map(1, age) AS `a.b`"
    )
    expected = Trees(nodes, ROLES).route(df)

    monkeypatch.setattr("tabclass.trees.model.INLINE_NODES", 0)
    monkeypatch.setattr(
        "tabclass.trees.model.BROADCAST_TREE_BYTES", Trees(nodes, ROLES).n_bytes - 1
    )
    monkeypatch.setattr("tabclass.trees.routing.BRANCH_ROWS", 100)
    monkeypatch.setattr("tabclass.trees.routing._TRAFFIC_SHARE", traffic_share)
    routed_df = Trees(nodes, ROLES).route(df)
    assert "MapInArrow" in get_physical_plan(
        routed_df
    ) and "SortMergeJoin" not in get_physical_plan(routed_df)
    assert routed_df.dtypes == expected.dtypes
    assert_rows(
        *(
            result.selectExpr("* EXCEPT (`a.b`)", "`a.b`[1]")
            for result in (routed_df, expected)
        )
    )
    projected_df = Trees(nodes, ROLES).route(df, "row_id", "y AS actual")
    assert projected_df.columns == [
        "row_id",
        "actual",
        "node_path",
        "node_class",
        "yes_share",
    ]
    assert_rows(projected_df, expected.select("row_id", "y", *projected_df.columns[2:]))


def test_routing_returns_nulls_for_unknown_or_rootless_tree(spark, small_dir, router):
    df = read_complete_contacts(spark, small_dir).limit(1)
    routed_df = saved_trees(spark, small_dir).route(
        df.selectExpr("*", "explode(array(1, 4, 99)) AS model_id")
    )
    assert_rows(
        routed_df.select("model_id", "node_path"), [(1, "T"), (4, None), (99, None)]
    )


def test_latest_tree_must_have_root(spark, small_dir, router):
    trees = saved_trees(spark, small_dir)
    assert (trees.newest().model_id, trees.model_ids()) == (3, [1, 2, 3])
    rootless_trees = Trees(trees.nodes.filter("node_path != 'T'"), ROLES)
    for method in (rootless_trees.newest, rootless_trees.model_ids):
        with pytest.raises(ValueError, match="with a root"):
            method()


def test_split_on_unknown_feature_reports_missing_column(spark, small_dir, router):
    nodes = saved_trees(spark, small_dir).nodes.replace("duration", "height", "feature")
    with pytest.raises(Exception, match="missing column.*height"):
        Trees(nodes, ROLES).newest().route(
            read_complete_contacts(spark, small_dir)
        ).collect()


def test_routing_rejects_input_not_matching_training_schema(spark, small_dir):
    tree = saved_trees(spark, small_dir).newest()
    df = read_complete_contacts(spark, small_dir)
    with pytest.raises(MissingColumnError, match="pdays"):
        tree.route(df.drop("pdays"))
    with pytest.raises(TypeError, match="pdays has the type string"):
        tree.route(df.withColumn("pdays", df.job))


def test_pruning_counts_rows_ending_at_single_child_node(spark):
    nodes = spark.createDataFrame(
        [(1, "T", "x", None, 0.5, "no", 0.0), (1, "TR", None, None, None, "yes", 1.0)],
        "model_id LONG, node_path STRING, feature STRING, category STRING, threshold DOUBLE,"
        " node_class STRING, yes_share DOUBLE",
    )
    df = spark.createDataFrame([(0, "no")] * 3 + [(1, "yes")], "x LONG, y STRING")
    retained_nodes = prune(Trees(nodes, Roles("y", ("x",), ())), df)
    assert_rows(retained_nodes, [(1, "T", False, 4, 4), (1, "TR", True, 1, 1)])


def test_pruned_trees_match_reported_correct_counts(spark, sample_dir):
    trees = saved_trees(spark, sample_dir)
    df = read_complete_contacts(spark, sample_dir)
    retained_nodes = prune(trees, df)
    correct_df = (
        apply_pruning(trees, retained_nodes)
        .route_through_all(df)
        .filter("node_class = y")
    )
    expected = retained_nodes.filter("node_path = 'T'").select("model_id", "n_right")
    assert_rows(correct_df.groupBy("model_id").count(), expected)


@pytest.fixture(scope="module")
def many_trees_dir(tmp_path_factory):
    """Write three calls labelled "no" and 1,001 single-leaf trees, of which only the last predicts "yes"."""
    leaf = {"node_path": "T", "yes_share": 0.0}
    trees = [
        leaf | {"model_id": i, "node_class": "yes" if i == 1_000 else "no"}
        for i in range(1_001)
    ]
    calls = [small_campaign.make_call(row_id=i, y="no") for i in range(3)]
    tables = small_campaign.TABLES | {"saved_trees": trees, "contacts": calls}
    return small_campaign.write(tmp_path_factory.mktemp("many"), tables)


def test_prune_trees_handles_many_trees(spark, many_trees_dir):
    expected = [
        (model_id, "T", True, 3, 0 if model_id == 1_000 else 3)
        for model_id in range(1_001)
    ]
    assert_rows(diagnosis.prune_trees(spark, many_trees_dir), expected)


def test_evaluate_outcomes_handles_many_trees(spark, many_trees_dir):
    result = diagnosis.evaluate_outcomes(spark, many_trees_dir)
    assert_matches_sql(result, diagnosis.EVALUATE_OUTCOMES_SQL, many_trees_dir)


def test_compare_trees_handles_many_trees(spark, many_trees_dir):
    pairs_df = diagnosis.compare_trees(spark, many_trees_dir)
    counts_df = pairs_df.groupBy(
        pairs_df.model_b == 1_000, "n", "n_agree", "both_right", "only_a_right"
    ).count()
    assert_rows(counts_df, [(False, 3, 3, 3, 0, 499_500), (True, 3, 0, 0, 3, 1_000)])
