"""Tests for the feature matrix layout and the handling of unseen categories."""

import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from tabclass import campaign
from tabclass.operators.encoding import Encoder, UnseenCategoryError
from tabclass.operators.vectors import with_feature_vector
from tabclass.queries.inputs import read_complete_contacts
from tabclass.schema import Roles
from tabclass.trees.growth import Limits
from tabclass.trees.model import Trees
from tests.helpers import assert_rows

ROLES = Roles("y", ("x",), ("shop", "line"))
SCHEMA = "row_id LONG, x LONG, shop STRING, line STRING, y STRING"


@pytest.fixture(scope="module")
def encoder(spark):
    rows = [
        (1, 5, "web", "phone", "no"),
        (2, 0, "web", "phone", "no"),
        (3, 999, "", "phone", "later"),
    ]
    return Encoder.fit(spark.createDataFrame(rows, SCHEMA), ROLES)


def test_single_category_column_keeps_its_one_hot_slot(encoder):
    assert encoder.n_slots == 4
    expected = [
        ("shop", "", 0, 1, 1),
        ("shop", "web", 1, 2, 2),
        ("line", "phone", 0, 3, 3),
    ]
    assert_rows(encoder.vocabulary(), expected)


def test_classes_are_indexed_by_name_not_frequency(encoder):
    assert [encoder.class_index(label) for label in ("later", "no", "yes")] == [
        0,
        1,
        -1,
    ]


def test_unseen_categories_encode_as_all_zeros(spark, encoder):
    df = spark.createDataFrame(
        [(7, 2, "Web", "phone", None), (8, 0, "", None, None)], SCHEMA
    )
    assert_rows(encoder.matrix(df, "row_id"), [(7, 0, 2.0), (7, 3, 1.0), (8, 1, 1.0)])
    vectors = [
        list(row.features.toArray())
        for row in with_feature_vector(df, encoder).collect()
    ]
    assert vectors == [[2, 0, 0, 1], [0, 1, 0, 0]]
    assert_rows(
        encoder.mark_unseen(df).select("row_id", "unseen"),
        [(7, ["shop"]), (8, ["line"])],
    )


def test_unseen_category_error_reports_column_and_value(spark, encoder):
    encoder.require_seen(
        spark.createDataFrame([(7, 12345, "web", "phone", "placeholder")], SCHEMA)
    )
    with pytest.raises(UnseenCategoryError, match="line: 'mail'"):
        encoder.require_seen(
            spark.createDataFrame([(7, 2, "web", "mail", "no")], SCHEMA)
        )


@pytest.mark.parametrize("huge", [False, True])
def test_high_cardinality_column_round_trips(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    shop_expr = "IF(id % 3 = 0, 'common', concat('shop ', id)) AS shop"
    df = spark.range(600).selectExpr(
        "id AS row_id", "id AS x", shop_expr, "'phone' AS line", "'no' AS y"
    )
    encoder = Encoder.fit(df, ROLES)
    decoded_df = encoder.decode(
        encoder.index(df, {"shop": "place"}), {"shop": "place"}, "again"
    )
    shops = [row.shop for row in df.collect()]
    categories = sorted(set(shops))
    assert_rows(
        decoded_df.select("shop", "place", "again"),
        [(name, categories.index(name), name) for name in shops],
    )


def test_shallow_tree_predictions_match_spark_ml(spark, sample_dir):
    contacts_df = read_complete_contacts(spark, sample_dir)
    encoder = Encoder.fit(contacts_df, campaign.ROLES)
    train_df = with_feature_vector(encoder.index(contacts_df, {"y": "label"}), encoder)
    spark_ml_df = (
        DecisionTreeClassifier(maxDepth=3, maxBins=2_000)
        .fit(train_df)
        .transform(train_df)
    )
    predictions_df = Trees.fit(contacts_df, encoder, Limits(max_depth=3)).route(
        spark_ml_df
    )
    decoded_df = encoder.decode(predictions_df, {"y": "prediction"}, "their_class")
    assert decoded_df.filter("their_class != node_class").isEmpty()
