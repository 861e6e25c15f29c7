"""Tests for column roles, row filtering and column selection."""

import pytest

from tabclass.functions.sql_text import literal
from tabclass.operators import selection
from tabclass.schema import Field, MissingColumnError, Roles
from tests.helpers import assert_rows

ROLES = Roles("y", ("x",), ("c",))


def test_unlisted_features_default_to_numeric():
    roles = Roles.assign(
        ["row_id", "b", "c", "a", "note", "y"], "y", ["c"], ignore=["note"]
    )
    assert roles.features == ("b", "a", "c")


@pytest.mark.parametrize(
    ("label", "categorical"), [("absent", ["c"]), ("y", ["absent"])]
)
def test_assign_reports_missing_column(label, categorical):
    with pytest.raises(MissingColumnError, match="absent"):
        Roles.assign(["x", "c", "y"], label, categorical)


def test_assign_rejects_column_with_multiple_roles():
    with pytest.raises(ValueError, match="more than one role: y"):
        Roles.assign(["x", "y"], "y", ["y"])


def test_field_rejects_unsupported_type():
    with pytest.raises(ValueError, match="date"):
        Field("born", "date")


@pytest.mark.parametrize(
    "step",
    [selection.filter_complete_rows, selection.drop_label, selection.select_by_role],
)
@pytest.mark.parametrize("absent", ["x", "c", "y"])
def test_selection_reports_missing_column(spark, step, absent):
    df = spark.sql("SELECT 1 AS row_id, 2 AS x, 'a' AS c, 'no' AS y").drop(absent)
    with pytest.raises(MissingColumnError, match=f": {absent}$"):
        step(df, ROLES)


def test_every_row_is_either_complete_or_quarantined(spark):
    rows = [
        (1, 0.0, "", "no"),
        (2, float("nan"), None, "no"),
        (3, float("-inf"), "a", None),
    ]
    df = spark.createDataFrame(rows, "row_id LONG, x DOUBLE, c STRING, y STRING")
    assert_rows(selection.filter_complete_rows(df, ROLES), rows[:1])
    quarantined_df = selection.filter_incomplete_rows(df, ROLES).select(
        "row_id", "offending"
    )
    assert_rows(quarantined_df, [(2, ["x", "c"]), (3, ["x", "y"])])


def test_sql_literals_round_trip(spark):
    values = [
        "",
        "it's",
        "a\\nb",
        "${spark.master}",
        "-- x",
        "\n\0\u00e9\U0001f600",
        None,
    ]
    values += [0.1, -1e-320, 1.7976931348623157e308, float("-inf"), -(2**63), 2**63 - 1]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
