"""Check queries against hand-computed results for five synthetic calls, three requests and two trees."""

import pytest

from tabclass.queries import diagnosis, features, scoring, splitting, validation
from tests import small_campaign
from tests.helpers import assert_rows
from tests.small_campaign import START_TIME, make_call

# Row id 8 has the lowest hash, so it is the holdout row.
CALLS = [
    (0, 100, "cook", "no"),
    (1, 200, "clerk", "no"),
    (2, 300, "cook", "yes"),
    (3, 600, "cook", "no"),
    (8, 700, "pilot", "yes"),
]
# request_id, prospect_id, duration, job. Request 12 supersedes request 10 and is duplicated in the fixture.
REQUESTS = [(10, 1, 900, "cook"), (11, 2, 250, None), (12, 1, 500, "cook")]
NODES = [
    (1, "T", None, None, None, "no", 0.2),
    (2, "T", "duration", None, 500.0, "no", 0.3),
    (2, "TL", "job", "cook", 0.5, "no", 0.2),
    (2, "TLL", None, None, None, "no", 0.1),
    (2, "TLR", "duration", None, 250.0, "no", 0.4),
    (2, "TLRL", None, None, None, "no", 0.0),
    (2, "TLRR", None, None, None, "yes", 0.6),
    (2, "TR", None, None, None, "yes", 0.9),
]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    request_defaults = {"branch_id": 7, "sent_at": START_TIME, "arrived_at": START_TIME}
    tables = {
        "contacts": [
            make_call(**dict(zip(("row_id", "duration", "job", "y"), row)))
            for row in CALLS
        ],
        "prospects": [
            make_call(
                **request_defaults,
                **dict(zip(("request_id", "prospect_id", "duration", "job"), row))
            )
            for row in REQUESTS
        ],
        "saved_trees": [
            dict(zip(small_campaign.SCHEMAS["saved_trees"], node)) for node in NODES
        ],
    }
    tables["prospects"].append(tables["prospects"][-1])
    return small_campaign.write(tmp_path_factory.mktemp("tiny"), tables)


def test_leaf_rules(spark, tiny_dir):
    expected = [
        ("TLL", "duration", None, None, 500.0, 1, 0.0),
        ("TLL", "job", "cook", None, 0.5, 1, 0.0),
        ("TLRL", "duration", None, None, 250.0, 1, 0.0),
        ("TLRL", "job", "cook", 0.5, None, 1, 0.0),
        ("TLRR", "duration", None, 250.0, 500.0, 1, 1.0),
        ("TLRR", "job", "cook", 0.5, None, 1, 1.0),
        ("TR", "duration", None, 500.0, None, 2, 0.5),
    ]
    assert_rows(diagnosis.leaf_rules(spark, tiny_dir), expected)


def test_decision_paths(spark, tiny_dir):
    leaf_nulls = (None,) * 5
    expected = [
        (10, 0, "duration", None, 500.0, 900.0, "R", "no"),
        (10, 1, *leaf_nulls, "yes"),
        (11, 0, "duration", None, 500.0, 250.0, "L", "no"),
        (11, 1, "job", "cook", 0.5, 0.0, "L", "no"),
        (11, 2, *leaf_nulls, "no"),
        (12, 0, "duration", None, 500.0, 500.0, "L", "no"),
        (12, 1, "job", "cook", 0.5, 1.0, "R", "no"),
        (12, 2, "duration", None, 250.0, 500.0, "R", "no"),
        (12, 3, *leaf_nulls, "yes"),
    ]
    assert_rows(diagnosis.decision_paths(spark, tiny_dir), expected)


def test_compare_trees(spark, tiny_dir):
    assert_rows(diagnosis.compare_trees(spark, tiny_dir), [(1, 2, 5, 2, 2, 1, 2)])


def test_errors_by_category(spark, tiny_dir):
    job_errors_df = (
        diagnosis.errors_by_category(spark, tiny_dir)
        .filter("column_name = 'job'")
        .drop("column_name")
    )
    assert_rows(
        job_errors_df,
        [("cook", 3, 1, 1 / 3), ("clerk", 1, 0, 0.0), ("pilot", 1, 0, 0.0)],
    )


def test_split_balance(spark, tiny_dir):
    expected = [
        ("job", "cook", 3, 0, 0.0, False),
        ("job", "clerk", 1, 0, 0.0, False),
        ("job", "pilot", 0, 1, 1.0, True),
        ("y", "no", 3, 0, 0.0, False),
        ("y", "yes", 1, 1, 0.5, False),
    ]
    assert_rows(
        splitting.split_balance(spark, tiny_dir).filter("column_name IN ('job', 'y')"),
        expected,
    )


def test_best_prospects(spark, tiny_dir):
    assert_rows(
        scoring.best_prospects(spark, tiny_dir),
        [(7, 1, 1, 12, 0.6), (7, 2, 2, 11, 0.1)],
    )


def test_majority_baseline(spark, tiny_dir):
    assert_rows(validation.majority_baseline(spark, tiny_dir), [("no", 4, 1, 0.0, 0.0)])


def test_feature_drift(spark, tiny_dir):
    # duration <= 200 in 2/5 calls and 0/3 requests. job is "cook" in 3/5 calls and 2/2 non-null requests.
    drift_df = features.feature_drift(spark, tiny_dir).filter(
        "feature IN ('duration', 'job')"
    )
    assert_rows(drift_df, [("duration", 5, 3, 0, 0.4), ("job", 5, 2, 1, 0.4)])
