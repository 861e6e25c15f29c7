"""Incrementally loaded tables reach the same state regardless of load boundaries and restarts."""

import pytest

from tabclass.campaign import ROLES
from tabclass.operators.outcomes import label_requests
from tabclass.plans import incremental
from tabclass.queries import scoring
from tabclass.queries.inputs import load_latest_tree
from tabclass.schema import Roles
from tabclass.sources.tables import read_table
from tabclass.storage.loaded_table import IncrementalTable
from tabclass.storage.versions import Versions
from tests.helpers import assert_matches_sql, assert_rows, crash_before_commit
from tests.small_campaign import TABLES, write_table


@pytest.mark.parametrize("n_loads", [1, 9])
def test_predictions_are_independent_of_load_boundaries(
    spark, small_dir, tmp_path, n_loads
):
    requests = read_table(spark, small_dir, "prospects")
    tree = load_latest_tree(spark, small_dir)
    table = incremental.upsert_predictions(requests, tree, str(tmp_path), n_loads)
    assert_matches_sql(
        table.read().drop("sent_at"), scoring.UPSERT_PREDICTIONS_SQL, small_dir
    )


def test_upsert_resumes_after_crash_and_is_idempotent(spark, small_dir, tmp_path):
    requests = read_table(spark, small_dir, "prospects")
    tree = load_latest_tree(spark, small_dir)
    with crash_before_commit("predictions", after=1):
        incremental.upsert_predictions(requests, tree, str(tmp_path), n_loads=4)
    for _ in range(2):
        table = incremental.upsert_predictions(requests, tree, str(tmp_path), n_loads=1)
        assert table.versions.current().number == 2
    assert_matches_sql(
        table.read().drop("sent_at"), scoring.UPSERT_PREDICTIONS_SQL, small_dir
    )
    null_key_requests = {
        (row["request_id"],)
        for row in TABLES["prospects"]
        if row["prospect_id"] is None
    }
    assert_rows(
        IncrementalTable(spark, f"{tmp_path}/quarantine").read().select("request_id"),
        null_key_requests,
    )


def test_merge_outcomes_resumes_after_crash(spark, small_dir, tmp_path):
    requests, outcomes = (
        read_table(spark, small_dir, name) for name in ("prospects", "outcomes")
    )
    with crash_before_commit("labelled", after=1):
        incremental.merge_outcomes(requests, outcomes, ROLES, str(tmp_path), n_loads=5)
    table = incremental.merge_outcomes(
        requests, outcomes, ROLES, str(tmp_path), n_loads=2
    )
    assert_matches_sql(
        table.read().drop("decided_at"), scoring.MERGE_OUTCOMES_SQL, small_dir
    )

    def get_rejection_reason(outcome):
        if None in outcome.values():
            return "incomplete"
        sent_times = [
            r["sent_at"]
            for r in TABLES["prospects"]
            if r["prospect_id"] == outcome["prospect_id"]
        ]
        return (
            None
            if any(
                sent_at and sent_at <= outcome["decided_at"] for sent_at in sent_times
            )
            else "no_request"
        )

    rejected = {
        (row["outcome_id"], get_rejection_reason(row))
        for row in TABLES["outcomes"]
        if get_rejection_reason(row)
    }
    assert_rows(
        IncrementalTable(spark, f"{tmp_path}/quarantine")
        .read()
        .select("outcome_id", "reason"),
        rejected,
    )


@pytest.mark.parametrize(
    ("source", "kept"), [("prospects", "predictions"), ("outcomes", "labelled")]
)
def test_new_file_is_ingested_regardless_of_arrival_times(
    spark, small_dir, tmp_path, source, kept
):
    def run_load(output_dir):
        source_df = read_table(spark, str(tmp_path), source)
        if source == "prospects":
            incremental.upsert_predictions(
                source_df, load_latest_tree(spark, small_dir), output_dir, n_loads=2
            )
        else:
            incremental.merge_outcomes(
                read_table(spark, small_dir, "prospects"),
                source_df,
                ROLES,
                output_dir,
                2,
            )
        return [
            IncrementalTable(spark, f"{output_dir}/{name}")
            for name in (kept, "quarantine")
        ]

    # Both files have the same maximum arrived_at, so most rows in the second file are late data.
    max_arrival = {"arrived_at": max(row["arrived_at"] for row in TABLES[source])}
    unique_rows = list(
        {
            row.get("outcome_id", row.get("request_id")): row for row in TABLES[source]
        }.values()
    )
    for i in range(2):
        *other_rows, last_row = unique_rows[i::2]
        write_table(
            tmp_path / f"{source}.parquet" / f"{i}.parquet",
            source,
            [*other_rows, last_row | max_arrival],
        )
        incremental_tables = run_load(f"{tmp_path}/continued")
    for table, rebuilt_table in zip(incremental_tables, run_load(f"{tmp_path}/fresh")):
        assert_rows(table.read(), rebuilt_table.read())

    version_numbers = [table.versions.current().number for table in incremental_tables]
    assert [
        table.versions.current().number for table in run_load(f"{tmp_path}/continued")
    ] == version_numbers


def test_outcome_labels_latest_request_at_or_before_decision_time(spark):
    requests = spark.createDataFrame(
        [(1, 7, 4, 10), (2, 7, 5, 20), (3, 7, 5, 30), (4, 7, 6, 40), (5, 7, None, 50)],
        "request_id LONG, prospect_id LONG, sent_at LONG, x LONG",
    )
    outcomes = spark.createDataFrame(
        [(1, 7, 5, "no"), (2, 7, 5, "yes"), (3, 7, 4, "later"), (4, 7, 9, None)],
        "outcome_id LONG, prospect_id LONG, decided_at LONG, y STRING",
    )
    assert_rows(
        label_requests(requests, outcomes, Roles("y", ("x",), ())),
        [(7, 3, 2, 5, 30, "yes")],
    )


def test_rejected_batches_are_quarantined_with_reason(spark, small_dir, tmp_path):
    scoring.score_batches(spark, small_dir, str(tmp_path))
    quarantine = Versions(spark, str(tmp_path)).current().read("quarantine")
    expected = [
        (4, "ragged", 0),
        (5, "ragged", 0),
        (6, "missing_column", 2),
        (7, "missing_column", 20),
    ]
    assert_rows(quarantine.selectExpr("batch_id", "reason", "size(missing)"), expected)
