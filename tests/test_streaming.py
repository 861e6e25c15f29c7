"""Tests that streams match batch results regardless of batching, duplicates, late data or restarts."""

import random
import shutil
import threading
from unittest import mock

import pytest

from tabclass import Classifier, Encoder, Field, Limits, Roles
from tabclass.campaign import ROLES
from tabclass.queries import streams
from tabclass.queries.inputs import read_input_stream
from tabclass.sources.tables import read_table
from tabclass.storage.loaded_table import IncrementalTable
from tabclass.streaming.feed import append_to_folder, deduplicate_stream
from tabclass.streaming.ingest import ingest_csv
from tabclass.streaming.retraining import LiveModel
from tests.helpers import assert_matches_sql, assert_rows, crash_before_commit
from tests.small_campaign import START_TIME, TABLES, write_table


class StreamSourceFolder:
    """An input folder of static tables and streamed tables that receive one file at a time."""

    def __init__(self, folder, small_dir, streamed_tables):
        self.folder = folder
        self.path = str(folder)
        self.streamed = streamed_tables
        self.n_files = 0
        shutil.copytree(
            small_dir,
            folder,
            ignore=shutil.ignore_patterns(*(f"{n}.*" for n in streamed_tables)),
        )

    def add(self, name, rows):
        self.n_files += 1
        write_table(
            self.folder / f"{name}.parquet" / f"{self.n_files}.parquet", name, rows
        )

    def add_third(self, batch_index):
        """Add a random third of each streamed table, so duplicates and join matches span batches."""
        for name in self.streamed:
            self.add(
                name,
                random.Random(3).sample(TABLES[name], len(TABLES[name]))[
                    batch_index::3
                ],
            )


@pytest.mark.parametrize(
    ("name", "source", "stored"),
    [
        ("stream_vocabulary", "contacts", "vocabulary"),
        ("stream_unseen_categories", "prospects", "unseen"),
        ("stream_confusion_matrix", "label_pairs", "cells"),
    ],
)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, small_dir, tmp_path, name, source, stored
):
    inputs = StreamSourceFolder(tmp_path / "in", small_dir, [source])
    run_query = getattr(streams, name)
    original_apply = IncrementalTable.apply

    def apply_then_crash(*args):
        original_apply(*args)
        raise RuntimeError("stopped after the commit")

    inputs.add_third(0)
    run_query(spark, inputs.path, f"{tmp_path}/out")
    inputs.add_third(1)
    with crash_before_commit(stored):
        run_query(spark, inputs.path, f"{tmp_path}/out")
    with mock.patch.object(IncrementalTable, "apply", apply_then_crash):
        with pytest.raises(Exception, match="stopped after the commit"):
            run_query(spark, inputs.path, f"{tmp_path}/out")
    inputs.add_third(2)
    result_df = run_query(spark, inputs.path, f"{tmp_path}/out")
    assert_matches_sql(result_df, getattr(streams, f"{name.upper()}_SQL"), small_dir)


@pytest.mark.parametrize("name", ["stream_score", "stream_match_outcomes"])
def test_deduplication_and_join_state_survives_restarts(
    spark, small_dir, tmp_path, name
):
    inputs = StreamSourceFolder(tmp_path / "in", small_dir, ["prospects", "outcomes"])
    for batch_index in range(3):
        inputs.add_third(batch_index)
        result_df = getattr(streams, name)(spark, inputs.path, f"{tmp_path}/out")
        # Simulate a crash just before the batch is recorded in the checkpoint's commit log.
        for commit_file in (tmp_path / "out" / "checkpoint" / "commits").glob(
            f"*{batch_index}*"
        ):
            commit_file.unlink()
    assert_matches_sql(result_df, getattr(streams, f"{name.upper()}_SQL"), small_dir)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    skewed_df = spark.range(30_000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, 1, id) AS id"
    )
    skewed_df.write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema(skewed_df.schema).parquet(f"{tmp_path}/in")
    feed = append_to_folder(
        deduplicate_stream(stream_df, "id"), f"{tmp_path}/out", "ids", every=None
    )
    assert_rows(feed.finish(), skewed_df.distinct())
    [state_operator] = feed.query.lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10


@pytest.mark.parametrize(
    ("hot", "least_tasks"), [("cook", 7), ("pilot", 3)], ids=["known", "unseen"]
)
def test_skewed_stream_category_is_spread_across_partitions(
    fixed_partitions, as_if_huge, tmp_path, hot, least_tasks
):
    def make_skewed_df(job):
        df = fixed_partitions.range(1_600, numPartitions=16)
        return df.selectExpr(
            f"IF(id % 2 = 0, '{job}', 'job ' || id) AS job", "'no' AS y"
        )

    encoder = Encoder.fit(make_skewed_df("cook"), Roles("y", (), ("job",)))
    make_skewed_df(hot).write.parquet(f"{tmp_path}/in")
    fixed_partitions.conf.set("spark.sql.files.minPartitionNum", "16")
    stream_df = fixed_partitions.readStream.schema("job STRING").parquet(
        f"{tmp_path}/in"
    )
    marked_df = encoder.mark_unseen(stream_df).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    result_df = append_to_folder(
        marked_df, f"{tmp_path}/out", "marked", every=None
    ).finish()
    assert result_df.selectExpr("count(*)", "sum(size(unseen))").first() == (
        1_600,
        0 if hot == "cook" else 800,
    )
    assert (
        result_df.filter(result_df.job == hot).select("task").distinct().count()
        >= least_tasks
    )


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    folder = tmp_path / "in"
    output = f"{tmp_path}/out"
    fields = [Field("n", "bigint"), Field("y", "string")]
    folder.mkdir()
    assert ingest_csv(spark, str(folder), fields, output).finish().isEmpty()

    # Synthetic CSV exports, each deliberately malformed.
    (folder / "a.csv").write_text("n,y\n1,no\n2,\nx,no\n\n")
    with crash_before_commit("files"):
        ingest_csv(spark, str(folder), fields, output).finish()
    (folder / "b.csv").write_text("y\nno\n")
    file_stats_df = ingest_csv(spark, str(folder), fields, output).finish()

    stats_by_name_df = file_stats_df.selectExpr("right(file, 5)", "* EXCEPT (file)")
    assert_rows(stats_by_name_df, [("a.csv", 2, 1, 1), ("b.csv", 0, 1, 0)])
    assert_rows(
        IncrementalTable(spark, f"{output}/records").read().select("n", "y"),
        [(1, "no"), (2, None)],
    )
    quarantine_df = (
        IncrementalTable(spark, f"{output}/quarantine").read().select("text", "reason")
    )
    assert_rows(
        quarantine_df,
        [("x,no", "bad_number"), ("y", "bad_header"), ("no", "bad_header")],
    )


def make_unseen_job_requests(ids):
    """Build scoring requests whose job category is absent from the training data."""
    base_row = TABLES["contacts"][0] | {
        "job": "pilot",
        "sent_at": START_TIME,
        "arrived_at": START_TIME,
    }
    return [base_row | {"request_id": i, "prospect_id": i} for i in ids]


def make_positive_outcomes(ids):
    base_row = {"y": "at once", "decided_at": START_TIME, "arrived_at": START_TIME}
    return [base_row | {"outcome_id": i, "prospect_id": i} for i in ids]


def test_live_model_retrains_on_outcomes_across_restarts(spark, small_dir, tmp_path):
    inputs = StreamSourceFolder(tmp_path / "in", small_dir, ["prospects", "outcomes"])

    def restart():
        return LiveModel(
            read_table(spark, small_dir, "contacts"),
            ROLES,
            f"{tmp_path}/out",
            0.05,
            Limits(),
        )

    inputs.add("prospects", make_unseen_job_requests(range(10)))
    restart().score(read_input_stream(spark, inputs.path, "prospects")).finish()
    inputs.add("outcomes", make_positive_outcomes(range(2)))
    restart().learn(read_input_stream(spark, inputs.path, "outcomes")).finish()
    assert restart().models.current().number == 1

    inputs.add("outcomes", make_positive_outcomes(range(10)))
    with crash_before_commit("model"):
        restart().learn(read_input_stream(spark, inputs.path, "outcomes")).finish()
    restart().learn(read_input_stream(spark, inputs.path, "outcomes")).finish()

    inputs.add("prospects", make_unseen_job_requests(range(8, 12)))
    predictions_df = (
        restart().score(read_input_stream(spark, inputs.path, "prospects")).finish()
    )
    expected = [(i, 1, False) for i in range(10)] + [(10, 2, True), (11, 2, True)]
    assert_rows(
        predictions_df.selectExpr(
            "request_id", "model_version", "predicted = 'at once'"
        ),
        expected,
    )


def test_live_model_default_tree_depth_matches_other_jobs(spark, tmp_path):
    alternating_df = spark.range(20).selectExpr(
        "id AS x", "IF(id % 2 = 0, 'no', 'yes') AS y"
    )
    nodes_df = (
        LiveModel(alternating_df, Roles("y", ("x",), ()), str(tmp_path))
        .models.current()
        .read("nodes")
    )
    assert nodes_df.selectExpr("max(length(node_path)) - 1").first()[0] == 19


def test_scoring_continues_during_refit(spark, small_dir, tmp_path):
    inputs = StreamSourceFolder(tmp_path / "in", small_dir, ["prospects", "outcomes"])
    model = LiveModel(
        read_table(spark, small_dir, "contacts"), ROLES, f"{tmp_path}/out"
    )
    refit_started = threading.Event()
    resume_refit = threading.Event()
    original_fit = Classifier.fit

    def blocking_fit(*args):
        refit_started.set()
        assert resume_refit.wait(120)
        return original_fit(*args)

    def score_requests(ids):
        inputs.add("prospects", make_unseen_job_requests(ids))
        scoring_feed.query.processAllAvailable()

    inputs.add("prospects", [])
    inputs.add("outcomes", make_positive_outcomes(range(3)))
    scoring_feed = model.score(
        read_input_stream(spark, inputs.path, "prospects"), every="200 milliseconds"
    )
    try:
        score_requests(range(3))
        with mock.patch.object(Classifier, "fit", blocking_fit):
            training_feed = model.learn(
                read_input_stream(spark, inputs.path, "outcomes")
            )
            assert refit_started.wait(120)
            score_requests([3])
            resume_refit.set()
            training_feed.finish()
        score_requests([4])
    finally:
        resume_refit.set()
        scoring_feed.query.stop()
    assert_rows(
        scoring_feed.read().select("request_id", "model_version"),
        enumerate([1, 1, 1, 1, 2]),
    )
