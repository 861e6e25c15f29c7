"""Tests for versioned publishing, incremental tables, and the shared scratch folder."""

from pathlib import Path
from unittest import mock

import pytest

from tabclass.plans.reporting import publish_results
from tabclass.storage.folders import Folder
from tabclass.storage.loaded_table import IncrementalTable
from tabclass.storage.scratch import RollingTable, scratch_folder, get_shared_folder
from tabclass.storage.versions import TableSubset, Versions
from tests.helpers import assert_rows, crash_before_commit


def test_write_divided_handles_overlapping_and_empty_subsets(spark, tmp_path):
    with Versions(spark, str(tmp_path)).publish() as version:
        version.write_divided(
            spark.range(4).selectExpr("id", "-id AS `a.b`"),
            low=TableSubset("id < 2", ["id"]),
            odd=TableSubset("id % 2 = 1", ["a.b", "id"], renamed={"id": "number"}),
            none=TableSubset("id > 9", ["a.b"]),
        )
    published = Versions(spark, str(tmp_path)).current()
    assert_rows(published.read("low"), [(0,), (1,)])
    assert_rows(published.read("odd").select("number", "`a.b`"), [(1, -1), (3, -3)])
    assert (published.read("none").columns, published.read("none").count()) == (
        ["a.b"],
        0,
    )


def test_special_strings_round_trip_through_parquet_and_csv(spark, tmp_path):
    # Synthetic class labels that CSV readers and writers tend to corrupt.
    labels = [None, "", " ", " a ", "NA", "null", "\\N", '"', '""', 'a,"b"']
    labels += ["a\\", "a\nb", "a\r\nb", "\r", "#", "\u00e9"]
    rows = [(label, labels[-i], i) for i, label in enumerate(labels)]
    predictions_df = spark.createDataFrame(
        rows, "actual STRING, predicted STRING, row_id LONG"
    )
    version = publish_results(predictions_df, str(tmp_path))
    assert_rows(version.read("predictions"), rows)
    assert_rows(version.read("predictions_csv"), rows)
    assert {"accuracy", "class_report", "confusion_matrix"} <= set(version.tables)


def test_republish_replaces_current_version_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    versions = Versions(spark, str(tmp_path))
    for n_rows in (3, 2):
        with versions.publish() as version:
            version.write("ids", spark.range(n_rows))
    assert_rows(versions.current().read("ids"), [(0,), (1,)])
    [previous_path] = versions.unused_paths()
    assert spark.read.parquet(f"{previous_path}/ids").count() == 3
    assert (tmp_path / "notes.txt").exists()


def test_concurrent_publish_fails_for_slower_writer(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    with pytest.raises(FileExistsError), versions.publish(
        writer="slow"
    ), versions.publish(writer="fast"):
        pass
    assert versions.current().notes == {"writer": "fast"}


def test_ensure_rebuilds_only_when_inputs_change(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    build_fn = mock.Mock()
    version_numbers = [
        versions.ensure(inputs, build_fn).number
        for inputs in [("a", 1), ("a", 1), ("a", 2)]
    ]
    assert (version_numbers, build_fn.call_count) == ([1, 1, 2], 2)


def test_appends_are_idempotent_across_replays_crashes_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tabclass.storage.loaded_table.MERGE_PARTS", 2)
    table = IncrementalTable(spark, f"{tmp_path}/log")
    for load_id in range(6):
        with crash_before_commit("log"):
            table.apply(load_id, spark.range(load_id, load_id + 1))
        table.apply(load_id, spark.range(load_id, load_id + 1))
        table.apply(load_id, spark.range(load_id, load_id + 1))
        assert_rows(table.read(), spark.range(load_id + 1))
    assert len(table.versions.current().notes["builds_on"]) == 1
    active_files = table.read().inputFiles()
    assert not any(
        path in file for path in table.versions.unused_paths() for file in active_files
    )


def test_upsert_ignores_stale_row_versions(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), key=["id"], version=["at"])
    for load_id, rows in enumerate(
        [[(1, 5, "a"), (2, None, "b")], [(1, 4, "late"), (2, 0, "c"), (3, 1, "d")]]
    ):
        table.apply(
            load_id, spark.createDataFrame(rows, "id LONG, at LONG, value STRING")
        )
    assert_rows(table.read(), [(1, 5, "a"), (2, 0, "c"), (3, 1, "d")])


def test_scratch_tables_use_shared_folder_and_are_cleaned_up(spark):
    with scratch_folder(spark) as scratch:
        assert scratch.path.startswith(spark.conf.get("spark.checkpoint.dir"))
        rolling_table = RollingTable(scratch)
        doubled_df = rolling_table.replace(
            rolling_table.replace(spark.range(3)).selectExpr("2 * id AS id")
        )
        assert_rows(doubled_df, [(0,), (2,), (4,)])
        assert len(scratch.random_children()) == 1
    assert not Path(scratch.path).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_existing_data_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, f"{tmp_path}/ids")
    folder.write(spark.range(1))
    with pytest.raises(Exception, match="already exists"):
        folder.write(spark.range(2))
