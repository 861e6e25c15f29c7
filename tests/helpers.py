"""Test helpers for result comparison and fault injection."""

from __future__ import annotations

import math
import threading
import tracemalloc
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tabclass.storage.folders import Folder


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 10)
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset, rounding doubles to ten decimal places."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in collected_rows)


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"extra: {list(actual_rows - expected_rows)[:5]}\nmissing: {list(expected_rows - actual_rows)[:5]}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's result for ``query`` over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(query)
        expected_types = [
            str(data_type).lower().replace("varchar", "string")
            for data_type in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(result_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_peak_bytes(action: Callable[[], object]) -> int:
    """Return the peak memory used by the Python objects and NumPy arrays that ``action`` allocates."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@contextmanager
def crash_before_commit(folder_name: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between writing a folder version and committing it, and expect the block to raise."""
    original_write_json = Folder.write_json
    commits = []

    def failing_write_json(self: Folder, name: str, content) -> None:
        if self.path.endswith(f"/{folder_name}/_commits"):
            commits.append(name)
            if len(commits) > after:
                raise RuntimeError("stopped by the test")
        original_write_json(self, name, content)

    with mock.patch.object(Folder, "write_json", failing_write_json):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def simulate_shuffle_loss(spark: SparkSession) -> Iterator[None]:
    """Simulate losing the worker that holds all shuffle output, once per Spark job in the block."""
    scala_context = spark.sparkContext._jsc.sc()
    host = scala_context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()
    affected_job_ids = set()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.03):
            active_job_ids = set(spark.sparkContext.statusTracker().getActiveJobsIds())
            if active_job_ids and active_job_ids.isdisjoint(affected_job_ids):
                affected_job_ids.update(active_job_ids)
                scala_context.dagScheduler().workerRemoved(
                    "worker", host, "lost by the test"
                )

    thread = threading.Thread(target=inject_worker_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert affected_job_ids, "no job ran long enough to lose anything"
