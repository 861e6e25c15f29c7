"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import AbstractContextManager, ExitStack

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabclass.session import is_local
from tabclass.storage.folders import Folder

# Results with at most this many rows are inlined in the query plan instead of written to files.
LOCAL_ROWS = 10_000

_SETUP_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tabclass-"))
    return Folder(spark, configured_dir or sc.getCheckpointDir())


def scratch_folder(spark: SparkSession) -> AbstractContextManager[Folder]:
    """Return a context manager for a temporary folder in shared storage, deleted on exit."""
    return (get_shared_folder(spark) / "scratch").new_child(keep=False)


def resolve_output_path(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path``, defaulting to a new unique path in the shared folder."""
    return path or (get_shared_folder(spark) / "output" / uuid.uuid4().hex).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_sums(rows: DataFrame, *exprs: str) -> tuple[DataFrame, list[int]]:
    """Checkpoint ``rows`` and sum integer expressions over them without triggering another job."""
    observation = Observation()
    sums = (F.expr(f"sum({expr}) AS sum_{i}") for i, expr in enumerate(exprs))
    checkpointed_df = checkpoint(rows.observe(observation, *sums))
    return checkpointed_df, [total or 0 for total in observation.get.values()]


def materialize(rows: DataFrame, max_rows: int) -> DataFrame:
    """Checkpoint ``rows``, or collect them if ``max_rows``, a guaranteed upper bound, is small."""
    if max_rows > LOCAL_ROWS:
        return checkpoint(rows)
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)


class RollingTable:
    """A scratch table that is replaced on each iteration. Only the latest copy is retained."""

    def __init__(self, scratch: Folder):
        self._scratch = scratch
        self._latest = ExitStack()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may be derived from the previous copy, then delete that copy."""
        with self._latest.pop_all():
            return self._latest.enter_context(
                self._scratch.new_child(keep=False)
            ).write(rows)

    def close(self) -> None:
        self._latest.close()
