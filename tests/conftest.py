"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from tabclass.session import build_session, create_child_session
from tests import small_campaign


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
    }
    session = build_session("tabclass tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of generated campaign tables at the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    """Directory of handwritten campaign tables that cover edge cases."""
    return small_campaign.write(tmp_path_factory.mktemp("small"), small_campaign.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of campaign tables that are all empty except for ``saved_trees``."""
    tables = {
        name: rows if name == "saved_trees" else []
        for name, rows in small_campaign.TABLES.items()
    }
    return small_campaign.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def fixed_partitions(spark):
    """Session with 16 shuffle partitions and AQE disabled, so small partitions are not coalesced."""
    return create_child_session(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    )


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower all size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr("tabclass.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("tabclass.operators.ordering.WINDOW_ROWS", 12)
    monkeypatch.setattr("tabclass.operators.encoding.INLINE_CATEGORIES", 5)
    monkeypatch.setattr("tabclass.operators.sampling.FETCH_ROWS", 0)
    monkeypatch.setattr("tabclass.sources.batches.CHUNK_CELLS", 2)
    monkeypatch.setattr("tabclass.storage.scratch.LOCAL_ROWS", 0)
    monkeypatch.setattr("tabclass.trees.crown.FETCHED_NUMBERS", 0)
    monkeypatch.setattr("tabclass.trees.model.INLINE_NODES", 0)
    monkeypatch.setattr("tabclass.trees.model.BROADCAST_TREE_BYTES", 0)
    monkeypatch.setattr("tabclass.trees.pruning.TASK_NODES", 0)
    monkeypatch.setattr("tabclass.trees.pruning.PIECE_LEVELS", 3)
