"""Tests for task memory usage and shuffle and broadcast size when fitting and scoring large trees."""

import pickle
import random
import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tabclass.campaign import ROLES
from tabclass.queries import training, validation
from tabclass.schema import Roles
from tabclass.trees import blocks, subtree
from tabclass.trees.classifier import Classifier
from tabclass.trees.routing import END_NODE_COLUMNS, BranchRouter
from tabclass.trees.walker import TreeWalker
from tests import small_campaign
from tests.helpers import assert_rows, measure_peak_bytes


def test_walker_uses_few_bytes_per_node_regardless_of_depth():
    split_paths = ["T" + "R" * depth for depth in range(400)]
    split_nodes = [
        dict(node_path=path, feature_no=0, threshold=float(depth))
        for depth, path in enumerate(split_paths)
    ]
    leaves = [
        dict(node_path=path + "L", feature_no=None, threshold=None)
        for path in split_paths
    ]
    common_fields = dict(model_id=0, category="unused", node_class="no", yes_share=0.25)
    nodes = pa.Table.from_pylist(
        [node | common_fields for node in split_nodes + leaves]
    )
    walker = TreeWalker(nodes, 1, "T", END_NODE_COLUMNS)

    end_nodes = walker.ends(
        pa.array([0, 0, 0, 7, None]), [pa.array([0.0, 300.0, 999.0, 0.0, 0.0])]
    )
    expected_paths = ["TL", split_paths[300] + "L", split_paths[-1]]
    expected = [
        dict(node_path=path, node_class="no", yes_share=0.25) for path in expected_paths
    ]
    assert end_nodes.to_pylist() == [*expected, None, None]
    assert len(pickle.dumps(vars(walker))) < 25 * len(nodes)


def test_fit_writes_no_row_level_data_and_handles_partitions_with_different_values(
    spark,
):
    roles = Roles("y", ("a", "b"), ())
    label_expr = "IF(a >= 45000 OR b = 0, 'yes', 'no') AS y"
    df = spark.range(0, 500_000, numPartitions=2).selectExpr(
        "id DIV 10 AS a", "id % 100 AS b", label_expr
    )
    original_write = DataFrameWriter.parquet
    written_row_counts = []

    def spy_write(self, path, **options):
        original_write(self, path, **options)
        written_row_counts.append(spark.read.parquet(path).count())

    with mock.patch.object(DataFrameWriter, "parquet", spy_write):
        nodes_df = Classifier.fit(df, roles).tree.nodes
    split_nodes = [("T", "a", 44_999.5, 500_000), ("TL", "b", 0.5, 450_000)]
    leaves = [
        ("TLL", None, None, 4_500),
        ("TLR", None, None, 445_500),
        ("TR", None, None, 50_000),
    ]
    assert_rows(
        nodes_df.select("node_path", "feature", "threshold", "n"), split_nodes + leaves
    )
    assert max(written_row_counts) < 500


def test_chunks_decode_to_one_row_per_input_row_and_model(monkeypatch):
    monkeypatch.setattr(blocks, "_CHUNK_BYTES", 20_000)
    model_id_lists = [[1, 2], [None], [], [2, None, -3]]
    rows = [
        dict(model_ids=model_id_lists[i % 4], label=i % 3, features=[i / 7, i % 2])
        for i in range(1_100)
    ]
    chunks = list(blocks.encode_chunks(pa.Table.from_pylist(rows).to_batches(100), 3))
    assert len(chunks) > 1
    assert_rows(
        [
            row.values()
            for batch in blocks.decode_chunks(chunks, 3)
            for row in batch.to_pylist()
        ],
        [
            (model_id, row["label"], row["features"])
            for row in rows
            for model_id in row["model_ids"]
        ],
    )


@pytest.fixture(scope="module")
def calls_dir(tmp_path_factory):
    """Return a directory of synthetic calls whose random labels produce a large tree."""
    choice = random.Random(0).choice
    calls = [
        small_campaign.make_call(
            row_id=i,
            age=choice(range(18, 90)),
            duration=choice(range(900)),
            y=choice("ab"),
        )
        for i in range(300)
    ]
    return small_campaign.write(
        tmp_path_factory.mktemp("calls"), small_campaign.TABLES | {"contacts": calls}
    )


@pytest.mark.parametrize(
    "query",
    [training.train_and_score, training.train_and_evaluate, training.predict_holdout],
)
def test_broadcast_tree_excludes_node_paths(spark, calls_dir, monkeypatch, query):
    expected = query(spark, calls_dir).collect()
    monkeypatch.setattr("tabclass.trees.model.INLINE_NODES", 0)
    with mock.patch.object(
        spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
    ) as broadcast_spy:
        assert_rows(query(spark, calls_dir), expected)
    [call] = broadcast_spy.call_args_list
    assert not re.search(b"T[LR]{4}", pickle.dumps(call.args))


def get_shuffled_columns(spark, data_dir, query):
    """Return the columns that are shuffled when the fitted tree is too large to broadcast."""
    expected = query(spark, data_dir).collect()
    original_route = BranchRouter.route
    with (
        mock.patch.multiple(
            "tabclass.trees.model", INLINE_NODES=100, BROADCAST_TREE_BYTES=5_000
        ),
        mock.patch.object(
            BranchRouter, "route", autospec=True, side_effect=original_route
        ) as route_spy,
    ):
        assert_rows(query(spark, data_dir), expected)
    [call] = route_spy.call_args_list
    _, df, select_exprs = call.args
    return df.selectExpr(*select_exprs).columns


def test_tree_comparison_shuffles_only_class_columns(spark, calls_dir):
    assert get_shuffled_columns(spark, calls_dir, training.retrain_and_promote) == [
        "_saved_class",
        "y",
    ]


def test_scoring_shuffles_only_keys_and_features(spark, calls_dir):
    shuffled_columns = get_shuffled_columns(spark, calls_dir, training.reload_and_score)
    assert shuffled_columns == ["request_id", *ROLES.features, "model_id"]


@pytest.mark.parametrize(
    ("n", "n_bytes"), [(127, 1), (128, 2), (32_767, 2), (32_768, 4)]
)
def test_cached_counts_use_smallest_integer_dtype(n, n_bytes):
    zeros = np.zeros(n, np.int64)
    counter = subtree._FeatureCounter(np.array([0.0, 1.0]))
    cells = counter.cells(
        subtree._Level(zeros, zeros, np.array([[n]]), np.array([True]), None), zeros
    )
    assert (cells.counts.tolist(), counter._table.itemsize) == ([[n]], n_bytes)


def test_depth_sweep_shuffles_only_model_id_and_label(spark, calls_dir):
    assert get_shuffled_columns(spark, calls_dir, validation.depth_sweep) == [
        "model_id",
        "y",
    ]


def test_subtree_levels_are_yielded_lazily():
    ranks = np.arange(60)
    params = subtree.TreeParams(1, 0, None, 1e-12)
    with mock.patch.object(subtree, "describe", wraps=subtree.describe) as describe_spy:
        levels = subtree.grow_from_ranks(
            (0, "T"), ranks % 2, [ranks], [ranks * 1.0], params
        )
        assert (next(levels)["node_path"].to_pylist(), describe_spy.call_count) == (
            ["T"],
            1,
        )
        assert [len(level) for level in levels] == [2] * 59


def grow_noisy_levels(n_rows, max_depth):
    """Return the levels of a wide tree fitted on random features, with labels based on their sum plus noise."""
    rng = np.random.default_rng(0)
    ranks = rng.integers(5_000, size=(4, n_rows), dtype=np.uint16)
    labels = (ranks.sum(axis=0) > rng.normal(10_000, 8_000, n_rows)).astype(np.uint8)
    params = subtree.TreeParams(4, 1, max_depth, 1e-12)
    return subtree.grow_from_ranks(
        (0, "T"), labels, ranks, [np.arange(5_000.0)] * 4, params
    )


def test_peak_memory_is_bounded_for_wide_subtree_levels():
    levels = grow_noisy_levels(600_000, max_depth=11)
    assert measure_peak_bytes(lambda: list(levels)) < 90 * 600_000


@pytest.mark.parametrize("part_rows", [1, 100])
def test_batched_subtree_growth_produces_same_nodes(monkeypatch, part_rows):
    unbatched = list(grow_noisy_levels(1_000, max_depth=None))
    monkeypatch.setattr(subtree, "_PART_ROWS", part_rows)
    batched = list(grow_noisy_levels(1_000, max_depth=None))
    assert len(batched) > len(unbatched)
    assert pa.concat_tables(batched).sort_by("node_path") == pa.concat_tables(
        unbatched
    ).sort_by("node_path")


def test_counting_high_cardinality_feature_allocates_one_integer_per_row():
    row_ids = np.arange(300_000)
    node = row_ids % 2 * 999
    label = row_ids % 3
    rank = row_ids % 5
    values = np.arange(5_000.0)

    def count_cells():
        return subtree._count_cells(node, label, rank, values, (3, 1_000))

    cells = count_cells()
    assert list(zip(cells.node, cells.rank)) == [
        (node_id, value) for node_id in (0, 999) for value in range(5)
    ]
    assert cells.counts.tolist() == [[10_000] * 10] * 3
    assert measure_peak_bytes(count_cells) < 12 * len(row_ids)


def test_subtree_blocks_are_copied_only_once():
    layout = blocks.RecordLayout([np.arange(200.0)] * 3, n_numeric=3, n_classes=2)
    record_blocks = [bytes([i, i + 1, i + 2, i % 2]) * 10_000 for i in range(50)]
    batch = pa.record_batch(
        {"node": [0] * len(record_blocks), "records": record_blocks}
    )
    batches = [batch[:20], batch[20:]]
    assert np.column_stack(layout.columns(batches)).tobytes() == b"".join(record_blocks)
    assert measure_peak_bytes(lambda: layout.columns(batches)) < 1.2 * batch.nbytes
