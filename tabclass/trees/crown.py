"""Grow the top levels of the trees, where there are few open nodes, with at most one aggregation per level.

Spark counts the rows by node, feature, value and class. While the counts stay within a fixed size limit,
they are collected to the driver, which computes the best splits. Once each feature's values are known,
the rows are packed into ``blocks`` at about one byte per feature. Every pass reads only those blocks and
routes rows through the splits made so far, so a level needs no join and materializes nothing.
The splits are identical to those found by ``splits``, which takes over when the counts exceed the limit.

Trees are often unbalanced, with successive splits each separating only a few rows. Each pass therefore
also speculatively counts the rows that the next-best splits would separate. If one of those is chosen at
the next level, that level needs no pass. A wrong guess adds a little counting but never changes the tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tabclass.functions.sql_text import literal
from tabclass.storage.folders import Folder
from tabclass.trees import blocks, splits, subtree
from tabclass.trees.paths import ROOT_PATH

cloudpickle.register_pickle_by_value(blocks)

# Counts are collected to the driver only while (count rows * classes) is within this limit.
FETCHED_NUMBERS = 9_000_000
# The top levels are sent to every task, so their trees, nodes and levels have approximate caps.
MAX_TREES = 64
MAX_NODES = 65_536
MAX_LEVELS = 128
# Number of speculative splits per pass, and the maximum fraction of a node's rows that each may separate.
N_GUESSES = 6
_GUESS_SHARE = 0.1

_CELL = ["node", "feature_no", "value", "label"]
_RESTING_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "model_id": pa.int64(),
        "node_path": pa.string(),
        "task": pa.int32(),
    }
)
# Spark reads thousands of values per batch, but never across row groups. Small row groups bound task memory.
_PACKED_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


class _SiblingPair(NamedTuple):
    parent: int
    smaller: int
    larger: int


class _SplitSide(NamedTuple):
    """The left or right side of a split."""

    feature_no: int
    value: float
    is_left: bool


class _SpeculativeCounts(NamedTuple):
    """Counts of a node's rows on any speculative side. Their ``node`` column is a negated bitmask of ``sides``."""

    node: int
    sides: list[_SplitSide]
    counts: pd.DataFrame


@dataclass
class _Node:
    """A tree node. The id of its right child is ``left + 1``."""

    model_id: int
    path: str
    n: int
    is_decided: bool = False
    feature_no: int | None = None
    value: float | None = None
    left: int | None = None


class TreeTop:
    """The top levels of the trees. ``open`` holds the ids of the nodes still too large for a single task."""

    def __init__(
        self, root_sizes: Mapping[int, int], params: subtree.TreeParams, task_rows: int
    ):
        self._nodes = [
            _Node(model_id, ROOT_PATH, n) for model_id, n in root_sizes.items()
        ]
        self._trees = list(root_sizes)
        self._rules = params
        self._task_rows = task_rows
        self.open = list(range(len(self._nodes)))
        self.levels: list[pa.Table] = []
        self.layout: blocks.RecordLayout | None = None
        self._blocks: DataFrame | None = None
        self._foresight: _SpeculativeCounts | None = None

    @property
    def root_number(self) -> str:
        """SQL expression for a row's root node id, which is null if its tree is not grown here."""
        when_clauses = (
            f"WHEN model_id <=> {literal(model_id)} THEN {i}L"
            for i, model_id in enumerate(self._trees)
        )
        return f"CASE WHEN false THEN 0L {' '.join(when_clauses)} END"

    def grow(
        self,
        chunks_df: DataFrame,
        excluded_features: Mapping[int, Sequence[int]],
        n_classes: int,
        folder: Folder,
    ) -> None:
        """Split level by level until no node is open or a limit is reached. Blocks are written to ``folder``.

        ``chunks_df`` holds the examples. ``excluded_features`` maps a tree to the features it may not split on.
        """
        max_counts = FETCHED_NUMBERS // max(1, n_classes)
        if not self.open or max_counts < n_classes:
            return
        dictionaries_df = chunks_df.selectExpr(
            "posexplode(values) AS (feature_no, own)"
        )
        values_df = dictionaries_df.selectExpr("feature_no", "explode(own) AS value")
        distinct_values = (
            values_df.distinct().limit(max_counts + 1).toArrow().to_pandas()
        )
        if len(distinct_values) > max_counts:
            return
        values = [
            np.unique(group)
            for _, group in distinct_values.groupby("feature_no")["value"]
        ]
        self.layout = blocks.RecordLayout(values, self._rules.n_numeric, n_classes)
        self._pack(chunks_df, excluded_features, folder)
        counts = self._count({node_id: [] for node_id in self.open}, max_counts + 1)
        while self.open and len(counts) <= max_counts:
            if len(self._nodes) > MAX_NODES or len(self.levels) == MAX_LEVELS:
                return
            sibling_pairs = self._split(counts)
            if sibling_pairs:
                smaller_counts = self._foreseen(sibling_pairs)
                if smaller_counts is None:
                    smaller_counts = self._count_smaller(
                        counts, sibling_pairs, max_counts
                    )
                counts = self._child_counts(counts, smaller_counts, sibling_pairs)

    def resting_blocks(self, n_tasks: int) -> DataFrame:
        """Return the blocks of pending nodes that fit in one task, with ``model_id``, ``node_path`` and ``task``.

        Rows of finished leaves are dropped. Nodes are assigned, largest first, to the least loaded task.
        """
        undecided_ids = {i for i, node in enumerate(self._nodes) if not node.is_decided}
        pending_ids = sorted(
            undecided_ids.difference(self.open), key=lambda i: -self._nodes[i].n
        )
        assignments, loads = [], np.zeros(n_tasks)
        for node_id in pending_ids:
            node, task = self._nodes[node_id], int(loads.argmin())
            loads[task] += node.n
            assignments.append(
                {
                    "node": node_id,
                    "model_id": node.model_id,
                    "node_path": node.path,
                    "task": task,
                }
            )
        assignments_df = self._blocks.sparkSession.createDataFrame(
            pa.Table.from_pylist(assignments, _RESTING_SCHEMA)
        )
        return self._moved(pending_ids).join(broadcast(assignments_df), "node")

    def open_rows(self, open_nodes_df: DataFrame) -> DataFrame:
        """Return ``label`` and ``features`` of the rows in ``open_nodes_df``'s nodes, joined with its columns."""
        blocks_df = self._moved(self.open).join(
            broadcast(open_nodes_df), "node", "semi"
        )
        return blocks_df.mapInArrow(self.layout.unpack, blocks.ROW_SCHEMA).join(
            broadcast(open_nodes_df), "node"
        )

    def open_nodes(self) -> pa.Table:
        """Return ``model_id``, ``node`` and ``node_path`` for each open node."""
        nodes = [self._nodes[node_id] for node_id in self.open]
        return pa.table(
            {
                "model_id": [n.model_id for n in nodes],
                "node": self.open,
                "node_path": [n.path for n in nodes],
            }
        )

    def _pack(
        self,
        chunks_df: DataFrame,
        excluded_features: Mapping[int, Sequence[int]],
        folder: Folder,
    ) -> None:
        layout, trees = self.layout, self._trees
        packed_df = chunks_df.mapInArrow(
            lambda batches: layout.pack(batches, trees, excluded_features),
            blocks.BLOCK_SCHEMA,
        )
        self._blocks = write_packed(packed_df, folder)

    def _tests_above(self, node_ids: Iterable[int]) -> dict[int, blocks.Test]:
        """Return the split conditions of all ancestors of the given nodes."""
        required_ids, conditions = set(node_ids), {}
        for node_id, node in reversed(list(enumerate(self._nodes))):
            if node.left is not None and (
                node.left in required_ids or node.left + 1 in required_ids
            ):
                required_ids.add(node_id)
                rank = self.layout.rank(node.feature_no, node.value)
                conditions[node_id] = blocks.Test(node.feature_no, rank, node.left)
        return conditions

    def _moved(self, node_ids: Iterable[int]) -> DataFrame:
        layout = self.layout
        conditions = self._tests_above(node_ids)
        return self._blocks.mapInArrow(
            lambda batches: layout.move(batches, conditions), blocks.BLOCK_SCHEMA
        )

    def _count(
        self, nodes: Mapping[int, Sequence[_SplitSide]], max_counts: int
    ) -> pd.DataFrame:
        layout = self.layout
        conditions = self._tests_above(nodes)
        target_nodes = {
            node_id: [
                (feature_no, layout.rank(feature_no, value), is_left)
                for feature_no, value, is_left in sides
            ]
            for node_id, sides in nodes.items()
        }
        counts_df = self._blocks.mapInArrow(
            lambda batches: layout.count(batches, conditions, target_nodes),
            blocks.COUNT_SCHEMA,
        )
        return splits.value_counts(counts_df).limit(max_counts).toArrow().to_pandas()

    def _split(self, counts: pd.DataFrame) -> list[_SiblingPair]:
        """Split each open node or make it a leaf. Return the sibling pairs that include an open child."""
        cells, classes, totals = _index_counts(counts, self.open)
        can_split = (np.count_nonzero(totals, axis=0) > 1) & (
            len(self.levels) != self._rules.max_depth
        )
        splittable_cells = cells[can_split[cells["node"]]]
        best = subtree.find_best_splits(
            _iter_feature_counts(splittable_cells, len(classes)), totals, self._rules
        )
        level_nodes = [self._nodes[node_id] for node_id in self.open]
        model_ids = [node.model_id for node in level_nodes]
        paths = [node.path for node in level_nodes]
        self.levels.append(
            subtree.describe(
                model_ids, paths, classes, totals, best, self._rules.positive
            )
        )
        for node in level_nodes:
            node.is_decided = True

        sibling_pairs, first_child = [], len(self._nodes)
        for node_idx, feature_no, value, n_left in zip(
            best.node, best.feature_no, best.value, best.n_left
        ):
            node, left = level_nodes[node_idx], len(self._nodes)
            node.feature_no, node.value, node.left = int(feature_no), float(value), left
            self._nodes.append(_Node(node.model_id, node.path + "L", int(n_left)))
            self._nodes.append(
                _Node(node.model_id, node.path + "R", node.n - int(n_left))
            )
            smaller, larger = sorted(
                (left, left + 1), key=lambda child: self._nodes[child].n
            )
            if self._nodes[larger].n > self._task_rows:
                sibling_pairs.append(_SiblingPair(self.open[node_idx], smaller, larger))
        self.open = [
            i
            for i in range(first_child, len(self._nodes))
            if self._nodes[i].n > self._task_rows
        ]
        return sibling_pairs

    def _count_smaller(
        self,
        counts: pd.DataFrame,
        sibling_pairs: Sequence[_SiblingPair],
        max_counts: int,
    ) -> pd.DataFrame:
        """Count each pair's smaller child. With only one pair, also count speculative splits of the larger."""
        (parent, _, larger), *other_pairs = sibling_pairs
        sides = (
            []
            if other_pairs or len(counts) << N_GUESSES > max_counts
            else self._guess(counts, parent)
        )
        target_nodes = {pair.smaller: [] for pair in sibling_pairs} | (
            {larger: sides} if sides else {}
        )
        collected = self._count(target_nodes, len(counts) << len(sides))
        self._foresight = _SpeculativeCounts(
            larger, sides, collected[collected["node"] < 0]
        )
        return collected[collected["node"] >= 0]

    def _guess(self, counts: pd.DataFrame, parent: int) -> list[_SplitSide]:
        """Return the small sides of a node's highest-gain splits, one per numeric feature or indicator.

        The numeric feature or indicator that the node was split on is excluded.
        """
        node, gains = self._nodes[parent], {}
        cells, classes, totals = _index_counts(
            counts[counts["node"] == parent], [parent]
        )
        for feature_no, (node_idx, _, class_counts, values) in enumerate(
            _iter_feature_counts(cells, len(classes))
        ):
            is_numeric = feature_no < self._rules.n_numeric
            gain, n_left = subtree.gini_gains(
                node_idx, class_counts, totals, is_numeric
            )
            is_used = (feature_no == node.feature_no) & (
                is_numeric | (values == node.value)
            )
            gain[
                is_used | (np.minimum(n_left, node.n - n_left) > _GUESS_SHARE * node.n)
            ] = 0
            for best in np.argsort(-gain, kind="stable")[
                : 1 if is_numeric else N_GUESSES
            ]:
                if gain[best] > 0:
                    gains[
                        _SplitSide(
                            feature_no,
                            float(values[best]),
                            2 * int(n_left[best]) < node.n,
                        )
                    ] = gain[best]
        return sorted(gains, key=gains.get, reverse=True)[:N_GUESSES]

    def _foreseen(self, sibling_pairs: Sequence[_SiblingPair]) -> pd.DataFrame | None:
        """Return the smaller child's counts if there is only one pair and its split was counted speculatively."""
        (parent, smaller, larger), *other_pairs = sibling_pairs
        node = self._nodes[parent]
        cached = self._foresight
        side = _SplitSide(node.feature_no, node.value, smaller == node.left)
        if (
            other_pairs
            or cached is None
            or cached.node != parent
            or side not in cached.sides
        ):
            return None
        on_side = -cached.counts["node"] & (1 << cached.sides.index(side)) != 0
        self._foresight = _SpeculativeCounts(
            larger, cached.sides, cached.counts[~on_side]
        )
        return cached.counts[on_side].assign(node=smaller)

    def _child_counts(
        self,
        counts: pd.DataFrame,
        smaller_counts: pd.DataFrame,
        sibling_pairs: Sequence[_SiblingPair],
    ) -> pd.DataFrame:
        """Return the open children's counts, computing each larger child's as its parent's minus its sibling's."""
        parents, smaller, larger = zip(*sibling_pairs)
        parent_counts = counts.assign(
            node=counts["node"].map(dict(zip(parents, larger)))
        )
        negated_counts = smaller_counts.assign(
            node=smaller_counts["node"].map(dict(zip(smaller, larger))),
            n=-smaller_counts["n"],
        )
        cells = pd.concat([smaller_counts, parent_counts, negated_counts])
        sums = (
            cells[cells["node"].isin(self.open)]
            .groupby(_CELL, as_index=False)["n"]
            .sum()
        )
        return sums[sums["n"] > 0]


def write_packed(packed_df: DataFrame, folder: Folder) -> DataFrame:
    """Write chunks or blocks to Parquet and return a DataFrame that reads them back."""
    packed_df.write.options(**_PACKED_OPTIONS).parquet(folder.path, compression="none")
    return folder.read(packed_df.schema)


def _index_counts(
    counts: pd.DataFrame, nodes: Sequence[int]
) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return the counts with zero-based node and class indices, the classes, and a class-by-node count matrix."""
    classes, labels = np.unique(counts["label"], return_inverse=True)
    cells = counts.assign(node=np.searchsorted(nodes, counts["node"]), label=labels)
    totals = np.zeros((len(classes), len(nodes)), np.int64)
    first_feature = cells[cells["feature_no"] == 0]
    np.add.at(
        totals, (first_feature["label"], first_feature["node"]), first_feature["n"]
    )
    return cells, classes, totals


def _iter_feature_counts(
    cells: pd.DataFrame, n_classes: int
) -> Iterator[subtree.FeatureCounts]:
    for _, group in cells.groupby("feature_no"):
        values, ranks = np.unique(group["value"], return_inverse=True)
        distinct_keys, key_indices = np.unique(
            group["node"].to_numpy() * len(values) + ranks, return_inverse=True
        )
        counts = np.zeros((n_classes, len(distinct_keys)), np.int64)
        counts[group["label"], key_indices] = group["n"]
        yield subtree.FeatureCounts(
            *np.divmod(distinct_keys, len(values)), counts, values
        )
