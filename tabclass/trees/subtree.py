"""In-memory subtree training for a node whose rows fit in a single task.

This is the final step of ``growth.grow`` and uses the same split criteria as ``splits``. The module is
pickled by value for the executors, so it must not import anything from the package.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NODE_SCHEMA = pa.schema(
    [
        ("model_id", pa.int64()),
        ("node_path", pa.string()),
        ("n", pa.int64()),
        ("majority", pa.int64()),
        ("n_majority", pa.int64()),
        ("n_positive", pa.int64()),
        ("feature_no", pa.int32()),
        ("value", pa.float64()),
        ("next_value", pa.float64()),
        ("gain", pa.float64()),
    ]
)

# A level's nodes are partitioned in two once each partition would have at least this many rows.
_PART_ROWS = 100_000


class TreeParams(NamedTuple):
    """Training parameters. The first ``n_numeric`` features are numeric and the rest are categorical."""

    n_numeric: int
    positive: int
    max_depth: int | None
    tolerance: float


class FeatureCounts(NamedTuple):
    """One feature's sorted, non-empty (node, value) cells. ``counts`` has shape (classes, cells)."""

    node: np.ndarray
    rank: np.ndarray
    counts: np.ndarray
    values: np.ndarray


class _Splits(NamedTuple):
    """Parallel arrays with one entry per split. ``rank`` is the dense rank of ``value`` within its feature."""

    node: np.ndarray
    feature_no: np.ndarray
    rank: np.ndarray
    value: np.ndarray
    next_value: np.ndarray
    gain: np.ndarray
    n_left: np.ndarray


def grow_subtree(rows: pa.Table, rules: TreeParams) -> pa.Table:
    """Grow the subtree rooted at the node that ``rows`` belong to and return all its nodes."""
    values, ranks = _rank_features(rows["features"])
    levels = grow_from_ranks(
        get_subtree_root(rows), rows["label"].to_numpy(), ranks, values, rules
    )
    return pa.concat_tables(levels).combine_chunks()


def get_subtree_root(group: pa.Table | pa.RecordBatch) -> tuple[int, str]:
    """Return the ``model_id`` and ``node_path`` shared by all rows in the group."""
    return group["model_id"][0].as_py(), group["node_path"][0].as_py()


def grow_from_ranks(
    start: tuple[int, str],
    labels: np.ndarray,
    ranks: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    rules: TreeParams,
) -> Iterator[pa.Table]:
    """Yield a subtree level by level. For each feature, ``ranks`` holds each row's index into ``values``.

    The counts for a wide level use many times more memory than its rows, so such a level is partitioned
    in two and each partition is fully grown in turn. A split depends only on its own node's rows, so
    this does not change the resulting nodes.
    """
    classes = np.unique(labels)
    label = np.searchsorted(classes, labels).astype(np.min_scalar_type(len(classes)))
    model_id, root_path = start
    stack = [([root_path], np.zeros(len(label), dtype=np.int64), label, *ranks)]

    while stack:
        paths, node, label, *ranks = stack.pop()
        counters, parents = [
            _FeatureCounter(feature_values) for feature_values in values
        ], None
        while paths:
            totals = np.bincount(
                node * len(classes) + label, minlength=len(classes) * len(paths)
            )
            totals = np.ascontiguousarray(totals.reshape(len(paths), len(classes)).T)
            if node_masks := _bisect_by_size(totals.sum(axis=0)):
                stack += [
                    _select_nodes(node_mask, paths, node, label, *ranks)
                    for node_mask in node_masks
                ]
                break
            may_split = (np.count_nonzero(totals, axis=0) > 1) & (
                len(paths[0]) - 1 != rules.max_depth
            )
            level = _Level(node, label, totals, may_split, parents)
            columns = zip(counters, ranks) if may_split.any() else ()
            splits = find_best_splits(
                (counter.cells(level, rank) for counter, rank in columns), totals, rules
            )
            # Free the level's per-row arrays before the rows are copied, to reduce peak memory.
            del level, columns
            yield describe(
                [model_id] * len(paths), paths, classes, totals, splits, rules.positive
            )

            node, label, *ranks = _descend(
                node, label, ranks, len(paths), splits, rules
            )
            parents = splits.node
            paths = [
                paths[parent] + side for parent in parents.tolist() for side in "LR"
            ]


def _bisect_by_size(sizes: np.ndarray) -> list[np.ndarray]:
    """Return masks for the larger and the smaller nodes, with row counts as balanced as possible.

    Returns an empty list if either partition would have fewer than ``_PART_ROWS`` rows.
    """
    order = np.argsort(sizes, kind="stable")
    cumulative_rows = sizes[order].cumsum()
    smaller_part_rows = np.minimum(
        cumulative_rows, cumulative_rows[-1] - cumulative_rows
    )
    if smaller_part_rows.max() < _PART_ROWS:
        return []
    is_small = (
        np.bincount(order[: smaller_part_rows.argmax() + 1], minlength=len(sizes)) > 0
    )
    return [~is_small, is_small]


def _select_nodes(
    node_mask: np.ndarray, paths: Sequence[str], node: np.ndarray, *columns: np.ndarray
) -> tuple:
    """Return the selected nodes' paths, their rows' renumbered node indices, and the filtered ``columns``."""
    node, *columns = _apply_mask(node_mask.take(node), node, *columns)
    return (
        list(compress(paths, node_mask)),
        (node_mask.cumsum() - 1).take(node),
        *columns,
    )


def _rank_features(
    features: pa.ChunkedArray,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return each feature's sorted distinct values and each row's index into them."""
    values, ranks = [], []
    for column in pc.list_flatten(features).to_numpy().reshape(len(features), -1).T:
        distinct, rank = np.unique(column, return_inverse=True)
        values.append(distinct)
        ranks.append(rank.astype(np.min_scalar_type(len(distinct))))
    return values, ranks


def _apply_mask(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    if mask.all():
        return list(arrays)
    indices = np.flatnonzero(mask)
    return [array.take(indices) for array in arrays]


def _descend(
    node, label, ranks, n_nodes: int, splits: _Splits, rules: TreeParams
) -> list[np.ndarray]:
    """Return the child node index, class and ranks of each row whose node was split."""
    split_by_node = np.full(n_nodes, -1)
    split_by_node[splits.node] = np.arange(len(splits.node))
    split_idx = split_by_node.take(node)
    split_idx, label, *ranks = _apply_mask(split_idx >= 0, split_idx, label, *ranks)
    return [2 * split_idx + _goes_right(split_idx, ranks, splits, rules), label, *ranks]


def _goes_right(
    split_idx: np.ndarray,
    ranks: Sequence[np.ndarray],
    splits: _Splits,
    rules: TreeParams,
) -> np.ndarray:
    split_feature = splits.feature_no.astype(np.min_scalar_type(len(ranks))).take(
        split_idx
    )
    goes_right = np.zeros(len(split_idx), dtype=bool)
    for feature_no in np.unique(splits.feature_no).tolist():
        rows = np.flatnonzero(split_feature == feature_no)
        rank = ranks[feature_no].take(rows)
        split_rank = splits.rank.take(split_idx.take(rows))
        goes_right[rows] = (
            rank > split_rank if feature_no < rules.n_numeric else rank == split_rank
        )
    return goes_right


class _Level:
    """The nodes at one depth. Nodes ``2 * i`` and ``2 * i + 1`` are the children of ``parents[i]``."""

    def __init__(self, node, label, totals, may_split, parents):
        self._node, self._label = node, label
        self.totals = totals
        self.may_split = may_split
        self.parents = parents

    @cached_property
    def searched_rows(self) -> list[np.ndarray]:
        """The row index, node and class of each row in a splittable node."""
        return self._rows_of(self.may_split)

    @cached_property
    def smaller(self) -> np.ndarray:
        """The node index of each parent's smaller child."""
        sizes = self.totals.sum(axis=0)
        return np.arange(0, len(sizes), 2) + (sizes[1::2] < sizes[::2])

    @cached_property
    def smaller_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """The index of each row in a smaller child, and its flat index into a (classes, parents) array."""
        rows, node, label = self._rows_of(
            np.bincount(self.smaller, minlength=len(self.may_split)) > 0
        )
        return rows, label * len(self.parents) + (node >> 1)

    def _rows_of(self, node_mask: np.ndarray) -> list[np.ndarray]:
        rows = np.flatnonzero(node_mask.take(self._node))
        return [rows, self._node.take(rows), self._label.take(rows).astype(np.int64)]


class _FeatureCounter:
    """Computes one feature's class counts for successive levels, using histogram subtraction.

    The (classes, nodes, values) histogram is cached while it is small relative to the row count. The next
    level then counts only the smaller children and derives each larger child as parent minus sibling.
    """

    def __init__(self, values: np.ndarray):
        self._values, self._table = values, None

    def cells(self, level: _Level, rank: np.ndarray) -> FeatureCounts:
        (n_classes, n_nodes), n_values = level.totals.shape, len(self._values)
        parent_hist, self._table = self._table, None
        if n_classes * n_nodes * n_values > len(rank):
            rows, node, label = level.searched_rows
            return _count_cells(
                node, label, rank.take(rows), self._values, level.totals.shape
            )
        # All features' histograms are in memory at once, so use the smallest signed dtype that fits.
        dtype = np.min_scalar_type(-1 - int(level.totals.max()))
        if parent_hist is None:
            rows, node, label = level.searched_rows
            hist = self._count(
                label * n_nodes + node, rank.take(rows), n_classes, n_nodes
            ).astype(dtype)
        else:
            rows, flat_idx = level.smaller_rows
            smaller_hist = self._count(
                flat_idx, rank.take(rows), n_classes, len(level.parents)
            )
            hist = np.empty((n_classes, n_nodes, n_values), dtype)
            hist[:, level.smaller] = smaller_hist
            hist[:, level.smaller ^ 1] = parent_hist[:, level.parents] - smaller_hist
        self._table = hist
        cells = np.flatnonzero(hist.any(axis=0) & level.may_split[:, None])
        counts = hist.reshape(n_classes, -1).take(cells, axis=1)
        return FeatureCounts(*np.divmod(cells, n_values), counts, self._values)

    def _count(
        self, flat_idx: np.ndarray, rank: np.ndarray, n_classes: int, n_nodes: int
    ) -> np.ndarray:
        n_values = len(self._values)
        counts = np.bincount(
            flat_idx * n_values + rank, minlength=n_classes * n_nodes * n_values
        )
        return counts.reshape(n_classes, n_nodes, n_values)


def find_best_splits(
    features: Iterable[FeatureCounts], totals: np.ndarray, rules: TreeParams
) -> _Splits:
    """Find the highest-gain split for each node, breaking ties by feature and then value."""
    max_gain = np.full(totals.shape[1], -1.0)
    shortlist = []
    for feature_no, (node, rank, counts, values) in enumerate(features):
        is_numeric = feature_no < rules.n_numeric
        gain, n_left = gini_gains(node, counts, totals, is_numeric)
        if not is_numeric:
            # A negative index marks an unseen category, which has no indicator to split on.
            gain[values[rank] < 0] = -np.inf
        np.maximum.at(max_gain, node, gain)
        cells = np.flatnonzero(gain >= max_gain[node] - rules.tolerance)
        value, next_value = (
            values[rank.take(idx, mode="clip")] for idx in (cells, cells + 1)
        )
        feature_nos = np.full(len(cells), feature_no)
        shortlist.append(
            (
                node[cells],
                feature_nos,
                rank[cells],
                value,
                next_value,
                gain[cells],
                n_left[cells],
            )
        )
    if not shortlist:
        return _Splits(*[np.empty(0, np.int64)] * len(_Splits._fields))

    candidates = _Splits(*map(np.concatenate, zip(*shortlist)))
    tied_idx = np.flatnonzero(
        candidates.gain >= max_gain[candidates.node] - rules.tolerance
    )
    best_idx = tied_idx[np.unique(candidates.node[tied_idx], return_index=True)[1]]
    return _Splits(*(array[best_idx] for array in candidates))


def _count_cells(node, label, rank, values, shape: tuple[int, int]) -> FeatureCounts:
    (n_classes, n_nodes), n_values = shape, len(values)
    # Allocate a single per-row numeric array and update it in place to save memory.
    keys = node * n_values
    keys += rank
    if n_nodes * n_values <= len(node):
        n_cells = n_nodes * n_values
        keys *= n_classes
        keys += label
        counts = (
            np.bincount(keys, minlength=n_cells * n_classes)
            .reshape(n_cells, n_classes)
            .T
        )
        cells = np.flatnonzero(counts.any(axis=0))
        counts = counts.take(cells, axis=1)
    else:
        label_bits = n_classes.bit_length()
        keys <<= label_bits
        keys |= label
        keys.sort()
        keys, run_lengths = _run_length_encode(keys)
        cells, n_labels = _run_length_encode(keys >> label_bits)
        counts = np.zeros((n_classes, len(cells)), np.int64)
        counts[
            keys & ((1 << label_bits) - 1), np.repeat(np.arange(len(cells)), n_labels)
        ] = run_lengths
    cell_node = cells // n_values
    return FeatureCounts(cell_node, cells - cell_node * n_values, counts, values)


def _run_length_encode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of the sorted ``keys`` and their counts."""
    run_ends = np.flatnonzero(np.append(keys[:-1] != keys[1:], True))
    return keys.take(run_ends), np.diff(run_ends, prepend=-1)


def gini_gains(
    cell_node, counts, totals, is_numeric: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gini gain and left row count of a split at each cell.

    Categorical splits are one-vs-rest. Numeric splits send all cells up to and including the cell left.
    """
    node_totals = totals.take(cell_node, axis=1)
    side_counts = counts
    if is_numeric:
        # Subtract the previous node's totals so that the cumulative sum resets at each node.
        first_cells = np.flatnonzero(np.diff(cell_node)) + 1
        side_counts[:, first_cells] -= node_totals[:, first_cells - 1]
        side_counts = side_counts.cumsum(axis=1)
    other_counts = node_totals - side_counts
    n_side = side_counts.sum(axis=0)
    n_other = other_counts.sum(axis=0)
    purity = _sum_of_squares(side_counts) / n_side + _sum_of_squares(
        other_counts
    ) / np.maximum(n_other, 1)
    parent_purity = _sum_of_squares(totals) / totals.sum(axis=0)
    gains = np.where(
        n_other > 0, (purity - parent_purity[cell_node]) / (n_side + n_other), -np.inf
    )
    return gains, n_side if is_numeric else n_other


def _sum_of_squares(counts: np.ndarray) -> np.ndarray:
    """Sum the squared counts over classes. Uses float64 because int64 overflows at three billion rows."""
    return np.square(counts, dtype=np.float64).sum(axis=0)


def describe(
    model_ids, paths, classes, totals, splits: _Splits, positive: int
) -> pa.Table:
    """Build a ``NODE_SCHEMA`` table from one level's nodes."""
    is_leaf = np.ones(len(paths), dtype=bool)
    is_leaf[splits.node] = False
    split_idx = pa.array(np.cumsum(~is_leaf) - 1, mask=is_leaf)
    split_columns = (
        splits.feature_no,
        splits.value,
        splits.next_value,
        np.maximum(splits.gain, 0.0),
    )
    columns = [
        model_ids,
        paths,
        totals.sum(axis=0),
        classes[totals.argmax(axis=0)],
        totals.max(axis=0),
        totals[classes == positive].sum(axis=0),
        *(pa.array(column).take(split_idx) for column in split_columns),
    ]
    return pa.table(columns, names=NODE_SCHEMA.names).cast(NODE_SCHEMA)
