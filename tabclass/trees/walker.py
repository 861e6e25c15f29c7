"""Vectorized tree traversal for batches of rows within a task.

The module is pickled by value for the executors, so it must not import anything from the package.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# One traversal step: the indices of the rows that descended a level, and whether each went right.
_Step = tuple[np.ndarray, np.ndarray]


def _iter_child_indices(nodes: pa.Table) -> Iterator[np.ndarray]:
    """Yield the left child indices, then the right child indices, with -1 where traversal stops."""
    model_ids = pc.cast(nodes["model_id"], nodes["node_path"].type)
    separator = pa.scalar("", model_ids.type)
    keys = pc.binary_join_element_wise(model_ids, nodes["node_path"], separator)
    for side in "LR":
        child_idx = pc.index_in(
            pc.binary_join_element_wise(
                keys, pa.scalar(side, model_ids.type), separator
            ),
            keys,
        )
        yield pc.if_else(pc.is_valid(nodes["feature_no"]), child_idx, None).fill_null(
            -1
        ).to_numpy()


def _smallest_int_dtype(n_codes: int) -> np.dtype:
    """Return the smallest signed dtype that holds the range -2 to ``n_codes``."""
    return np.min_scalar_type(-2 - n_codes)


def _dictionary_encode(column: pa.ChunkedArray) -> pa.DictionaryArray:
    encoded = column.combine_chunks().dictionary_encode()
    return encoded.cast(
        pa.dictionary(
            pa.from_numpy_dtype(_smallest_int_dtype(len(encoded.dictionary))),
            column.type,
        )
    )


class TreeWalker:
    """Array-backed trees rooted at ``root_path``, traversed one level at a time for a whole batch.

    Every Python worker holds a copy, so storage is limited to about 20 bytes per node regardless of depth.
    Node paths are reconstructed from each row's traversal steps instead of being stored.
    """

    def __init__(
        self,
        nodes: pa.Table,
        n_numeric: int,
        root_path: str,
        end_columns: Sequence[str],
    ):
        self._n_numeric = n_numeric
        self._root = root_path.encode()
        self._path_type = nodes["node_path"].type
        self._end_columns = end_columns
        self._ends = {
            name: _dictionary_encode(nodes[name])
            for name in end_columns
            if name != "node_path"
        }
        self._roots = pc.indices_nonzero(pc.equal(nodes["node_path"], root_path)).cast(
            pa.int64()
        )
        self._model_ids = nodes["model_id"].take(self._roots)
        self._categories = pc.unique(nodes["category"]).drop_null()
        # Encode nodes without a category as -2 so that they never match unknown values (-1).
        self._category = self._code(nodes["category"], -2).astype(
            _smallest_int_dtype(len(self._categories))
        )
        feature_no = nodes["feature_no"].fill_null(0).to_numpy()
        self._feature_no = feature_no.astype(
            _smallest_int_dtype(int(feature_no.max(initial=0)))
        )
        self._threshold = nodes["threshold"].to_numpy()
        self._left, self._right = _iter_child_indices(nodes)

    @classmethod
    def from_arrays(cls, arrays: dict) -> TreeWalker:
        """Rebuild a walker from its ``vars``, which can be broadcast to executors that lack this class."""
        walker = cls.__new__(cls)
        vars(walker).update(arrays)
        return walker

    def ends(self, model_id: pa.Array, features: Sequence[pa.Array]) -> pa.Array:
        """Return each row's terminal node in tree ``model_id``, or null if the tree does not exist."""
        numeric_values = [
            column.to_numpy(zero_copy_only=False)
            for column in features[: self._n_numeric]
        ]
        category_codes = [
            self._code(column, -1) for column in features[self._n_numeric :]
        ]
        values = np.array(numeric_values + category_codes, dtype=np.float64)
        node_idx = self._start(model_id)

        active_rows = np.flatnonzero(node_idx >= 0)
        steps = []
        while len(active_rows):
            node = node_idx.take(active_rows)
            feature_no = self._feature_no.take(node).astype(np.int64)
            value = values.take(feature_no * len(node_idx) + active_rows)
            split_value = np.where(
                feature_no < self._n_numeric, value, value == self._category.take(node)
            )
            goes_right = split_value > self._threshold.take(node)
            child = np.where(goes_right, self._right.take(node), self._left.take(node))
            has_child = child >= 0
            active_rows = active_rows[has_child]
            node_idx[active_rows] = child[has_child]
            steps.append((active_rows, goes_right[has_child]))
        return self._describe(node_idx, steps)

    def along(self, model_id: pa.Array, paths: pa.Array) -> pa.Array:
        """Return the deepest stored node on each path from the root, or null if the tree does not exist."""
        node_idx = self._start(model_id)
        active_rows = np.flatnonzero(node_idx >= 0)
        steps = []
        while len(active_rows):
            side = pc.utf8_slice_codeunits(
                paths.take(active_rows), len(steps) + 1, len(steps) + 2
            )
            direction = (
                pc.index_in(side, pa.array(["L", "R"], side.type))
                .fill_null(2)
                .to_numpy()
            )
            child = np.choose(
                direction,
                [
                    self._left[node_idx[active_rows]],
                    self._right[node_idx[active_rows]],
                    -1,
                ],
            )
            has_child = child >= 0
            active_rows = active_rows[has_child]
            node_idx[active_rows] = child[has_child]
            steps.append((active_rows, direction[has_child] == 1))
        return self._describe(node_idx, steps)

    def _describe(self, node_idx: np.ndarray, steps: Sequence[_Step]) -> pa.StructArray:
        end_idx = pa.array(node_idx, mask=node_idx < 0)
        columns = [
            (
                self._ends[name].take(end_idx).dictionary_decode()
                if name in self._ends
                else self._paths(node_idx, steps)
            )
            for name in self._end_columns
        ]
        return pa.StructArray.from_arrays(
            columns, self._end_columns, mask=end_idx.is_null()
        )

    def _paths(self, node_idx: np.ndarray, steps: Sequence[_Step]) -> pa.Array:
        path_bytes = np.zeros((len(self._root) + len(steps), len(node_idx)), np.uint8)
        path_bytes[: len(self._root)] = np.frombuffer(self._root, np.uint8)[:, None]
        for level_bytes, (rows, went_right) in zip(
            path_bytes[len(self._root) :], steps
        ):
            level_bytes[rows] = np.frombuffer(b"LR", np.uint8).take(went_right)
        # Fixed-width strings terminate at the first null byte, which drops the padding.
        padded = np.ascontiguousarray(path_bytes.T).view(f"S{len(path_bytes)}").ravel()
        return pa.array(padded, mask=node_idx < 0).cast(self._path_type)

    def _start(self, model_id: pa.Array) -> np.ndarray:
        return (
            self._roots.take(pc.index_in(model_id, self._model_ids))
            .fill_null(-1)
            .to_numpy()
            .copy()
        )

    def _code(self, categories: pa.Array, unknown_code: int) -> np.ndarray:
        return (
            pc.index_in(categories, self._categories).fill_null(unknown_code).to_numpy()
        )


def walk_branches(
    batches: Iterable[pa.RecordBatch], n_numeric: int, end_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    """Yield each ``_row`` with its terminal node as ``_end``, holding one branch in memory at a time.

    Input must be sorted by branch, with all of a branch's ``_node`` records before its data rows.
    ``_order`` is ``2 * branch`` for nodes and ``2 * branch + 1`` for data rows.
    """
    branch, node_batches, walker = None, [], None
    for batch in batches:
        sort_keys, offsets, lengths = np.unique(
            batch["_order"].to_numpy(), return_index=True, return_counts=True
        )
        for sort_key, chunk in zip(
            sort_keys.tolist(), map(batch.slice, offsets, lengths)
        ):
            if sort_key // 2 != branch:
                branch = sort_key // 2
                node_batches = []
                walker = None
            if sort_key % 2 == 0:
                node_batches.append(pa.RecordBatch.from_struct_array(chunk["_node"]))
                continue
            if node_batches:
                nodes = pa.Table.from_batches(node_batches)
                node_batches = []
                root_path = pc.min(nodes["node_path"]).as_py()
                walker = TreeWalker(
                    nodes, n_numeric, root_path, [field.name for field in end_type]
                )
            model_id, *features = chunk["_features"].flatten()
            end_nodes = (
                walker.ends(model_id, features).cast(end_type)
                if walker
                else pa.nulls(len(chunk), end_type)
            )
            yield pa.record_batch({"_row": chunk["_row"], "_end": end_nodes})
