"""Binary encoding of training rows into blocks, and the per-partition operations on those blocks.

Each row is encoded as a record of small integers: the rank of each feature's value among that feature's
sorted values, followed by the class. A block holds serialized records and the ``node`` they have reached.

The sorted values are known only after a full scan. The single pass over the raw rows therefore produces
chunks, whose records are dictionary-encoded against the chunk's own ``values``. A chunk lists the ``trees``
trained on its rows, and ``members`` holds the row indices of each tree, concatenated in that order.

This module is pickled by value and sent to the executors, so it must not import from the package.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_SCHEMA = "node LONG, n LONG, records BINARY"
COUNT_SCHEMA = "node LONG, feature_no INT, value DOUBLE, label LONG, n LONG"
ROW_SCHEMA = "node LONG, label LONG, features ARRAY<DOUBLE>"
CHUNK_SCHEMA = (
    "n LONG, trees ARRAY<STRUCT<model_id: LONG, n: LONG>>, members BINARY,"
    " values ARRAY<ARRAY<DOUBLE>>, records BINARY"
)
EXAMPLE_SCHEMA = "model_id LONG, label LONG, features ARRAY<DOUBLE>"

BLOCK_BYTES = 64 << 10
# Maximum number of blocks a task processes at a time.
_BLOCKS_AT_ONCE = 128
# Approximate size of the raw rows encoded into one chunk, and the maximum size of a decoded batch.
_CHUNK_BYTES = 8 << 20


class Test(NamedTuple):
    """A split condition on packed rows. Matching rows go to node ``left``, the rest to ``left + 1``."""

    feature_no: int
    rank: int
    left: int


class _Chunk(NamedTuple):
    model_ids: pa.Array
    sizes: np.ndarray
    members: np.ndarray
    values: list[np.ndarray]
    records: np.ndarray


def encode_chunks(
    batches: Iterable[pa.RecordBatch], n_classes: int
) -> Iterator[pa.RecordBatch]:
    """Encode rows of ``model_ids``, ``label`` and ``features`` into chunks with ``CHUNK_SCHEMA``."""
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _CHUNK_BYTES:
            yield _make_chunk(pa.Table.from_batches(buffered), n_classes)
            buffered, n_bytes = [], 0
    if buffered:
        yield _make_chunk(pa.Table.from_batches(buffered), n_classes)


def decode_chunks(
    batches: Iterable[pa.RecordBatch], n_classes: int
) -> Iterator[pa.RecordBatch]:
    """Decode chunks to ``EXAMPLE_SCHEMA``, emitting each row once per tree trained on it."""
    for chunk in _read_chunks(batches, n_classes):
        tree_indices = np.repeat(np.arange(len(chunk.sizes)), chunk.sizes)
        batch_size = max(1, _CHUNK_BYTES // (8 * (len(chunk.values) + 3)))
        for i in range(0, len(tree_indices), batch_size):
            columns = _unpack_records(
                chunk.records.take(chunk.members[i : i + batch_size]), chunk.values
            )
            yield pa.record_batch(
                {
                    "model_id": chunk.model_ids.take(tree_indices[i : i + batch_size]),
                    **columns,
                }
            )


def _make_chunk(rows: pa.Table, n_classes: int) -> pa.RecordBatch:
    features = pc.list_flatten(rows["features"]).to_numpy().reshape(len(rows), -1)
    # Adding zero normalizes -0.0 to 0.0.
    encoded = [pa.array(column + 0.0).dictionary_encode() for column in features.T]
    values = [column.dictionary.to_numpy() for column in encoded]
    records = np.empty(len(rows), _record_dtype(values, n_classes))
    records["label"] = rows["label"].to_numpy()
    for i, column in enumerate(encoded):
        records[f"f{i}"] = column.indices.to_numpy()

    model_ids = rows["model_ids"].combine_chunks()
    encoded_ids = model_ids.flatten().dictionary_encode(null_encoding="encode")
    tree_indices = encoded_ids.indices.to_numpy()
    members = (
        model_ids.value_parent_indices()
        .to_numpy()
        .take(np.argsort(tree_indices, kind="stable"))
    )
    sizes = pa.StructArray.from_arrays(
        [encoded_ids.dictionary, np.bincount(tree_indices)], ["model_id", "n"]
    )
    return pa.record_batch(
        {
            "n": [len(members)],
            "trees": pa.ListArray.from_arrays([0, len(sizes)], sizes),
            "members": [members.astype(np.min_scalar_type(len(rows))).tobytes()],
            "values": pa.array([values], pa.list_(pa.list_(pa.float64()))),
            "records": [records.tobytes()],
        }
    )


def _read_chunks(batches: Iterable[pa.RecordBatch], n_classes: int) -> Iterator[_Chunk]:
    for batch in batches:
        for i in range(len(batch)):
            model_ids, sizes = batch["trees"][i].values.flatten()
            values = [dictionary.values.to_numpy() for dictionary in batch["values"][i]]
            records = np.frombuffer(
                batch["records"][i].as_buffer(), _record_dtype(values, n_classes)
            )
            members = np.frombuffer(
                batch["members"][i].as_buffer(), np.min_scalar_type(len(records))
            )
            yield _Chunk(model_ids, sizes.to_numpy(), members, values, records)


def _record_dtype(values: Sequence[np.ndarray], n_classes: int) -> np.dtype:
    fields = [
        (f"f{i}", np.min_scalar_type(len(dictionary)))
        for i, dictionary in enumerate(values)
    ]
    return np.dtype([*fields, ("label", np.min_scalar_type(n_classes))])


def _unpack_records(
    records: np.ndarray, values: Sequence[np.ndarray]
) -> dict[str, pa.Array]:
    features = np.empty((len(records), len(values)))
    for i, dictionary in enumerate(values):
        features[:, i] = dictionary.take(records[f"f{i}"])
    offsets = np.arange(len(records) + 1, dtype=np.int32) * len(values)
    label = pa.array(records["label"].astype(np.int64))
    return {
        "label": label,
        "features": pa.ListArray.from_arrays(offsets, features.ravel()),
    }


class RecordLayout:
    """The sorted ``values`` of each feature, and the smallest record dtype that can hold a row."""

    def __init__(self, values: Sequence[np.ndarray], n_numeric: int, n_classes: int):
        self.values = values
        self._n_numeric = n_numeric
        self._n_classes = n_classes
        self._record = _record_dtype(values, n_classes)

    def rank(self, feature_no: int, value: float) -> int:
        return int(np.searchsorted(self.values[feature_no], value))

    def pack(
        self,
        batches: Iterable[pa.RecordBatch],
        trees: Sequence[int],
        excluded_features: Mapping[int, Sequence[int]],
    ) -> Iterator[pa.RecordBatch]:
        """Convert chunks into blocks for the given ``trees``. A tree's index in that list is its root node id.

        ``excluded_features`` maps a tree to the features that are set to a constant in all of its rows.
        """
        for chunk in _read_chunks(batches, self._n_classes):
            records = np.empty(len(chunk.records), self._record)
            records["label"] = chunk.records["label"]
            for i, (global_values, chunk_values) in enumerate(
                zip(self.values, chunk.values)
            ):
                records[f"f{i}"] = np.searchsorted(global_values, chunk_values).take(
                    chunk.records[f"f{i}"]
                )
            ends = np.cumsum(chunk.sizes)
            for root, pos in enumerate(
                pc.index_in(pa.array(trees, pa.int64()), chunk.model_ids).to_pylist()
            ):
                if pos is not None:
                    tree_records = records.take(
                        chunk.members[ends[pos] - chunk.sizes[pos] : ends[pos]]
                    )
                    for i in excluded_features.get(trees[root], ()):
                        tree_records[f"f{i}"] = 0
                    yield self._blocks(
                        tree_records, [(root, np.arange(len(tree_records)))]
                    )

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decode blocks into rows with ``ROW_SCHEMA``."""
        for node, records in self._gather(batches, 1):
            yield pa.record_batch(
                {
                    "node": np.full(len(records), node),
                    **_unpack_records(records, self.values),
                }
            )

    def columns(self, batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
        """Return the rows of the blocks as columns: one array of ranks per feature, then the labels."""
        blobs = (blob for batch in batches for blob in batch["records"])
        parts = [np.frombuffer(blob.as_buffer(), self._record) for blob in blobs]
        return [
            np.concatenate([part[name] for part in parts])
            for name in self._record.names
        ]

    def move(
        self, batches: Iterable[pa.RecordBatch], conditions: Mapping[int, Test]
    ) -> Iterator[pa.RecordBatch]:
        """Route rows through the split ``conditions`` and regroup them into blocks by destination node."""
        for node, records in self._gather(batches, _BLOCKS_AT_ONCE):
            yield self._blocks(records, self._descend(records, node, conditions))

    def count(
        self,
        batches: Iterable[pa.RecordBatch],
        conditions: Mapping[int, Test],
        target_nodes: Mapping[int, Sequence[tuple[int, int, bool]]],
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial counts (``COUNT_SCHEMA``) of the rows that ``conditions`` route to ``target_nodes``.

        A target node may list split sides as ``feature_no, rank, is_left``. In that case only rows on at least
        one of those sides are counted, and their ``node`` is the negated bitmask of the sides they fall on.
        """
        for root, records in self._gather(batches, _BLOCKS_AT_ONCE):
            groups = {}
            for node, rows in self._descend(records, root, conditions):
                if target_nodes.get(node):
                    masks = np.zeros(len(rows), np.int64)
                    for bit, (feature_no, rank, is_left) in enumerate(
                        target_nodes[node]
                    ):
                        masks[
                            self._goes_left(
                                records[f"f{feature_no}"][rows], feature_no, rank
                            )
                            == is_left
                        ] += (1 << bit)
                    rows, masks = rows[masks > 0], masks[masks > 0]
                    groups |= {
                        -int(mask): rows[masks == mask] for mask in np.unique(masks)
                    }
                elif node in target_nodes:
                    groups[node] = rows
            if groups:
                yield from self._tally(records, groups).combine_chunks().to_batches()

    def _tally(self, records: np.ndarray, groups: Mapping[int, np.ndarray]) -> pa.Table:
        nodes = np.array(list(groups))
        selected = records.take(np.concatenate(list(groups.values())))
        group_idx = np.repeat(
            np.arange(len(nodes)), [len(rows) for rows in groups.values()]
        )
        node_label_keys = group_idx * self._n_classes + selected["label"]
        tables = []
        for feature_no, values in enumerate(self.values):
            keys = node_label_keys * len(values) + selected[f"f{feature_no}"]
            if len(nodes) * self._n_classes * len(values) <= 4 * len(keys):
                dense_counts = np.bincount(keys)
                distinct_keys = np.flatnonzero(dense_counts)
                n = dense_counts[distinct_keys]
            else:
                distinct_keys, n = np.unique(keys, return_counts=True)
            node_idx, label, rank = np.unravel_index(
                distinct_keys, (len(nodes), self._n_classes, len(values))
            )
            columns = [
                nodes[node_idx],
                np.full(len(n), feature_no, np.int32),
                values[rank],
                label,
                n,
            ]
            tables.append(
                pa.table(columns, names=["node", "feature_no", "value", "label", "n"])
            )
        return pa.concat_tables(tables)

    def _descend(
        self, records: np.ndarray, start: int, conditions: Mapping[int, Test]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route rows down from ``start``, yielding each reached node that has no condition and its row indices."""
        get_column = cache(lambda i: np.ascontiguousarray(records[f"f{i}"]))
        stack = [(start, np.arange(len(records)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) and node in conditions:
                feature_no, rank, left = conditions[node]
                goes_left = self._goes_left(
                    get_column(feature_no).take(rows), feature_no, rank
                )
                stack += [
                    (left, rows.compress(goes_left)),
                    (left + 1, rows.compress(~goes_left)),
                ]
            elif len(rows):
                yield node, rows

    def _goes_left(self, ranks: np.ndarray, feature_no: int, rank: int) -> np.ndarray:
        return ranks <= rank if feature_no < self._n_numeric else ranks != rank

    def _gather(
        self, batches: Iterable[pa.RecordBatch], max_blocks: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(node, records)`` pairs, concatenating up to ``max_blocks`` blocks of one node at a time."""
        for batch in batches:
            node_ids, blobs = batch["node"].to_numpy(), batch["records"]
            for node_id in np.unique(node_ids).tolist():
                indices = np.flatnonzero(node_ids == node_id).tolist()
                for offset in range(0, len(indices), max_blocks):
                    joined = b"".join(
                        blobs[i].as_buffer()
                        for i in indices[offset : offset + max_blocks]
                    )
                    yield node_id, np.frombuffer(joined, self._record)

    def _blocks(
        self, records: np.ndarray, groups: Iterable[tuple[int, np.ndarray]]
    ) -> pa.RecordBatch:
        block_rows = max(1, BLOCK_BYTES // self._record.itemsize)
        slices = [
            (node, rows[i : i + block_rows])
            for node, rows in groups
            for i in range(0, len(rows), block_rows)
        ]
        return pa.record_batch(
            {
                "node": pa.array([node for node, _ in slices], pa.int64()),
                "n": pa.array([len(rows) for _, rows in slices], pa.int64()),
                "records": pa.array(
                    [records.take(rows).tobytes() for _, rows in slices], pa.binary()
                ),
            }
        )
