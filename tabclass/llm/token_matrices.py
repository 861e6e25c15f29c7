"""Write a corpus as packed matrices of token ids, ready for a training loop.

Each task tokenizes its own documents and packs them with best-fit decreasing (Ding et al., 2024) in
bounded windows, so tokens are never shuffled. Rows are written by Spark's Parquet writer, which
commits a task's files exactly once, even if the task is retried.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tabclass.llm import corpus
from tabclass.llm.tokens import Piece, Vocabulary

_SEGMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64()}
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int32(),
        "dtype": pa.string(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "segments": pa.list_(_SEGMENT_TYPE),
    }
)
_BATCH_TOKENS = 1 << 20
# Limit the row group size, since a training loop reads one row group at a time.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 32 << 20}


def write_token_matrices(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    capacity: int = 4096,
    window_tokens: int = 8 << 20,
) -> DataFrame:
    """Write the output of ``build_packed_sequences`` to a new Parquet directory and read it back."""
    sequences_df = build_packed_sequences(docs, vocabulary, capacity, window_tokens)
    sequences_df.write.options(**_WRITE_OPTIONS).parquet(path)
    return docs.sparkSession.read.schema(sequences_df.schema).parquet(path)


def build_packed_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    window_tokens: int = 8 << 20,
) -> DataFrame:
    """Tokenize and pack documents into one row per training sequence, with a unique ``sequence_id``.

    ``input_ids`` and ``position_ids`` each hold ``capacity`` values of the NumPy type ``dtype``. The
    first ``n_tokens`` are real tokens; the rest are padded with the EOS id at position 0. Positions
    restart at each segment, ``cu_seqlens`` lists the segment boundaries starting from 0, and
    ``segments`` gives each segment's ``doc_id``, ``piece`` index and token offset in its document.

    Nothing is truncated: a document longer than ``capacity`` is split into full pieces and a remainder.
    A null or empty text yields only the EOS id, and duplicate rows are not removed. Pieces of equal
    length keep their input order. Which documents share a sequence depends on the input partitioning.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    dtype = np.dtype("<u2" if max(vocabulary.n_ids, capacity) <= 1 << 16 else "<u4")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _pack_in_windows(
            vocabulary.pieces(batches, capacity), capacity, window_tokens
        )
        for chunk in batched(sequences, _BATCH_TOKENS // capacity + 1):
            rows = [
                _build_sequence_row(pieces, capacity, vocabulary.end_id, dtype)
                for pieces in chunk
            ]
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    packed_df = corpus.select_texts(docs).mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )
    return packed_df.selectExpr("monotonically_increasing_id() AS sequence_id", "*")


def to_numpy_matrix(
    table: pa.Table | pa.RecordBatch, column: str = "input_ids"
) -> np.ndarray:
    """Decode the ``input_ids`` or ``position_ids`` of one or more stored rows into a 2D array."""
    values = np.frombuffer(
        b"".join(table[column].to_pylist()), table["dtype"][0].as_py()
    )
    return values.reshape(len(table), -1)


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin's item indexes. Placing an item is O(log capacity)."""
    bins: list[list[int]] = []
    tree = _CapacitySegmentTree(capacity)
    for item_idx in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        free_space, bin_items = tree.take_tightest(lengths[item_idx]) or (capacity, [])
        if not bin_items:
            bins.append(bin_items)
        bin_items.append(item_idx)
        tree.add(free_space - lengths[item_idx], bin_items)
    return bins


class _CapacitySegmentTree:
    """A max segment tree over the bins' remaining capacities, with one leaf per possible value."""

    def __init__(self, capacity: int):
        self.n_leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.n_leaves)
        self.bins: dict[int, list[list[int]]] = {}

    def add(self, free_space: int, bin_items: list[int]) -> None:
        self.bins.setdefault(free_space, []).append(bin_items)
        self._set(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, list[int]] | None:
        """Pop the best-fit bin for ``length`` and return its free space and items, or None if none fits."""
        if self.largest[1] < length:
            return None
        node = 1
        while node < self.n_leaves:
            node = 2 * node + (self.largest[2 * node] < length)
        free_space = node - self.n_leaves
        bin_items = self.bins[free_space].pop()
        if not self.bins[free_space]:
            self._set(free_space, 0)
        return free_space, bin_items

    def _set(self, leaf: int, value: int) -> None:
        node = self.n_leaves + leaf
        while node and self.largest[node] != value:
            self.largest[node] = value
            value = max(value, self.largest[node ^ 1])
            node //= 2


def _pack_in_windows(
    pieces: Iterable[Piece], capacity: int, window_tokens: int
) -> Iterator[list[Piece]]:
    """Pack one window at a time, carrying the pieces of its least-filled sequence over to the next."""
    window, n_tokens = [], 0
    for piece in pieces:
        window.append(piece)
        n_tokens += len(piece.ids)
        if n_tokens >= window_tokens:
            sequences = _pack(window, capacity)
            lengths = [
                sum(len(segment.ids) for segment in sequence) for sequence in sequences
            ]
            window = sequences.pop(lengths.index(min(lengths)))
            n_tokens = min(lengths)
            yield from sequences
    yield from _pack(window, capacity)


def _pack(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Pack pieces into sequences, ordered by the input position of each sequence's longest piece.

    This ordering prevents the long documents from all coming first.
    """
    bins = best_fit_decreasing([len(piece.ids) for piece in pieces], capacity)
    return [[pieces[item_idx] for item_idx in bin_items] for bin_items in sorted(bins)]


def _build_sequence_row(
    pieces: list[Piece], capacity: int, pad_id: int, dtype: np.dtype
) -> dict:
    input_ids = np.full(capacity, pad_id, dtype)
    position_ids = np.zeros(capacity, dtype)
    cu_seqlens = [0]
    for piece in pieces:
        cu_seqlens.append(cu_seqlens[-1] + len(piece.ids))
        input_ids[cu_seqlens[-2] : cu_seqlens[-1]] = piece.ids
        position_ids[cu_seqlens[-2] : cu_seqlens[-1]] = np.arange(len(piece.ids))
    return {
        "n_tokens": cu_seqlens[-1],
        "dtype": dtype.str,
        "input_ids": input_ids.tobytes(),
        "position_ids": position_ids.tobytes(),
        "cu_seqlens": cu_seqlens,
        "segments": [(piece.doc_id, piece.piece, piece.start) for piece in pieces],
    }
