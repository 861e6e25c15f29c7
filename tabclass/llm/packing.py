"""Plan how to pack documents into as few training sequences as possible.

Only length metadata is shuffled, never text or token ids. Pieces are hash-partitioned into shards of
bounded size, so each shard reflects the corpus's length distribution, and each is packed by bin completion.
Partially filled sequences are then repartitioned and repacked to combine remainders across shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tabclass.llm import corpus
from tabclass.llm.bin_completion import pack_with_bin_completion
from tabclass.llm.tokens import Vocabulary
from tabclass.operators import joins
from tabclass.session import get_parallelism, get_shuffle_partitions
from tabclass.storage.scratch import checkpoint_with_sums

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
    }
)
_BATCH_ROWS = 10_000
# A sequence id is the shard number times this value, plus the sequence's index within the shard.
_SEQUENCE_IDS_PER_SHARD = 1 << 24


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    shard_pieces: int = 4096,
    search_steps: int = 40_000,
) -> DataFrame:
    """Return one row per packed piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document consists of its token ids plus the vocabulary's end token, so a null or empty text is one
    token. Only documents longer than ``capacity`` are split, into full pieces and a remainder. Every row
    is packed, including duplicates. Offsets within a sequence are contiguous and start at 0.

    ``search_steps`` is the search budget per shard. It affects packing efficiency, never which pieces are
    included. Pieces of equal length are placed in id order, regardless of the input partitioning.
    """
    return pack_pieces(
        compute_piece_metadata(docs, vocabulary, capacity),
        capacity,
        shard_pieces,
        search_steps,
    )


def compute_piece_metadata(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Return ``doc_id, piece, start, length, ids_crc32`` for each piece of every document."""
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")

    def extract_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary.pieces(batches, capacity)
        for rows in batched(
            ((p.doc_id, p.piece, p.start, len(p.ids), p.crc32) for p in pieces),
            _BATCH_ROWS,
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], _PIECE_SCHEMA
            )

    return corpus.select_texts(docs).mapInArrow(
        extract_metadata, from_arrow_schema(_PIECE_SCHEMA)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int, search_steps: int
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``compute_piece_metadata``."""
    spark = pieces.sparkSession
    hashed = pieces.selectExpr(
        "*", "xxhash64(*) AS lot", "monotonically_increasing_id() AS row"
    )
    checkpointed, [n_pending] = checkpoint_with_sums(hashed, "1")
    # Exact duplicates would all hash to the same shard, so salt only those with the row id to avoid skew.
    duplicates, n_bytes = joins.checkpoint_with_size(
        checkpointed.groupBy("lot").count().where("count > 1")
    )
    pending = joins.lookup_join(
        checkpointed, duplicates, ["lot"], n_bytes=n_bytes, demand=duplicates
    ).selectExpr(
        *pieces.columns,
        "IF(count IS NULL, lot, xxhash64(lot, row)) AS sequence_id",
        "0L AS offset",
    )
    schema = pending.selectExpr("*", "true AS is_full").schema.toNullable()

    completed, first_shard = [], 0
    while True:
        n_shards = max(1, -(-n_pending // shard_pieces))
        n_partitions = min(
            n_shards, max(2 * get_parallelism(spark), get_shuffle_partitions(spark))
        )
        shard_expr = f"{first_shard} + pmod(xxhash64(sequence_id), {n_shards}) AS shard"
        prev_n_pending = n_pending
        packed, [n_pending] = checkpoint_with_sums(
            pending.selectExpr("*", shard_expr)
            .repartition(n_partitions, "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda table: _pack_shard(table, capacity, search_steps), schema
            ),
            "int(NOT is_full)",
        )
        pending = packed.where("NOT is_full").drop("is_full")
        # Continue only while each pass shrinks the work, which bounds total cost to a few times the first pass.
        if n_shards == 1 or not 0 < n_pending <= 0.75 * prev_n_pending:
            return reduce(DataFrame.union, completed, packed).drop("is_full")
        completed.append(packed.where("is_full"))
        first_shard += n_shards


def _pack_shard(table: pa.Table, capacity: int, search_steps: int) -> pa.Table:
    """Repack a shard, keeping the existing packing unless the new one uses fewer sequences."""
    first_id = table["shard"][0].as_py() * _SEQUENCE_IDS_PER_SHARD
    table = table.sort_by(
        [
            (name, "ascending")
            for name in ("doc_id", "piece", "ids_crc32", "sequence_id")
        ]
    )
    lengths = table["length"].to_numpy()
    existing_ids, bin_indices = np.unique(
        table["sequence_id"].to_numpy(), return_inverse=True
    )
    offsets = table["offset"].to_numpy().copy()

    bins = pack_with_bin_completion(lengths.tolist(), capacity, search_steps)
    if len(bins) < len(existing_ids):
        rows_by_length = defaultdict(list)
        for row_index, length in reversed(list(enumerate(lengths.tolist()))):
            rows_by_length[length].append(row_index)
        for bin_index, sizes in enumerate(bins):
            offset = 0
            for size in sizes:
                row_index = rows_by_length[size].pop()
                bin_indices[row_index], offsets[row_index] = bin_index, offset
                offset += size

    is_full = np.bincount(bin_indices, lengths)[bin_indices] == capacity
    assignments = {
        "sequence_id": first_id + bin_indices,
        "offset": offsets,
        "is_full": is_full,
    }
    return pa.table(
        {name: table[name] for name in table.column_names if name != "shard"}
        | assignments
    )
