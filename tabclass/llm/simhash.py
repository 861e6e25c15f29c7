"""Near-duplicate detection with SimHash (Charikar, 2002) and a pivot distance table.

The table stores the Hamming distance from each distinct fingerprint to a fixed set of reference
fingerprints (pivots). By the triangle inequality, the difference between two fingerprints' distances
to any pivot is a lower bound on the distance between them. Pairs whose bound exceeds the threshold
are pruned, and the exact Hamming distance is computed only for the remaining candidates.

To distribute the search, the table is partitioned into overlapping blocks of bounded size, such that
every matching pair shares a block. No match is missed, and the full edge list is never materialized:
each task emits only a spanning forest of the edges it finds.
"""

from __future__ import annotations

from functools import reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, pmod

from tabclass.llm import corpus, verdicts
from tabclass.llm.components import connected_components
from tabclass.llm.spans import bind
from tabclass.operators import joins
from tabclass.session import get_parallelism
from tabclass.storage.scratch import checkpoint, checkpoint_with_sums

SHINGLE_SEED = 42
N_PIVOTS = 16
# Blocks with more fingerprints than this are split again.
BLOCK_ROWS = 1024
# Approximate number of fingerprints in each batch of blocks searched together.
_BATCH_ROWS = 100_000
# Number of shingles per bit-counting pass, small enough not to overflow the 16-bit counters.
_VOTE_SHINGLES = 1 << 15


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row. The fingerprint is a 64-bit bigint.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Null, empty and blank texts have fingerprint zero and are matched like any other text.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.selectExpr(
        "doc.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by text hash.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    doc_counts = groups.groupBy("doc", expr("doc = leader AS leads")).count()
    duplicates, [n_duplicated_leaders] = checkpoint_with_sums(
        doc_counts.filter("NOT leads OR count > 1"), "int(leads)"
    )
    unique_docs = verdicts.exclude_documents(docs, duplicates)
    if not n_duplicated_leaders:
        return unique_docs
    duplicated_leaders = verdicts.join_verdicts(
        corpus.select_keyed_rows(docs), duplicates.filter("leads"), "inner"
    )
    return unique_docs.union(
        duplicated_leaders.dropDuplicates(["doc"]).select("given.*")
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_SHINGLES):
        bits = np.unpackbits(hashes[start : start + _VOTE_SHINGLES].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_distance``.

    The input must be materialized and contain distinct ``fingerprint`` values.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be from 0 to 63, not {max_distance}")
    distance_exprs = (
        f"tinyint(bit_count(fingerprint ^ xxhash64('pivot', {i})))"
        for i in range(N_PIVOTS)
    )
    distance_table = fingerprints.selectExpr(
        "fingerprint", f"array({', '.join(distance_exprs)}) AS distances"
    )
    n_entries = fingerprints.count() * (max_distance + 1)
    n_batches = max(
        4 * get_parallelism(distance_table.sparkSession), n_entries // _BATCH_ROWS
    )
    return (
        _assign_to_blocks(distance_table, max_distance)
        .withColumn("batch", pmod("block", lit(n_batches)))
        .groupBy("batch")
        .applyInArrow(
            lambda batch: _find_edges_in_blocks(batch, max_distance),
            "a bigint, b bigint",
        )
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return ``doc, fingerprint, leader`` for every row. ``leader`` is the key of the group's first document."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    text_bytes = col("text").cast("binary")
    doc_fingerprints = checkpoint(
        corpus.select_keyed_texts(docs).select(
            "doc", fingerprint_udf(text_bytes).alias("fingerprint")
        )
    )
    distinct_fingerprints = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(
            expr(f"min({corpus.DOC_SORT_KEY}) AS earliest"), expr("count(*) AS count")
        )
    )
    roots = checkpoint(
        connected_components(find_spanning_edges(distinct_fingerprints, max_distance))
    )
    components = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    # Most groups are singletons. Excluding them keeps the final lookup table small.
    group_members, n_bytes = joins.checkpoint_with_size(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter("root IS NOT NULL OR count > 1")
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    leaders = group_members.groupBy("root").agg(expr("min(earliest).doc AS leader"))
    leader_lookup = joins.lookup_join(
        group_members, leaders, ["root"], n_bytes=n_bytes
    ).select("fingerprint", "leader")
    return joins.lookup_join(
        doc_fingerprints,
        leader_lookup,
        ["fingerprint"],
        n_bytes=n_bytes,
        demand=group_members,
    ).selectExpr("doc", "fingerprint", "coalesce(leader, doc) AS leader")


def _assign_to_blocks(distance_table: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each fingerprint across blocks so that every pair within ``max_distance`` shares a block.

    With the bits split into ``max_distance + 1`` masks, such a pair must be equal under at least one mask.
    Oversized blocks are split recursively in the same way, using the bits that vary within the block.
    """
    pending = distance_table.selectExpr(
        "*",
        "0L AS block",
        f"(SELECT {_split_into_masks('-1L', max_distance)}) AS masks",
    )
    completed = []
    while True:
        child_blocks_expr = "explode(transform(masks, mask -> xxhash64(block, mask, fingerprint & mask))) AS block"
        entries = pending.selectExpr("fingerprint", "distances", child_blocks_expr)
        oversized_blocks, n_bytes = joins.checkpoint_with_size(
            entries.groupBy("block")
            .agg(
                expr("count(*) AS count"),
                expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(f"count > {BLOCK_ROWS} AND bit_count(varying) > {max_distance}")
            .selectExpr(
                "block",
                "count",
                f"{_split_into_masks('varying', max_distance)} AS masks",
            )
        )
        if not n_bytes:
            return reduce(DataFrame.unionByName, completed, entries)
        entries_with_masks = joins.lookup_join(
            entries,
            oversized_blocks,
            ["block"],
            n_bytes=n_bytes,
            demand=oversized_blocks,
        )
        completed.append(
            entries_with_masks.filter("masks IS NULL").select(entries.columns)
        )
        pending = checkpoint(entries_with_masks.filter("masks IS NOT NULL"))


def _split_into_masks(bits: str, max_distance: int) -> str:
    """Build SQL that distributes the set bits of ``bits`` round-robin across ``max_distance + 1`` masks."""
    mask = f"""aggregate(filter(places, (place, no) -> no % {max_distance + 1} = turn),
                         0L, (mask, place) -> mask | shiftleft(1L, place))"""
    bit_positions = f"filter(sequence(0, 63), place -> getbit({bits}, place) = 1)"
    return bind(
        "places",
        bit_positions,
        f"transform(sequence(0, {max_distance}), turn -> {mask})",
    )


def _find_edges_in_blocks(batch: pa.Table, max_distance: int) -> pa.Table:
    """Return an edge from each fingerprint to the smallest in its component, within a batch of complete blocks."""
    distances = (
        batch["distances"].combine_chunks().flatten().to_numpy().reshape(len(batch), -1)
    )
    order = np.lexsort((distances[:, 0], batch["block"].to_numpy()))
    distances = distances[order]
    blocks = batch["block"].to_numpy()[order]
    fingerprints, nodes = np.unique(
        batch["fingerprint"].to_numpy()[order], return_inverse=True
    )
    roots = np.arange(len(fingerprints))

    # Blocks are sorted by distance to the first pivot, so a scan can stop once that differs by more than max_distance.
    left = np.arange(len(batch))
    for offset in count(1):
        left = left[left + offset < len(batch)]
        in_range = distances[left + offset, 0] - distances[left, 0] <= max_distance
        left = left[in_range & (blocks[left + offset] == blocks[left])]
        if not len(left):
            break
        candidates = left[
            np.abs(distances[left + offset] - distances[left]).max(axis=1)
            <= max_distance
        ]
        a = nodes[candidates]
        b = nodes[candidates + offset]
        is_match = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_distance
        )
        roots = _union_components(roots, a[is_match], b[is_match])

    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.table({"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]})


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of each pair ``(a[i], b[i])`` and return every node's root."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while not np.array_equal(roots, compressed_roots := roots[roots]):
            roots = compressed_roots
    return roots
