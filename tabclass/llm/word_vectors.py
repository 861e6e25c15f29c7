"""Word vectors by random indexing (Kanerva et al., 2000; Sahlgren, 2005), pooled per document.

Every word has a fixed sparse index vector with a few +1 and -1 entries, derived from its hash. Its
context vector is the sum of its neighbours' index vectors across the corpus. The sums are integers,
so they do not depend on how the corpus is partitioned.

Case is preserved and runs of punctuation count as words, since both are strong quality signals.
Words are hashed into a fixed number of buckets, which bounds the model size for any vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabclass.llm import corpus
from tabclass.llm.words import mix64, iter_chunks, scan

# Signs of an index vector's non-zero entries. Each falls in a separate block of dimensions.
_SIGNS = (1, -1, 1, -1)
# Long documents are pooled in chunks of this many words.
_POOL_WORDS = 4096
# Normalization makes several float64 copies, so it processes this many buckets at a time.
_SCALED_BUCKETS = 512


@dataclass(frozen=True)
class WordVectors:
    """An embedding matrix with one unit-norm row per hash bucket."""

    matrix: np.ndarray

    @property
    def n_features(self) -> int:
        return len(self.emphasis)

    @property
    def emphasis(self) -> np.ndarray:
        """Feature weights that give the whole mean vector the same weight as each other pooled feature."""
        n_dimensions = self.matrix.shape[1]
        return np.append(np.full(n_dimensions, n_dimensions**-0.5), np.ones(5))

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector and variation statistics, or all zeros if it has no words."""
        features = [np.empty((0, self.n_features))]
        for chunk in iter_chunks(texts):
            words = scan(chunk.to_pylist(), verbatim=True)
            buckets = _hash_to_buckets(words.hashes, len(self.matrix))
            features.extend(
                self._pool_one(buckets[start:end])
                for start, end in pairwise(words.bounds)
            )
        return np.vstack(features)

    def _pool_one(self, buckets: np.ndarray) -> np.ndarray:
        total = np.zeros(self.matrix.shape[1])
        moments = np.zeros(3)
        for start in range(0, len(buckets), _POOL_WORDS):
            vectors = self.matrix[buckets[start : start + _POOL_WORDS + 2]]
            total += vectors[:_POOL_WORDS].sum(axis=0)
            cos_lag1, cos_lag2 = (
                np.vecdot(vectors[:-lag], vectors[lag:])[:_POOL_WORDS] for lag in (1, 2)
            )
            # A high power of the cosine similarity is near zero unless a word repeats.
            moments += (
                cos_lag1.sum(),
                (np.square(cos_lag1) ** 4).sum(),
                (np.square(cos_lag2) ** 4).sum(),
            )
        n_words = max(1, len(buckets))
        mean = total / n_words
        return np.concatenate(
            [mean, moments / n_words, [np.linalg.norm(mean), np.log(n_words)]]
        )


def train_word_vectors(
    docs: DataFrame, n_buckets: int = 1 << 15, n_dimensions: int = 64, window: int = 2
) -> WordVectors:
    """Train word vectors by summing contexts of ``window`` words on either side over all documents.

    Each task pre-aggregates its partition, so it shuffles at most ``n_buckets`` rows.
    """
    if n_dimensions % len(_SIGNS):
        raise ValueError(
            f"n_dimensions must be a multiple of {len(_SIGNS)}, not {n_dimensions}"
        )

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_buckets, n_dimensions), np.int64)
        for batch in batches:
            for texts in iter_chunks(batch["text"]):
                _accumulate_contexts(sums, texts.to_pylist(), window)
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {
                "bucket": nonzero_buckets,
                "sums": pa.array(list(sums[nonzero_buckets]), pa.list_(pa.int64())),
            }
        )

    totals = (
        corpus.select_texts(docs)
        .select("text")
        .mapInArrow(sum_contexts, "bucket bigint, sums array<bigint>")
        .groupBy("bucket")
        .agg(
            expr(
                f"array({', '.join(f'float(sum(sums[{i}]))' for i in range(n_dimensions))}) AS sums"
            )
        )
        .toArrow()
    )
    matrix = np.zeros((n_buckets, n_dimensions), np.float32)
    for batch in totals.to_batches():
        matrix[batch["bucket"].to_numpy()] = (
            batch["sums"].flatten().to_numpy().reshape(-1, n_dimensions)
        )
    for start in range(0, n_buckets, _SCALED_BUCKETS):
        chunk = matrix[start : start + _SCALED_BUCKETS]
        chunk[:] = _contexts_to_vectors(chunk.astype(np.float64), start)
    return WordVectors(matrix)


def _contexts_to_vectors(contexts: np.ndarray, first_bucket: int) -> np.ndarray:
    """Convert the context sums of consecutive buckets to unit-norm word vectors."""
    # Common words have nearly identical contexts, so add a per-bucket index vector to keep them distinct.
    index_vectors = np.zeros_like(contexts)
    rows = np.arange(len(contexts))
    hashes = mix64((first_bucket + rows).astype(np.uint64))
    for sign, dimensions in zip(_SIGNS, _index_dimensions(hashes, contexts.shape[1])):
        index_vectors[rows, dimensions] = sign
    return _l2_normalize(_l2_normalize(contexts) + _l2_normalize(index_vectors))


def _accumulate_contexts(sums: np.ndarray, texts: list[str], window: int) -> None:
    words = scan(texts, verbatim=True)
    n_buckets, n_dimensions = sums.shape
    row_offsets = _hash_to_buckets(words.hashes, n_buckets) * n_dimensions
    text_ids = words.text_numbers
    for sign, dimensions in zip(_SIGNS, _index_dimensions(words.hashes, n_dimensions)):
        for lag in range(1, window + 1):
            increments = sign * (text_ids[:-lag] == text_ids[lag:])
            np.add.at(sums.ravel(), row_offsets[:-lag] + dimensions[lag:], increments)
            np.add.at(sums.ravel(), row_offsets[lag:] + dimensions[:-lag], increments)


def _hash_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix64(hashes) % np.uint64(n_buckets)).astype(np.intp)


def _index_dimensions(hashes: np.ndarray, n_dimensions: int) -> list[np.ndarray]:
    """For each entry of ``_SIGNS``, return the dimension it occupies in each word's index vector."""
    block_size = n_dimensions // len(_SIGNS)
    hash_parts = hashes.view(np.uint16).reshape(-1, 4)
    return [
        i * block_size + (hash_parts[:, i] % block_size).astype(np.intp)
        for i in range(len(_SIGNS))
    ]


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
