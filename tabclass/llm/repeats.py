"""Corpus-wide passage deduplication based on line or paragraph hashes.

Each unit is normalised to its lowercased words and hashed. Digests are grouped across the corpus,
the first occurrence of each is kept, and the rest are removed from their documents. Only digests
and offsets are shuffled, and each task emits only its own first occurrence of a digest, so very
common lines do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Literal

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabclass.llm import corpus, spans, verdicts
from tabclass.llm.words import TokenizedTexts, hash_runs, mix64, iter_chunks, scan
from tabclass.operators import joins
from tabclass.operators.ordering import top_k_per_group
from tabclass.storage.scratch import checkpoint

# Columns holding a unit's offsets within its text, in code points and in words.
_PLACE = ("start", "end", "first_word", "end_word")
# Maximum length in words of a common phrase, i.e. a line that may be duplicated by coincidence.
_FEW_WORDS = 3

# Batches of units, as (text index of each unit, unit columns).
_UnitBatches = Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]


@dataclass(frozen=True)
class DedupUnitConfig:
    """Deduplication granularity and minimum match length.

    ``kind`` splits texts into segments: lines, or paragraphs delimited by a line with no words. Web text
    often has a whole article on one line, with a copied passage in the middle, so segments longer
    than ``max_words`` are also split into fragments by content-defined chunking.

    Every later occurrence of a whole segment is removed, regardless of length. The only exception is a
    common phrase: up to three words that occur more often as a prefix of longer segments than on their own.

    Adjacent duplicate fragments and common phrases are removed if they form a run of at least ``min_words``.
    Any shared passage of ``min_words + 2 * max_words`` words is guaranteed to be detected, though a few words
    may remain at either end. ``DedupUnitConfig(max_words=None, min_words=1)`` removes every duplicate line.
    """

    kind: Literal["line", "paragraph"] = "line"
    max_words: int | None = 15
    min_words: int = 20

    def __post_init__(self) -> None:
        if self.kind not in ("line", "paragraph"):
            raise ValueError(f"a unit is a line or a paragraph, not {self.kind!r}")
        if self.max_words is not None and self.max_words < 1:
            raise ValueError(f"max_words must be at least 1, not {self.max_words}")


DEFAULT_UNITS = DedupUnitConfig()


def remove_duplicate_passages(
    docs: DataFrame, units: DedupUnitConfig = DEFAULT_UNITS, rank: str | None = None
) -> DataFrame:
    """Return ``doc_id, text, n_removed_words, removed`` for every row, with duplicate passages removed.

    ``removed`` lists ``start, end`` offsets into the original text. Occurrences are ordered by ``rank``,
    an optional SQL expression over ``docs`` such as a crawl date, then by id and offset. Nulls sort last.
    Rows with the same id and text count as one document and get the same result. Null text stays null.
    """
    keyed_docs = docs.selectExpr(corpus.DOC_KEY, "CAST(text AS STRING) AS text")
    return verdicts.join_verdicts(
        keyed_docs, find_duplicate_spans(docs, units, rank)
    ).selectExpr(
        "doc.doc_id",
        f"{spans.replace_spans('text', 'removed', "''")} AS text",
        "coalesce(n_removed_words, 0) AS n_removed_words",
        "coalesce(removed, array()) AS removed",
    )


def find_duplicate_spans(
    docs: DataFrame, units: DedupUnitConfig = DEFAULT_UNITS, rank: str | None = None
) -> DataFrame:
    """Return ``doc, n_removed_words, removed`` for documents with at least one span to remove."""
    order_by = [
        *(["rank NULLS LAST"] if rank else []),
        "doc_id NULLS LAST",
        "version",
        "start",
    ]
    hashed_units = _hash_units(docs, units, _extract_segments_and_fragments, rank)
    retained_units = top_k_per_group(
        hashed_units, ["digest", "is_whole"], order_by, 1, "place"
    )
    if units.min_words > 1:
        retained_units = retained_units.unionByName(
            _find_common_phrases(docs, units), allowMissingColumns=True
        )
    # Segments and fragments each cover the full text, so any gap between two retained units is a duplicate.
    window = "OVER (PARTITION BY version, doc_id, is_whole ORDER BY start)"
    n_words = f"aggregate({spans.merge_spans('words')}, 0L, (total, run) -> total + run.end - run.start)"
    return checkpoint(
        retained_units.selectExpr(
            "doc_id",
            "version",
            "is_whole",
            f"struct(lag(end, 1, 0) {window} AS start, start AS end) AS gap",
            f"struct(lag(end_word, 1, 0) {window} AS start, first_word AS end) AS words",
        )
        .filter(
            f"words.end - words.start >= IF(is_whole, 1, {max(1, units.min_words)})"
        )
        .groupBy("version", "doc_id")
        .agg(expr("collect_list(gap) AS gaps"), expr("collect_list(words) AS words"))
        .selectExpr(
            "struct(doc_id, version) AS doc",
            f"{n_words} AS n_removed_words",
            f"{spans.merge_spans('gaps')} AS removed",
        )
    )


def _find_common_phrases(docs: DataFrame, units: DedupUnitConfig) -> DataFrame:
    """Find short duplicate segments that more often prefix a longer one, and so are likely coincidental."""
    prefixes = _hash_units(docs, units, _extract_prefixes)
    common_digests = (
        prefixes.dropDuplicates(["version", "doc_id", "start", "digest"])
        .groupBy("digest")
        .agg(
            expr("count_if(is_whole) AS n_alone"),
            expr("count_if(NOT is_whole) AS n_continued"),
        )
        .filter("n_alone > 1 AND n_continued > n_alone")
        .select("digest")
    )
    return joins.lookup_join(
        prefixes.filter("is_whole"), checkpoint(common_digests), ["digest"], "inner"
    )


def _hash_units(
    docs: DataFrame,
    units: DedupUnitConfig,
    extract_units: Callable[[TokenizedTexts, DedupUnitConfig], _UnitBatches],
    rank: str | None = None,
) -> DataFrame:
    """Return one row per extracted unit: document key, optional ``rank``, and ``digest, _PLACE, is_whole``."""
    rank_exprs = [f"{rank} AS rank"] if rank else []
    keyed_docs = docs.selectExpr(corpus.DOC_KEY, *rank_exprs, f"{corpus.TEXT} AS text")
    flattened_docs = keyed_docs.selectExpr("doc.*", "* EXCEPT (doc)")

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_keys = batch.drop_columns("text")
            for texts in iter_chunks(batch["text"]):
                for text_indices, unit_columns in extract_units(
                    scan(texts.to_pylist()), units
                ):
                    key_columns = dict(
                        zip(doc_keys.schema.names, doc_keys.take(text_indices).columns)
                    )
                    yield pa.record_batch(key_columns | unit_columns)
                doc_keys = doc_keys[len(texts) :]

    offset_exprs = (f"0 AS {name}" for name in _PLACE)
    schema_template = flattened_docs.selectExpr(
        "* EXCEPT (text)", "0L AS digest", *offset_exprs, "true AS is_whole"
    )
    # Give the empty sentinel unit at the end of each text a unique digest so that it is always retained.
    digest = expr("IF(start = end, xxhash64(doc_id, version), digest)")
    return flattened_docs.mapInArrow(
        hash_batches, schema_template.schema.toNullable()
    ).withColumn("digest", digest)


def _extract_segments_and_fragments(
    words: TokenizedTexts, units: DedupUnitConfig
) -> _UnitBatches:
    """Yield fragments, then whole segments unless ``min_words`` already removes every duplicate fragment."""
    text_indices, unit_columns = _split_into_units(words, units)
    yield text_indices, unit_columns | {"is_whole": np.zeros(len(text_indices), bool)}
    if units.min_words > 1:
        text_indices, unit_columns = _split_into_units(
            words, replace(units, max_words=None)
        )
        yield text_indices, unit_columns | {
            "is_whole": np.ones(len(text_indices), bool)
        }


def _extract_prefixes(words: TokenizedTexts, units: DedupUnitConfig) -> _UnitBatches:
    """Yield each segment once per prefix of 1 to ``_FEW_WORDS`` words, keyed by that prefix's digest."""
    text_indices, segments = _split_into_units(words, replace(units, max_words=None))
    first_words = words.bounds[text_indices] + segments["first_word"]
    lengths = segments["end_word"] - segments["first_word"]
    for n_words in range(1, _FEW_WORDS + 1):
        has_prefix = lengths >= n_words
        hashes = words.hashes[
            first_words[has_prefix, None] + np.arange(n_words)
        ].ravel()
        digests = hash_runs(hashes, np.arange(0, len(hashes), n_words)).view(np.int64)
        unit_columns = {name: column[has_prefix] for name, column in segments.items()}
        yield text_indices[has_prefix], unit_columns | {
            "digest": digests,
            "is_whole": lengths[has_prefix] == n_words,
        }


def _split_into_units(
    words: TokenizedTexts, units: DedupUnitConfig
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each unit's text index and the unit columns. Every text ends with an empty sentinel unit."""
    line_starts = np.append(0, np.flatnonzero(words.points == ord("\n")) + 1)
    word_line_indices = np.searchsorted(line_starts, words.starts, side="right") - 1
    word_text_indices = words.text_numbers
    is_text_start = np.diff(word_text_indices, prepend=-1) > 0
    is_segment_start = is_text_start | (
        np.diff(word_line_indices, prepend=0) > (units.kind == "paragraph")
    )
    is_unit_start = is_segment_start.copy()
    if units.max_words and len(is_unit_start) > units.max_words:
        is_unit_start[
            _find_chunk_boundaries(
                words.hashes, np.cumsum(is_segment_start), units.max_words
            )
        ] = True

    first_words = np.flatnonzero(is_unit_start)
    text_indices = word_text_indices[first_words]
    text_ends = words.text_starts[1:] - 1
    bounds = words.bounds
    starts = np.where(
        is_segment_start[first_words],
        line_starts[word_line_indices[first_words]],
        words.starts[first_words],
    )
    starts = np.where(
        is_text_start[first_words], words.text_starts[text_indices], starts
    )
    ends = np.minimum(np.append(starts, len(words.points))[1:], text_ends[text_indices])

    text_indices = np.append(text_indices, np.arange(len(text_ends)))
    offsets = (
        np.append(starts, text_ends) - words.text_starts[text_indices],
        np.append(ends, text_ends) - words.text_starts[text_indices],
        np.append(first_words, bounds[1:]) - bounds[text_indices],
        np.append(np.append(first_words, len(is_unit_start))[1:], bounds[1:])
        - bounds[text_indices],
    )
    digests = np.pad(
        hash_runs(words.hashes, first_words).view(np.int64), (0, len(text_ends))
    )
    return text_indices, {"digest": digests} | dict(
        zip(_PLACE, np.array(offsets, np.int32))
    )


def _find_chunk_boundaries(
    hashes: np.ndarray, segment_ids: np.ndarray, max_words: int
) -> np.ndarray:
    """Select the minimum-hash boundary in each window of ``max_words`` word boundaries within a segment.

    A boundary is hashed from its two adjacent words and returned as the index of the second word.
    """
    boundary_hashes = mix64(hashes[:-1] + np.uint64(3) * hashes[1:])
    min_indices = sliding_window_view(boundary_hashes, max_words).argmin(
        axis=1
    ) + np.arange(1, len(hashes) - max_words + 1)
    return min_indices[segment_ids[:-max_words] == segment_ids[max_words:]]
