"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008).

Common words such as articles are frequent in prose and rare in menus and advertisements. Each one
anchors a signature: the anchor word plus the chain of content words that follows it. A document's
fingerprint is its set of signatures, and document similarity is the Jaccard similarity of those
sets. ``spotsig_matching`` finds all near-duplicate documents in a corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit

from tabclass.llm import corpus
from tabclass.llm.spans import bind
from tabclass.llm.words import TokenizedTexts, mix64, iter_chunks, scan

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHOR_WORDS = (
    *("a", "an", "the", "is", "are", "was", "were", "be"),
    *("der", "die", "das", "den", "dem", "ein", "eine", "ist", "sind"),
    *("le", "la", "les", "un", "une", "des", "est", "sont"),
    *("el", "los", "las", "una", "es", "son"),
)
# Other function words in the same languages, skipped when building chains.
STOP_WORDS = (
    *(
        "and",
        "as",
        "at",
        "by",
        "for",
        "from",
        "in",
        "it",
        "of",
        "on",
        "or",
        "that",
        "this",
        "to",
        "with",
    ),
    *("als", "auf", "für", "im", "mit", "nicht", "sich", "und", "von", "zu"),
    *(
        "au",
        "avec",
        "dans",
        "de",
        "du",
        "en",
        "et",
        "par",
        "pas",
        "pour",
        "que",
        "qui",
        "sur",
    ),
    *("al", "con", "del", "lo", "no", "para", "por", "se", "su", "y"),
)

# In spans without anchors, about one in this many words is sampled as a fallback anchor.
_FALLBACK_ANCHOR_RATE = 3


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature settings: each anchor is followed by ``chain_words`` content words, ``spacing`` apart.

    To also cover lists, code and other languages, the first word of a text is always an anchor, and
    fallback anchors are sampled by hash wherever the last ``max_gap`` words contain no anchor.
    """

    anchors: tuple[str, ...] = ANCHOR_WORDS
    skipped: tuple[str, ...] = STOP_WORDS
    chain_words: int = 2
    spacing: int = 1
    max_gap: int = 8

    def __post_init__(self) -> None:
        if self.chain_words < 1 or self.spacing < 1:
            raise ValueError("chain_words and spacing must be at least 1")

    def signatures(self, text_col: str) -> Column:
        """Return the sorted, distinct 64-bit signatures of a text column.

        Case, punctuation and whitespace are ignored, and chains are truncated at the end of the text.
        A null or a text without words yields an empty array.
        """
        anchor_hashes, skip_hashes = (
            scan(words).hashes for words in (self.anchors, self.anchors + self.skipped)
        )

        @arrow_udf("array<bigint>")
        def spot_signatures(texts: pa.Array) -> pa.Array:
            results = [
                self._sets(scan(chunk.to_pylist()), anchor_hashes, skip_hashes)
                for chunk in iter_chunks(texts)
            ]
            return pa.concat_arrays([pa.array([], pa.list_(pa.int64())), *results])

        return spot_signatures(coalesce(text_col, lit("")))

    def _sets(
        self, words: TokenizedTexts, anchor_hashes: np.ndarray, skip_hashes: np.ndarray
    ) -> pa.ListArray:
        hashes = words.hashes
        bounds = words.bounds
        text_ids = words.text_numbers
        positions = np.arange(len(hashes))
        is_anchor = np.isin(hashes, anchor_hashes) | (positions == bounds[text_ids])
        exceeds_gap = (
            positions - np.maximum.accumulate(np.where(is_anchor, positions, 0))
            > self.max_gap
        )
        anchor_idx = np.flatnonzero(
            is_anchor | (exceeds_gap & (hashes % np.uint64(_FALLBACK_ANCHOR_RATE) == 0))
        )

        content_idx = np.append(
            np.flatnonzero(~np.isin(hashes, skip_hashes)), len(hashes)
        )
        chain_starts = np.searchsorted(content_idx, anchor_idx, side="right")
        signatures = hashes[anchor_idx]
        anchor_text_ids = text_ids[anchor_idx]
        for step in range(1, self.chain_words + 1):
            word_idx = content_idx.take(
                chain_starts + step * self.spacing - 1, mode="clip"
            )
            signatures = mix64(signatures) + hashes.take(word_idx, mode="clip") * (
                word_idx < bounds[anchor_text_ids + 1]
            )

        by_text = np.split(
            signatures.view(np.int64), np.searchsorted(anchor_idx, bounds[1:-1])
        )
        return pa.array(
            [np.unique(text_signatures) for text_signatures in by_text],
            pa.list_(pa.int64()),
        )


DEFAULT_SPOTSIGS_CONFIG = SpotSigsConfig()


def compute_fingerprints(
    docs: DataFrame, config: SpotSigsConfig = DEFAULT_SPOTSIGS_CONFIG
) -> DataFrame:
    """Return ``doc_id, signatures`` for every row."""
    return corpus.select_texts(docs).select(
        "doc_id", config.signatures("text").alias("signatures")
    )


def length_partition(length_expr: str, threshold: float) -> Column:
    """Bucket set sizes so that sets with similarity >= ``threshold`` fall in the same or adjacent buckets."""
    return expr(f"int(floor(log({1.001 / threshold}D, greatest({length_expr}, 1))))")


def jaccard_similarity(a: str, b: str, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature columns, or 0 if it is below ``threshold``.

    The intersection is skipped when the set sizes alone rule out the threshold. Two empty sets have
    a similarity of 1.
    """
    min_size = f"least(size({a}), size({b}))"
    max_size = f"greatest(size({a}), size({b}))"
    n_common = f"size(array_intersect({a}, {b}))"
    jaccard = bind(
        "n_common", n_common, f"n_common / (size({a}) + size({b}) - n_common)"
    )
    return expr(
        f"""CASE WHEN {max_size} = 0 THEN 1D
                 WHEN {min_size} / {max_size} < {threshold}D THEN 0D
                 ELSE {bind("similarity", jaccard, f"IF(similarity >= {threshold}D, similarity, 0D)")} END"""
    )


def signatures_to_hex(signatures_col: str) -> Column:
    """Encode an array of signatures as one string, with 16 hexadecimal digits per signature."""
    hex_values = (
        f"transform({signatures_col}, signature -> lpad(hex(signature), 16, '0'))"
    )
    return expr(f"lower(array_join({hex_values}, ''))")
