"""Vectorized word tokenization and hashing for batches of texts, for use on executors."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Temporary arrays take dozens of bytes per character; this chunk size keeps them in the CPU cache.
SCAN_BYTES = 1 << 17

_GAP, _WORD, _MARK = range(3)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts. ``points`` holds the code points of the newline-terminated texts."""

    points: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Word offsets: text ``i`` contains the words in ``bounds[i]:bounds[i + 1]``."""
        return np.searchsorted(self.starts, self.text_starts)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.text_starts) - 1), np.diff(self.bounds))


def iter_chunks(texts: pa.Array, chunk_bytes: int = SCAN_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` each. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    chunk_starts = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes, prepend=-1))
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
        yield texts[start:end]


def scan(texts: Sequence[str], verbatim: bool = False) -> TokenizedTexts:
    """Tokenize texts into lowercased runs of letters and digits, and hash each word.

    With ``verbatim``, case is preserved and runs of punctuation and symbols also count as words.
    """
    code_points = np.frombuffer(
        "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    char_counts = np.bincount(code_points)
    class_lookup = np.zeros(len(char_counts), np.int8)
    value_lookup = np.arange(len(char_counts), dtype=np.uint64)
    for code_point in np.flatnonzero(char_counts).tolist():
        character = chr(code_point)
        if unicodedata.category(character)[0] in "LNM":
            class_lookup[code_point] = _WORD
            value_lookup[code_point] = (
                code_point if verbatim else ord(character.lower()[0])
            )
        elif verbatim and not character.isspace():
            class_lookup[code_point] = _MARK

    char_classes = class_lookup[code_points]
    in_word = char_classes != _GAP
    is_word_start = in_word & (np.diff(char_classes, prepend=np.int8(_GAP)) != 0)
    hashes = hash_runs(
        value_lookup[code_points[in_word]], np.flatnonzero(is_word_start[in_word])
    )
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return TokenizedTexts(
        code_points, text_starts, np.flatnonzero(is_word_start), hashes
    )


def hash_runs(values: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of each run of ``values``. ``run_starts`` must begin at 0."""
    positions = np.arange(1, len(values) + 1) - np.repeat(
        run_starts, np.diff(run_starts, append=len(values))
    )
    return mix64(
        np.add.reduceat(
            mix64(positions.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + values),
            run_starts,
        )
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
