"""Deterministic random splits.

Rows are randomly ordered by the MD5 hash of ``<seed>:<key>``, which is independent of partitioning
and task retries. The order is never materialised: a few counting passes find the hash at the split
boundary, after which assigning a row to a split is a comparison that needs no shuffle.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from tabclass.functions.sql_text import cast_to_string, literal
from tabclass.schema import require_columns

# The default fraction of rows to hold out, and the default seed for all random operations.
DEFAULT_TEST_FRACTION = 0.2
DEFAULT_SEED = 42

_HASH_DIGITS = 32
# Each counting pass extends the prefix by three hex digits, so it returns up to 4,096 counts per boundary.
_DIGITS_PER_PASS = 3
# Once at most this many rows share a boundary's prefix, the next pass collects their full hashes.
FETCH_ROWS = 100_000


def row_hash(key: str, seed: int) -> str:
    """Build a SQL expression for a row's sort key in the shuffled order, as 32 hex digits."""
    return f"md5(concat('{seed:d}:', {cast_to_string(key)}))"


class ShuffledOrder:
    """A hash-based random row order. Rows with the same key share a hash, so no boundary may separate them."""

    def __init__(self, rows: DataFrame, key: str, seed: int = DEFAULT_SEED):
        require_columns(rows.columns, [key])
        self._key = key
        self._hash = row_hash(key, seed)
        self._hashes = rows.selectExpr(f"{self._hash} AS hash")
        self._first_pass = _count_by_prefix(self._hashes, _DIGITS_PER_PASS)
        if None in self._first_pass:
            raise ValueError(f"the key {key} must not be null")
        self.n_rows = sum(self._first_pass.values())

    def among_first(self, sizes: Sequence[int]) -> list[str]:
        """For each size (1 to ``n_rows``), return a SQL condition that selects that many leading rows."""
        boundaries = [("", size) for size in sizes]
        counts, prefix_length = self._first_pass, _DIGITS_PER_PASS
        while True:
            boundaries = [
                _narrow_prefix(counts, prefix, rank) for prefix, rank in boundaries
            ]
            prefixes = [prefix for prefix, _ in boundaries]
            if prefix_length == _HASH_DIGITS:
                if any(rank < counts[prefix] for prefix, rank in boundaries):
                    raise ValueError(
                        f"the key {self._key} must be unique: the split falls on a repeated one"
                    )
                return [f"({self._hash} <= '{prefix}')" for prefix in prefixes]
            candidates_df = self._hashes.filter(
                f"left(hash, {prefix_length}) IN ({', '.join(map(literal, prefixes))})"
            )
            can_collect = all(counts[prefix] <= FETCH_ROWS for prefix in prefixes)
            prefix_length = (
                _HASH_DIGITS
                if can_collect
                else min(prefix_length + _DIGITS_PER_PASS, _HASH_DIGITS)
            )
            counts = _count_by_prefix(candidates_df, prefix_length)


def _count_by_prefix(hashes_df: DataFrame, prefix_length: int) -> dict[str, int]:
    prefixes_df = hashes_df.selectExpr(f"left(hash, {prefix_length}) AS prefix")
    return dict(prefixes_df.groupBy("prefix").count().collect())


def _narrow_prefix(counts: dict[str, int], prefix: str, rank: int) -> tuple[str, int]:
    """Return the longer prefix containing the ``rank``-th row under ``prefix``, and the row's rank within it."""
    child_prefixes = sorted(
        candidate for candidate in counts if candidate.startswith(prefix)
    )
    offsets = [0, *accumulate(counts[candidate] for candidate in child_prefixes)]
    index = bisect_left(offsets, rank) - 1
    return child_prefixes[index], rank - offsets[index]


@dataclass(frozen=True)
class HoldoutSplit:
    """A train/test split of a DataFrame. ``is_test`` is a SQL condition."""

    rows: DataFrame
    order: ShuffledOrder
    is_test: str
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(f"NOT {self.is_test}")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(self.is_test)

    @property
    def marked(self) -> DataFrame:
        """All rows, with a boolean ``is_test`` column."""
        return self.rows.selectExpr("*", f"{self.is_test} AS is_test")


def hold_out(
    rows: DataFrame,
    key: str,
    fraction: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> HoldoutSplit:
    """Hold out exactly ``fraction`` of the rows, rounded up, without stratifying by class."""
    exact_fraction = to_exact_fraction(fraction)
    order = ShuffledOrder(rows, key, seed)
    n_test = math.ceil(exact_fraction * order.n_rows)
    if n_test == order.n_rows:
        raise ValueError(
            f"holding out {fraction} of {order.n_rows} row(s) leaves a side empty"
        )
    [is_test] = order.among_first([n_test])
    return HoldoutSplit(rows, order, is_test, order.n_rows - n_test, n_test)


def assign_stable_holdout(
    rows: DataFrame,
    key: str,
    fraction: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``is_test``, true for about ``fraction`` of the rows. A row's assignment depends only on its key."""
    require_columns(rows.columns, [key])
    hash_threshold = int(to_exact_fraction(fraction) * 16**_HASH_DIGITS)
    return rows.selectExpr(
        "*", f"{row_hash(key, seed)} < '{hash_threshold:032x}' AS is_test"
    )


def assign_folds(
    rows: DataFrame, key: str, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``fold``: contiguous ranges of the shuffled order whose sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError("at least two folds are needed")
    order = ShuffledOrder(rows, key, seed)
    if order.n_rows < n_folds:
        raise ValueError(f"{order.n_rows} row(s) cannot fill {n_folds} folds")
    fold_ends = [
        math.ceil(Fraction(fold * order.n_rows, n_folds)) for fold in range(1, n_folds)
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN {i}L"
        for i, condition in enumerate(order.among_first(fold_ends))
    )
    return rows.selectExpr("*", f"CASE {when_clauses} ELSE {n_folds - 1}L END AS fold")


def to_exact_fraction(fraction: float) -> Fraction:
    """Convert to the exact decimal value: 0.07 of 100 rows is 7, but floating point gives slightly more."""
    if not 0 < fraction < 1:
        raise ValueError(
            f"the held-out fraction must lie between 0 and 1, not {fraction}"
        )
    return Fraction(str(fraction))
