"""Join per-document results (verdicts) to their rows while avoiding a shuffle of unmatched rows.

A small verdict table is broadcast. A larger one would require shuffling every row, including texts
or postings, so its keys are summarised in a size-bounded blocked Bloom filter (Putze, Sanders and
Singler, 2007) and only the rows that pass the filter are joined. The filter has no false negatives
and the join is exact, so both strategies give the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tabclass.llm import corpus
from tabclass.operators import joins
from tabclass.storage.scratch import checkpoint

# Maximum number of 64-bit words in the Bloom filter. Each is stored as a 32-byte row.
_MAX_WORDS = 1 << 21
# This many keys per word gives a false positive rate of about 1%.
_KEYS_PER_WORD = 4
# Above this many keys, the false positive rate exceeds 50% and the filter is not worth the extra scan.
SCREENED_KEYS = 32 * _MAX_WORDS

# Each key sets three bits of one word.
_KEY_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(xxhash64(doc), {shift}) & 63))"
    for shift in (46, 52, 58)
)


def join_verdicts(
    rows: DataFrame,
    verdicts_df: DataFrame,
    how: str = "left",
    n_bytes: int | None = None,
) -> DataFrame:
    """Left or inner join ``rows`` to ``verdicts_df``, which must be materialized and unique on ``doc``.

    ``n_bytes`` is the size of ``verdicts_df``; it is computed if omitted.
    """
    if n_bytes is None:
        n_bytes = joins.size_in_bytes(verdicts_df)

    def join_on_doc(df: DataFrame) -> DataFrame:
        return joins.lookup_join(df, verdicts_df, ["doc"], how, n_bytes, is_unique=True)

    if (
        n_bytes <= joins.BROADCAST_BYTES
        or (n_keys := verdicts_df.count()) > SCREENED_KEYS
    ):
        return join_on_doc(rows)
    flagged_df = add_prefilter_flag(rows, verdicts_df, n_keys)
    joined_df = join_on_doc(flagged_df.filter("passes").drop("passes"))
    if how == "inner":
        return joined_df
    return joined_df.unionByName(
        flagged_df.filter("NOT passes").drop("passes"), allowMissingColumns=True
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join: return the rows of ``docs`` whose key is not in the ``doc`` column of ``excluded_df``."""
    flags_df, n_bytes = joins.checkpoint_with_size(
        excluded_df.selectExpr("doc", "true AS is_unwanted").distinct()
    )
    flagged_df = join_verdicts(
        corpus.select_keyed_rows(docs), flags_df, n_bytes=n_bytes
    )
    return flagged_df.filter("is_unwanted IS NULL").select("given.*")


def add_prefilter_flag(rows: DataFrame, keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Add the Bloom filter flag ``passes``: true if ``doc`` is in ``keys_df``, with some false positives."""
    n_words = min(_MAX_WORDS, n_keys // _KEYS_PER_WORD + 1)
    word_idx = expr(f"pmod(xxhash64(doc), {n_words})")
    bloom_df = checkpoint(
        keys_df.groupBy(word_idx.alias("_word")).agg(
            expr(f"bit_or({_KEY_BITS}) AS _bits")
        )
    )
    return (
        rows.withColumn("_word", word_idx)
        .join(broadcast(bloom_df), "_word", "left")
        .selectExpr(
            "* EXCEPT (_word, _bits)",
            f"(({_KEY_BITS}) & ~coalesce(_bits, 0L)) = 0 AS passes",
        )
    )
