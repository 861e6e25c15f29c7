"""A positional inverted index over a corpus, with phrase and proximity search, using only Spark SQL.

The index is a persisted table of postings: ``term, doc, position``. Each corpus partition writes its
own segment, so building it requires no shuffle and frequent terms cause no task skew.

A search starts from the postings of each phrase's rarest term, subtracting that term's offset to get
candidate start positions. These are intersected with the offset-adjusted postings of the second rarest
term, and the few remaining candidates with those of all other terms. Frequent terms are therefore only
shuffled for documents that already contain a likely match.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tabclass.functions.sql_text import literal, explode_with_index
from tabclass.llm import corpus, verdicts
from tabclass.operators import joins
from tabclass.storage.folders import Folder
from tabclass.storage.scratch import checkpoint

# Words consist of ASCII digits, ASCII letters and non-ASCII characters. Everything else is a delimiter.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words are never empty, so the empty string can mark the end position of each document.
_END_SENTINEL = "''"
# Posting lists are intersected as bitmasks, each covering 2 ** _POSITION_BLOCK_BITS positions of a document.
_POSITION_BLOCK_BITS = 6


def words(text: str) -> str:
    """Build a SQL expression that tokenizes ``text`` into words, lowercasing only ASCII letters."""
    ascii_lowered = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    lowered = (
        f"IF(length({text}) = octet_length({text}), lower({text}), {ascii_lowered})"
    )
    return f"regexp_extract_all({lowered}, {literal(_WORD_PATTERN)}, 0)"


@dataclass(frozen=True)
class PositionalIndex:
    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, terms: DataFrame | None = None
    ) -> PositionalIndex:
        """Index every row and write the postings to a new folder at ``path``.

        If the query terms are known in advance, pass them in ``terms``, one row per distinct ``term``,
        to avoid storing postings for any other term.
        """
        tokens = f"array_append({words('text')}, {_END_SENTINEL})"
        postings = corpus.select_keyed_texts(docs).selectExpr(
            "doc", explode_with_index(tokens, "position", "term")
        )
        if terms is not None:
            allowlist, n_bytes = joins.checkpoint_with_size(
                terms.union(docs.sparkSession.sql(f"SELECT {_END_SENTINEL}"))
            )
            postings = joins.lookup_join(
                postings, allowlist, ["term"], "inner", n_bytes
            )
        return cls(
            Folder(docs.sparkSession, path).write(
                postings.select("term", "doc", "position")
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(Folder(spark, path).read())

    def lengths(self) -> DataFrame:
        """Return ``doc, n_words`` for every indexed row."""
        return self.postings.filter(f"term = {_END_SENTINEL}").selectExpr(
            "doc", "bigint(position) AS n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``phrase_id, doc, start, n_words, distance`` for every match of each ``phrase_id, words``.

        A match has the phrase's rarest term at its exact offset from ``start``, and every other term
        within ``slop`` positions of its expected offset. ``distance`` is the largest such displacement,
        so 0 is an exact match. Ties for the rarest term are broken by position in the phrase.
        """
        phrase_terms, n_bytes = joins.checkpoint_with_size(
            self._rank_by_rarity(phrases)
        )
        rarest = phrase_terms.filter("rarity = 1").drop("rarity")
        candidates = joins.lookup_join(
            self.postings, rarest, ["term"], "inner", n_bytes
        ).selectExpr(
            "phrase_id", "doc", "position - offset AS start", "n_words", "0 AS distance"
        )
        # If a phrase has no term left for one of the two intersections, its last-ranked term is checked again.
        second_rarest = phrase_terms.filter("rarity = least(2, n_words)").withColumn(
            "n_wanted", lit(1)
        )
        filtered = checkpoint(
            _intersect_postings(
                candidates.distinct(), second_rarest, self.postings, slop, n_bytes
            )
        )

        remaining_terms = phrase_terms.filter("rarity >= least(3, n_words)")
        remaining_terms = remaining_terms.selectExpr(
            "*", "greatest(1, n_words - 2) AS n_wanted"
        )
        candidate_docs, candidate_docs_bytes = joins.checkpoint_with_size(
            filtered.select("doc").distinct()
        )
        candidate_postings = verdicts.join_verdicts(
            self.postings, candidate_docs, "inner", candidate_docs_bytes
        )
        return _intersect_postings(
            filtered, remaining_terms, candidate_postings, slop, n_bytes
        )

    def _rank_by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return ``phrase_id, n_words, offset, term, rarity`` per word, where 1 is the phrase's rarest term."""
        phrase_terms, n_bytes = joins.checkpoint_with_size(
            phrases.selectExpr(
                "phrase_id",
                "size(words) AS n_words",
                "posexplode(words) AS (offset, term)",
            )
        )
        terms = phrase_terms.select("term").distinct()
        occurrences = joins.lookup_join(
            self.postings.select("term"), terms, ["term"], "inner", n_bytes
        )
        rarity = "row_number() OVER (PARTITION BY phrase_id ORDER BY count NULLS FIRST, offset) AS rarity"
        with_counts = joins.lookup_join(
            phrase_terms, occurrences.groupBy("term").count(), ["term"], n_bytes=n_bytes
        )
        return with_counts.selectExpr("* EXCEPT (count)", rarity)


def _intersect_postings(
    candidates: DataFrame,
    phrase_terms: DataFrame,
    postings: DataFrame,
    slop: int,
    terms_bytes: int,
) -> DataFrame:
    """Return the candidates with a posting within ``slop`` positions for all ``n_wanted`` phrase terms."""
    join_keys = ["doc", "term", "stretch"]
    candidate_keys = ["phrase_id", "doc", "start", "n_words"]
    required_terms = phrase_terms.select("phrase_id", "offset", "term", "n_wanted")
    blocks = f"sequence({_position_block(f'start + offset - {slop}')}, {_position_block(f'start + offset + {slop}')})"
    probes = joins.lookup_join(
        candidates, required_terms, ["phrase_id"], "inner", terms_bytes
    )
    bitmasks = (
        joins.lookup_join(
            postings,
            phrase_terms.select("term").distinct(),
            ["term"],
            "inner",
            terms_bytes,
        )
        .withColumn("stretch", expr(_position_block("position")))
        .groupBy(*join_keys)
        .agg(expr(f"bit_or({_position_bitmask('position')}) AS positions"))
    )
    distance_cases = " ".join(
        f"WHEN {_position_block(position)} = stretch AND positions & {_position_bitmask(position)} != 0 THEN {abs(shift)}"
        for shift in sorted(range(-slop, slop + 1), key=abs)
        for position in [f"start + offset + {shift}"]
    )
    return (
        probes.selectExpr("*", f"explode({blocks}) AS stretch")
        .join(bitmasks, join_keys)
        .withColumn("away", expr(f"CASE {distance_cases} END"))
        .filter("away IS NOT NULL")
        .repartition(*candidate_keys)
        .groupBy(*candidate_keys, "n_wanted", "offset")
        .agg(expr("min(greatest(distance, away)) AS distance"))
        .groupBy(*candidate_keys, "n_wanted")
        .agg(expr("max(distance) AS distance"), expr("count(*) AS n_found"))
        .filter("n_found = n_wanted")
        .select(*candidate_keys, "distance")
    )


def _position_block(position: str) -> str:
    return f"shiftright({position}, {_POSITION_BLOCK_BITS})"


def _position_bitmask(position: str) -> str:
    return f"shiftleft(1L, ({position}) & {(1 << _POSITION_BLOCK_BITS) - 1})"
