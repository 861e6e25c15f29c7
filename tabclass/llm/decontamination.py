"""Benchmark decontamination: find n-gram overlap with training documents using a positional index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from tabclass.llm import corpus, verdicts
from tabclass.llm.positional_index import PositionalIndex, words
from tabclass.operators import joins
from tabclass.storage.scratch import checkpoint, scratch_folder


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    Each benchmark item is split into n-grams of ``window_words`` words; a shorter item is a single n-gram.
    A document is contaminated if exact n-gram matches cover at least ``1 / one_in`` of its words.
    Proximity matches, with words displaced by up to ``slop`` positions, are reported but not counted.
    """

    window_words: int = 13
    one_in: int = 20
    slop: int = 2

    def __post_init__(self) -> None:
        for name, min_value in (("window_words", 1), ("one_in", 1), ("slop", 0)):
            if getattr(self, name) < min_value:
                raise ValueError(
                    f"{name} must be at least {min_value}, not {getattr(self, name)}"
                )


DEFAULT_RULE = ContaminationRule()


def detect_contamination(
    docs: DataFrame | PositionalIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = DEFAULT_RULE,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, items, near_items, contaminated`` for every input row.

    ``docs`` is a DataFrame or a prebuilt index of one. ``benchmark`` has columns ``item_id, text``.
    ``n_hit`` is the number of words covered by exact matches. ``items`` lists the IDs of benchmark items
    with an exact match, as sorted strings, and ``near_items`` lists those with only proximity matches.

    Null text has no words, so a null document is clean and a null item matches nothing. Items with a
    null ID count towards ``n_hit`` but are not listed. Duplicate item IDs are listed once.
    """
    return _score_contamination(docs, benchmark, rule).selectExpr(
        "doc.doc_id", "* EXCEPT (doc)"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows flagged by ``detect_contamination``. Duplicates of clean rows are preserved."""
    return verdicts.exclude_documents(
        docs, _score_contamination(docs, benchmark, rule).filter("contaminated")
    )


def extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the distinct ``item, words`` pairs for all benchmark n-grams, with the item ID cast to string."""
    start_expr = (
        f"explode(sequence(1, greatest(1, size(words) - {ngram_size} + 1))) AS start"
    )
    return (
        benchmark.selectExpr(
            "CAST(item_id AS STRING) AS item", f"{words(corpus.TEXT)} AS words"
        )
        .filter("size(words) > 0")
        .selectExpr("*", start_expr)
        .selectExpr("item", f"slice(words, start, {ngram_size}) AS words")
        .distinct()
    )


def _score_contamination(
    docs: DataFrame | PositionalIndex, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    ngrams = extract_benchmark_ngrams(benchmark, rule.window_words)
    # Deduplicate n-grams so that one shared by many items, such as an instruction, is searched only once.
    distinct_ngrams = (
        ngrams.groupBy("words")
        .count()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    phrases, phrase_bytes = joins.checkpoint_with_size(distinct_ngrams)
    phrase_items = joins.lookup_join(
        ngrams, phrases, ["words"], n_bytes=phrase_bytes, demand=phrases
    )

    with scratch_folder(benchmark.sparkSession) as scratch_dir:
        index = docs
        if not isinstance(index, PositionalIndex):
            terms = phrases.selectExpr("explode(words) AS term").distinct()
            index = PositionalIndex.build(docs, scratch_dir.path, terms)
        matches = checkpoint(index.search(phrases, rule.slop))
        match_stats = _collect_matched_items(matches, phrase_items).join(
            _count_matched_words(matches), "doc", "left"
        )
        stats_lookup, n_bytes = joins.checkpoint_with_size(match_stats)
        return checkpoint(
            joins.lookup_join(
                index.lengths(), stats_lookup, ["doc"], n_bytes=n_bytes, is_unique=True
            ).selectExpr(
                "doc",
                "n_words",
                "coalesce(n_hit, 0) AS n_hit",
                "coalesce(items, array()) AS items",
                "coalesce(near_items, array()) AS near_items",
                f"coalesce({rule.one_in} * n_hit >= n_words, false) AS contaminated",
            )
        )


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Return ``doc, n_hit``: the number of words covered by exact matches, counting overlaps once."""
    spans = (
        matches.filter("distance = 0")
        .groupBy("doc", "start")
        .agg(expr("max(start + n_words) AS end"))
    )
    window_spec = "PARTITION BY doc ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    new_words_expr = (
        f"greatest(0, end - greatest(start, max(end) OVER ({window_spec}))) AS n_fresh"
    )
    return (
        spans.selectExpr("doc", new_words_expr)
        .groupBy("doc")
        .agg(expr("sum(n_fresh) AS n_hit"))
    )


def _collect_matched_items(matches: DataFrame, phrase_items: DataFrame) -> DataFrame:
    """Return ``doc, items, near_items``: the items with exact and proximity-only matches in each document."""
    phrase_items, n_bytes = joins.checkpoint_with_size(
        phrase_items.select("phrase_id", "item")
    )
    return (
        joins.lookup_join(matches, phrase_items, ["phrase_id"], "inner", n_bytes)
        .groupBy("doc", "item")
        .agg(expr("min(distance) = 0 AS is_exact"))
        .groupBy("doc")
        .agg(
            expr("sort_array(collect_list(item) FILTER (WHERE is_exact)) AS items"),
            expr(
                "sort_array(collect_list(item) FILTER (WHERE NOT is_exact)) AS near_items"
            ),
        )
    )
