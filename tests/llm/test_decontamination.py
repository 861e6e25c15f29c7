"""Tests that index-based contamination detection matches a brute-force scan of every document."""

import hashlib
import random

import pytest

from tabclass.llm import queries
from tabclass.llm.decontamination import (
    ContaminationRule,
    detect_contamination,
    drop_contaminated,
)
from tabclass.llm.positional_index import PositionalIndex
from tabclass.sources.tables import read_table
from tests.helpers import assert_rows
from tests.llm import brute_force as slow
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_edge_case_table,
    generate_text,
    table,
)


def assert_matches_brute_force(spark, docs, items, width=13, frame=None):
    actual = detect_contamination(
        frame or table(spark, docs),
        table(spark, items, "item_id"),
        ContaminationRule(width),
    )
    assert_rows(actual.drop("near_items"), slow.contamination(docs, items, width))


def test_query_matches_brute_force(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(items),
            hashlib.sha256(",".join(items).encode()).hexdigest(),
            verdict,
        )
        for doc_id, n_words, n_hit, items, verdict in slow.contamination(
            docs, read_table(spark, sample_dir, "benchmark").collect()
        )
    ]
    assert_rows(
        queries.benchmark_contamination(spark, sample_dir).drop("n_near_items"),
        expected,
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_small_vocabulary_overlaps_match_brute_force(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(2)

    def random_text(min_words, max_words):
        return " ".join(
            rng.choices(
                ["a", "B,", "b", "É", "é_7"], k=rng.randint(min_words, max_words)
            )
        )

    items = [(i % 11, random_text(3, 9)) for i in range(14)] + [
        (None, "7 a a"),
        (20, None),
        (21, "--"),
    ]
    assert_matches_brute_force(
        spark, [(i, random_text(0, 150)) for i in range(40)], items, width=5
    )


def test_drops_documents_at_five_percent_overlap(spark):
    item = generate_text(1, 13)
    docs = table(
        spark,
        [
            (1, f"{generate_text(2, 247)} {item}"),
            (2, f"{generate_text(2, 248)} {item}"),
            (3, generate_text(1, 12)),
        ],
    )
    assert_rows(
        drop_contaminated(docs, table(spark, [(1, item)], "item_id")).select("doc_id"),
        [(2,), (3,)],
    )


def test_persisted_index_supports_phrase_and_proximity_search(spark, tmp_path):
    filler = "the " * 62
    texts = [
        "the quick brown fox",
        "the brown quick fox",
        "the quick a b brown fox",
        "quick a b c brown fox",
    ]
    docs = [*enumerate(filler + text for text in texts), (9, "quick brown " * 3)]
    PositionalIndex.build(table(spark, docs), f"{tmp_path}/index")
    index = PositionalIndex.load(spark, f"{tmp_path}/index")

    phrases = spark.sql(
        "SELECT 5 AS phrase_id, array('quick', 'brown', 'fox') AS words"
    )
    matches = index.search(phrases, slop=2).select("doc.doc_id", "start", "distance")
    assert_rows(matches, [(0, 63, 0), (1, 63, 1), (2, 65, 2)])
    contamination_df = detect_contamination(
        index, table(spark, [(5, "Quick brown fox!")], "item_id")
    )
    assert_rows(
        contamination_df.filter("size(near_items) > 0").select("doc_id", "n_hit"),
        [(1, 0), (2, 0)],
    )


def test_edge_case_rows(spark):
    items = [
        (1, generate_text(1, 20)),
        (1, generate_text(1, 20)),
        (2, generate_text(3, 5)),
        (3, LONG_TEXT[-300:]),
    ]
    assert_matches_brute_force(
        spark, EDGE_CASE_ROWS, items, frame=make_edge_case_table(spark)
    )
    clean_df = drop_contaminated(
        make_edge_case_table(spark), table(spark, items, "item_id")
    )
    assert clean_df.dtypes == make_edge_case_table(spark).dtypes
    expected = [
        (doc_id, text)
        for doc_id, text in EDGE_CASE_ROWS
        if text not in (generate_text(1), generate_text(3))
    ]
    assert_rows(clean_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, docs, items):
    assert_matches_brute_force(spark, docs, items)
