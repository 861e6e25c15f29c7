"""Tests that SpotSigs signatures follow their definition and the pruned search matches an all-pairs comparison."""

import random

import pytest

from tabclass.llm import queries
from tabclass.llm.spotsig_matching import near_duplicate_classes
from tabclass.llm.spotsigs import (
    DEFAULT_SPOTSIGS_CONFIG,
    SpotSigsConfig,
    compute_fingerprints,
    jaccard_similarity,
)
from tests.helpers import assert_rows
from tests.llm import brute_force as slow
from tests.llm.samples import EDGE_CASE_ROWS, make_edge_case_table, generate_text, table


def get_signature_sets(spark, texts, config=DEFAULT_SPOTSIGS_CONFIG):
    rows = (
        compute_fingerprints(table(spark, enumerate(texts)), config)
        .orderBy("doc_id")
        .collect()
    )
    return [set(row.signatures) for row in rows]


def similarity(a, b):
    return len(a & b) / len(a | b) if a or b else 1.0


def assert_matches_brute_force(classes, docs, threshold):
    signatures = {
        row.doc_id: set(row.signatures) for row in compute_fingerprints(docs).collect()
    }
    assert_rows(
        classes,
        slow.smallest_reachable(
            signatures, lambda a, b: similarity(a, b) >= threshold
        ).items(),
    )


@pytest.mark.parametrize(("chain_words", "spacing"), [(2, 1), (3, 2)])
def test_signatures_are_chains_of_content_words_after_anchors(
    spark, chain_words, spacing
):
    def extract_chains(text):
        words = text.split()
        for i, word in enumerate(words):
            if i == 0 or word in ("the", "a"):
                content_words = [
                    token for token in words[i + 1 :] if token not in ("the", "a", "of")
                ]
                yield word, *content_words[spacing - 1 :: spacing][:chain_words]

    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["the", "a", "of", "x", "y", "z"], k=n_words))
        for n_words in range(40)
    ]
    actual = get_signature_sets(
        spark,
        texts,
        SpotSigsConfig(("the", "a"), ("of",), chain_words, spacing, max_gap=99),
    )
    expected = [set(extract_chains(text)) for text in texts]
    assert [[len(a & b) for a in actual] for b in actual] == [
        [len(a & b) for a in expected] for b in expected
    ]


def test_signatures_ignore_formatting_and_cover_texts_without_anchors(spark):
    items = [f"item{i}" for i in range(600)]
    texts = [
        "The cat is on a mat",
        "THE cat, is\non a  mat!",
        " ".join(items),
        " | ".join(items[300:]),
    ]
    plain, noisy, full_list, half_list = get_signature_sets(spark, texts)
    assert plain == noisy and similarity(full_list, half_list) == pytest.approx(
        0.5, abs=0.1
    )


def test_jaccard_similarity_is_exact_at_or_above_threshold(spark):
    pairs = [
        ([], []),
        ([], [1]),
        ([1, 2], [1, 2, 3, 4]),
        ([1], [1, 2, 3]),
        ([1, 2], [2, 3]),
    ]
    pairs_df = spark.createDataFrame(pairs, "a ARRAY<LONG>, b ARRAY<LONG>")
    expected = [(1.0, 1.0), (0.0, 0.0), (0.5, 0.5), (1 / 3, 0.0), (1 / 3, 0.0)]
    assert_rows(
        pairs_df.select(
            jaccard_similarity("a", "b"), jaccard_similarity("a", "b", 0.5)
        ),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_incrementally_edited_copies_match_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr("tabclass.llm.spotsig_matching.LIST_PART_ROWS", 4)
    rng, texts = random.Random(6), []
    for seed in range(6):
        words = generate_text(seed, 20 + 25 * seed).split()
        for _ in range(40):
            words = [
                generate_text(rng.random(), 1) if rng.random() < 0.04 else word
                for word in words
            ]
            texts.append(
                " ".join(words[: rng.randint(len(words) * 2 // 3, len(words))])
            )
    docs = table(spark, enumerate(rng.sample(texts, len(texts))))
    assert_matches_brute_force(near_duplicate_classes(docs, threshold), docs, threshold)


def test_query_matches_brute_force(spark, sample_dir):
    classes = queries.spotsig_near_duplicates(spark, sample_dir)
    assert_matches_brute_force(classes, queries.read_documents(spark, sample_dir), 0.8)


def test_edge_case_rows_and_empty_table(spark):
    class_ids = [1, 1, 1, 4, 4, 4, 4, None, 1, -(2**63), 2**63 - 1]
    expected = [
        (doc_id, class_id) for (doc_id, _), class_id in zip(EDGE_CASE_ROWS, class_ids)
    ]
    assert_rows(near_duplicate_classes(make_edge_case_table(spark)), expected)
    assert near_duplicate_classes(table(spark, [])).collect() == []
