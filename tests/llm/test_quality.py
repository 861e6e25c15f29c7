"""Tests that the quality classifier is accurate on held-out documents, is calibrated, and depends only on the text."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tabclass.llm import queries, word_vectors
from tabclass.llm.network import MLPClassifier
from tabclass.llm.quality import QualityClassifier
from tabclass.sources.tables import read_table
from tests.helpers import assert_rows, measure_peak_bytes
from tests.llm.samples import EDGE_CASE_ROWS, make_edge_case_table, generate_text, table


def make_corrupted_text(seed):
    """Return low-quality text: uppercase with exclamation marks, pipe-delimited, or with repeated words."""
    words = generate_text(seed).split()
    repeated_words = " ".join(word for word in words[:25] for _ in range(3))
    return ["!! ".join(words).upper(), " | ".join(words), repeated_words][seed % 3]


def labelled(ids):
    return [
        (doc_id, generate_text(doc_id) if doc_id % 4 else make_corrupted_text(doc_id))
        for doc_id in ids
    ]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id LONG, quality INT")


@pytest.fixture(scope="module")
def model(spark):
    labels = make_labels_df(
        spark, [(doc_id, min(1, doc_id % 4)) for doc_id in range(300)]
    )
    return QualityClassifier.fit(table(spark, labelled(range(300))), labels)


def test_classifies_unseen_documents_accurately(spark, model):
    unseen_docs = table(spark, labelled(range(1_000, 1_200)))
    assert (
        model.score(unseen_docs).filter("predicted = least(1, doc_id % 4)").count()
        >= 196
    )
    accepted = model.score(unseen_docs).filter("predicted = 1")
    assert_rows(
        model.keep_accepted(unseen_docs).select("doc_id"), accepted.select("doc_id")
    )


def test_query_is_accurate_without_leaking_held_out_labels(spark, sample_dir, tmp_path):
    labels = read_table(spark, sample_dir, "labels")
    scores = queries.quality_scores(spark, sample_dir)
    held_out = scores.join(labels, "doc_id").filter("held_out")
    assert held_out.selectExpr("avg(int(predicted = quality))").first()[0] > 0.85

    flipped_labels = labels.selectExpr(
        "doc_id", f"IF({queries.HOLDOUT_CONDITION}, 1 - quality, quality) AS quality"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    repartitioned_docs = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .repartition(7)
    )
    repartitioned_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(queries.quality_scores(spark, str(tmp_path)), scores)


def test_words_with_same_context_have_similar_vectors(spark):
    texts = [
        "we feed cats every day",
        "we feed dogs every day",
        "prime numbers divide nothing else",
    ]
    vectors = word_vectors.train_word_vectors(table(spark, enumerate(texts)))
    cats, dogs, divide = vectors.pool(pa.array(["cats", "dogs", "divide"]))[:, :64]
    assert cats @ dogs > cats @ divide + 0.25


def test_training_does_not_copy_word_vector_matrix(spark, model):
    docs = table(spark, labelled(range(20)))
    assert (
        measure_peak_bytes(lambda: word_vectors.train_word_vectors(docs))
        < 2 * model.vectors.matrix.nbytes
    )


def test_chunked_pooling_matches_single_pass(model, monkeypatch):
    single_pass = model.vectors.pool(pa.array([generate_text(1, 500)]))
    monkeypatch.setattr(word_vectors, "_POOL_WORDS", 7)
    assert model.vectors.pool(pa.array([generate_text(1, 500)])) == pytest.approx(
        single_pass, abs=1e-5
    )


def test_mlp_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(12_000, 2))
    true_labels = points[:, 0] * points[:, 1] > 0
    noisy_labels = (
        rng.random(len(points)) < 1 / (1 + np.exp(-4 * points.prod(axis=1)))
    ).astype(float)
    network = MLPClassifier.fit(points[:6_000], noisy_labels[:6_000])
    scores = network.probabilities(points[6_000:])
    assert ((scores > 0.5) == true_labels[6_000:]).mean() > 0.9
    for bin_start in (0, 0.25, 0.5, 0.75):
        in_bin = (bin_start <= scores) & (scores < bin_start + 0.25)
        assert noisy_labels[6_000:][in_bin].mean() == pytest.approx(
            scores[in_bin].mean(), abs=0.05
        )


def test_temperature_scaling_reduces_confidence_of_overfitted_mlp():
    rng = np.random.default_rng(2)
    network = MLPClassifier.fit(
        rng.normal(size=(300, 40)), rng.integers(2, size=300).astype(float)
    )
    test_features = rng.normal(size=(500, 40))
    uncalibrated = replace(network, temperature=1.0)
    assert (
        network.probabilities(test_features).std()
        < uncalibrated.probabilities(test_features).std() / 2
    )


def test_edge_case_rows_are_scored_by_text_only(spark, model):
    rows = model.score(make_edge_case_table(spark)).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        len({rows[i].score for i in (0, 1, 2, 8)})
        == len({rows[i].score for i in (3, 4, 6)})
        == 1
    )
    assert (
        model.keep_accepted(make_edge_case_table(spark)).dtypes
        == make_edge_case_table(spark).dtypes
    )


def test_invalid_labels_are_ignored_and_single_class_gives_constant_score(spark):
    labels = make_labels_df(
        spark, [(1, None), (2, 7), (3, 0), (3, 1), (None, 0), (99, 0), (4, 1), (4, 1)]
    )
    scores = QualityClassifier.fit(make_edge_case_table(spark), labels).score(
        make_edge_case_table(spark)
    )
    assert_rows(scores.select("score").distinct(), [(0.75,)])


def test_empty_tables(spark):
    model = QualityClassifier.fit(table(spark, []), make_labels_df(spark, []))
    assert model.score(table(spark, [])).collect() == []
    assert_rows(model.score(table(spark, [(1, "text")])), [(1, 0.5, 1)])
