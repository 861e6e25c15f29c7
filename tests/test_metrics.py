"""Tests for classification metrics, using cases that can be checked by hand."""

import math
from itertools import accumulate

import pytest

from tabclass.operators import metrics
from tests.helpers import assert_rows

# Class c is never predicted, and class d appears only as a prediction.
CONFUSION_COUNTS = [
    ("a", "a", 3),
    ("a", "b", 1),
    ("b", "b", 2),
    ("b", "a", 1),
    ("b", "d", 1),
    ("c", "a", 2),
]


@pytest.fixture(scope="module")
def counts(spark):
    rows = [*CONFUSION_COUNTS, (None, "e", 4), ("f", None, 1)]
    return spark.createDataFrame(rows, "actual STRING, predicted STRING, n LONG")


def make_accuracy_counts(spark, cases):
    rows = [
        (n, k, "a", predicted, count)
        for n, k in cases
        for predicted, count in (("a", k), ("b", n - k))
    ]
    return spark.createDataFrame(
        rows, "size LONG, right LONG, actual STRING, predicted STRING, n LONG"
    )


def test_accuracy_ignores_null_labels_and_predictions(counts):
    assert_rows(metrics.accuracy(counts), [(10, 5, 5, 0.5, "0.50")])


def test_report_returns_zero_for_zero_denominators(counts):
    expected = [
        ("class", "a", 1 / 2, 3 / 4, 3 / 5, 4),
        ("class", "b", 2 / 3, 1 / 2, 4 / 7, 4),
        ("class", "c", 0.0, 0.0, 0.0, 2),
        ("class", "d", 0.0, 0.0, 0.0, 0),
        ("accuracy", "", 0.5, 0.5, 0.5, 10),
        ("macro avg", "", 7 / 24, 5 / 16, 41 / 140, 10),
        ("weighted avg", "", 7 / 15, 0.5, 82 / 175, 10),
    ]
    assert_rows(metrics.full_report(counts), expected)


def test_confusion_matrix_is_square(counts):
    pair_counts = {(actual, predicted): n for actual, predicted, n in CONFUSION_COUNTS}
    expected = [(a, p, pair_counts.get((a, p), 0)) for a in "abcd" for p in "abcd"]
    assert_rows(metrics.confusion_matrix(counts), expected)


def test_report_is_empty_without_labelled_rows(counts):
    assert metrics.full_report(counts.filter("actual IS NULL")).isEmpty()


def test_formatted_accuracy_matches_python_float_rounding(spark):
    cases = [(200, n_correct) for n_correct in range(201)]
    formatted_df = metrics.accuracy(
        make_accuracy_counts(spark, cases), ["size", "right"]
    ).select("right", "shown")
    assert_rows(
        formatted_df, [(n_correct, f"{n_correct / n:.2f}") for n, n_correct in cases]
    )


def test_intervals_are_within_one_prediction_of_exact_binomial(spark):
    def binomial_quantile(n, n_correct, level):
        if n_correct in (0, n):
            return n_correct
        log_p = math.log(n_correct / n)
        log_q = math.log(1 - n_correct / n)
        log_coeffs = (
            math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
            for k in range(n + 1)
        )
        pmf = (
            math.exp(log_coeff + k * log_p + (n - k) * log_q)
            for k, log_coeff in enumerate(log_coeffs)
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= level)

    cases = [
        (n, n_correct) for n in (*range(1, 25), 60, 300) for n_correct in range(n + 1)
    ]
    cases += [(5_000, n_correct) for n_correct in (1, 2, 3, 9, 2_500, 4_650, 4_999)]
    for row in metrics.accuracy_interval(
        make_accuracy_counts(spark, cases), ["size", "right"]
    ).collect():
        assert 0 <= row.low <= row.accuracy <= row.high <= 1
        assert (
            abs(round(row.low * row.n) - binomial_quantile(row.n, row.right, 0.025))
            <= 1
        )
        assert (
            abs(round(row.high * row.n) - binomial_quantile(row.n, row.right, 0.975))
            <= 1
        )


def test_threshold_curve_without_positive_rows(spark):
    df = spark.createDataFrame([(0.2,), (0.2,), (0.9,)], "score DOUBLE")
    expected = [(0.2, 3, 0, 0.0, 0.0, 1.0), (0.9, 1, 0, 0.0, 0.0, 1 / 3)]
    assert_rows(metrics.cutoff_curve(df, "score", "false", max_scores=2), expected)
