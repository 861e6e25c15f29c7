"""Tests that the SQL span expressions match the equivalent Python string operations."""

import re
from itertools import accumulate

import pytest

from tabclass.llm import spans
from tests.llm.samples import table


def evaluate_expr(spark, expression, text=""):
    return table(spark, [(0, text)]).selectExpr(expression).first()[0]


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 700])
def test_cumulative_sums_across_block_boundaries(spark, n):
    sums_expr = spans.cumulative_sums(f"slice(sequence(1, 700), 1, {n})")
    assert evaluate_expr(spark, sums_expr) == list(accumulate(range(1, n + 1)))


@pytest.mark.parametrize(
    "text", ["", "none", "1", "\U0001f600 12\ufeffé 345\n\ufeff6", "7 ü" * 600]
)
def test_find_and_replace_use_code_point_offsets(spark, text):
    matches_expr = spans.find_match_spans("text", "[0-9]+")
    assert evaluate_expr(spark, matches_expr, text) == [
        (*m.span(), m[0]) for m in re.finditer("[0-9]+", text)
    ]
    replace_expr = spans.replace_spans("text", matches_expr, "'<' || span.value || '>'")
    assert evaluate_expr(spark, replace_expr, text) == re.sub("([0-9]+)", r"<\1>", text)


def test_merges_nested_overlapping_and_adjacent_spans(spark):
    input_spans = [(0, 9), (2, 3), (8, 11), (11, 12), (14, 15)]
    structs_sql = ", ".join(
        f"struct({start} AS start, {end} AS end)" for start, end in input_spans
    )
    assert evaluate_expr(spark, spans.merge_spans(f"array({structs_sql})")) == [
        (0, 12),
        (14, 15),
    ]
