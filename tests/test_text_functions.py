"""Exhaustive tests of CSV field splitting and number parsing on short strings of relevant characters."""

import math
from itertools import product

from tabclass.functions.csv_text import split_fields
from tabclass.functions.number_text import is_number, cast_text
from tests.helpers import assert_rows


def all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def evaluate_exprs(spark, texts, *expressions):
    return spark.createDataFrame([(text,) for text in texts], "text STRING").selectExpr(
        "text", *expressions
    )


def reference_split_fields(line):
    raw = [""]
    for char in line:
        if char == "," and raw[-1].count('"') % 2 == 0:
            raw.append("")
        else:
            raw[-1] += char
    values = [
        field[1:-1].replace('""', '"') if '"' in field else field for field in raw
    ]
    requoted = ['"' + value.replace('"', '""') + '"' for value in values]
    return (
        values
        if all(
            '"' not in field or field == quoted for field, quoted in zip(raw, requoted)
        )
        else None
    )


def reference_parse_numbers(text):
    def try_parse(convert, digits):
        try:
            return None if " " in digits else convert(digits)
        except ValueError:
            return None

    double = try_parse(float, text.strip())
    return try_parse(int, text.strip().removesuffix(".0")), (
        None if double and math.isinf(double) else double
    )


def test_split_fields_matches_reference(spark):
    lines = all_strings('a,"', 8)
    assert_rows(
        evaluate_exprs(spark, lines, split_fields("text")),
        [(x, reference_split_fields(x)) for x in lines],
    )


def test_very_long_lines_do_not_overflow_the_stack(spark):
    lines = ['"' + 'x""' * 200_000 + '"', '"x",' * 100_000, '"' + 'x""' * 200_000]
    field_counts_df = evaluate_exprs(
        spark, lines, f"array_size({split_fields('text')})"
    ).drop("text")
    assert_rows(field_counts_df, [(1,), (100_001,), (None,)])


def test_number_parsing_matches_reference(spark):
    texts = all_strings("09.e-+ ", 5)
    casts = [
        f"IF({is_number('text', t)}, {cast_text('text', t)}, NULL)"
        for t in ("bigint", "double")
    ]
    assert evaluate_exprs(spark, texts, *casts).collect() == [
        (text, *reference_parse_numbers(text)) for text in texts
    ]
