"""Tests that pseudonymization is format-preserving, consistent, and reversible with the key. All PII is synthetic."""

import re
from datetime import date, timedelta

import pytest

from tabclass.llm.pseudonyms import pseudonymize, depseudonymize
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_edge_case_table,
    uses_python_udf,
    table,
)

SECRET_KEY = "made-up key"
VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "+1 (017) 555-0113": "phone",
    "017.555.0113": "phone",
    "+44 20 7946 0958": "phone",
    "665-01-0001": "ssn",
    "667-99-9999": "ssn",
    "192.0.2.255": "ipv4",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "Jörg.Doe_7@mail2.example.com": "email",
}
PII_NEAR_MISSES = [
    "4111111111111112",
    "x4111111111111111",
    "666-12-3456",
    "123-00-4567",
    "256.1.1.1",
    "1.2.3.4.5",
    "2023-02-29",
    "1899-12-31",
    "13/01/2020",
    "version 2.0.",
    "me@home",
]


def get_pseudonyms(spark, values, key=SECRET_KEY):
    rows = (
        pseudonymize(table(spark, enumerate(values)), key).orderBy("doc_id").collect()
    )
    return dict(zip(values, (row.text for row in rows)))


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def test_pseudonymization_preserves_format_and_round_trips(spark):
    texts = [f"\U0001f600 See {value}, or ({value})." for value in VALID_PII]
    pseudonymized = (
        pseudonymize(table(spark, enumerate(texts)), SECRET_KEY)
        .orderBy("doc_id")
        .collect()
    )
    for row, text, (value, kind) in zip(
        pseudonymized, texts, VALID_PII.items(), strict=True
    ):
        assert [(span.kind, text[span.start : span.end]) for span in row.spans] == [
            (kind, value)
        ] * 2
        assert value not in row.text and shape(row.text) == shape(text)
    restored = depseudonymize(
        table(spark, [row[:2] for row in pseudonymized]), SECRET_KEY
    )
    assert_rows(restored.select("doc_id", "text"), enumerate(texts))


def test_near_misses_and_unselected_kinds_are_unchanged(spark):
    assert list(get_pseudonyms(spark, PII_NEAR_MISSES).values()) == PII_NEAR_MISSES
    only_dates = pseudonymize(
        table(spark, enumerate(VALID_PII)), SECRET_KEY, kinds=["date"]
    )
    assert only_dates.selectExpr("sum(n_replaced)").first()[0] == 3


def test_equal_values_get_consistent_pseudonyms_across_formats(spark):
    mapping = get_pseudonyms(spark, [*VALID_PII, "jörg.doe_7@MAIL2.example.com"])
    digits = {
        value: re.sub(r"\D", "", pseudonym) for value, pseudonym in mapping.items()
    }
    assert digits["4111111111111111"] == digits["4111 1111 1111 1111"]
    assert digits["+1 (017) 555-0113"] == "1" + digits["017.555.0113"]
    assert mapping["2024-02-29"].split("-") == mapping["29.02.2024"].split(".")[::-1]
    assert (
        mapping["Jörg.Doe_7@mail2.example.com"].lower()
        == mapping["jörg.doe_7@MAIL2.example.com"].lower()
    )
    assert not set(mapping.values()) & set(
        get_pseudonyms(spark, list(VALID_PII), "another key").values()
    )


def test_pseudonymization_is_a_permutation_of_the_value_domain(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    [pseudonymized] = get_pseudonyms(spark, [" ".join(addresses)]).values()
    assert sorted(pseudonymized.split()) == addresses
    assert sum(old == new for old, new in zip(addresses, pseudonymized.split())) < 10


def test_pseudonymized_dates_and_card_numbers_are_valid(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(days))
        for days in [*range(0, 73_049, 500), 73_048]
    ]
    *new_dates, card = get_pseudonyms(spark, [*dates, "4111111111111111"]).values()
    assert len(set(new_dates)) == len(dates) and all(
        1900 <= date.fromisoformat(day).year < 2100 for day in new_dates
    )
    assert (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )


def test_edge_case_rows_and_empty_table(spark):
    assert_rows(
        pseudonymize(make_edge_case_table(spark), SECRET_KEY),
        [(*row, 0, []) for row in EDGE_CASE_ROWS],
    )
    assert pseudonymize(table(spark, []), SECRET_KEY).collect() == []
    [span] = (
        pseudonymize(table(spark, [(1, f"{LONG_TEXT} 2024-02-29")]), SECRET_KEY)
        .first()
        .spans
    )
    assert span.start == len(LONG_TEXT) + 1


@pytest.mark.parametrize(
    ("key", "kinds"), [("", ["date"]), (SECRET_KEY, []), (SECRET_KEY, ["name"])]
)
def test_rejects_empty_key_or_invalid_kinds(spark, key, kinds):
    with pytest.raises(ValueError):
        pseudonymize(table(spark, []), key, kinds)


def test_plan_has_no_python_udf_shuffle_or_secret_key(spark, sample_dir):
    result = pseudonymize(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), SECRET_KEY
    )
    assert not uses_python_udf(result) and not re.search(
        f"Exchange|{SECRET_KEY}", get_physical_plan(result)
    )
