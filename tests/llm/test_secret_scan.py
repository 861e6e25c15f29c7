"""Tests for secret detection with regex patterns and Markov models. All credentials are fake."""

import base64
import hashlib
import random

import pyspark.sql
import pytest

from tabclass.llm import queries
from tabclass.llm.markov import RandomnessModel
from tabclass.llm.secret_scan import PATTERN_KINDS, SecretScanner
from tests.helpers import assert_rows, get_physical_plan
from tests.llm import brute_force as slow
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_edge_case_table,
    generate_text,
    uses_python_udf,
    table,
)

HEX_SECRET = "9f3c07be51d2a8e46b0c7d19"
RANDOM_SECRET = "q8ZtX2vLw9RkP4nJd7YhB3sM"


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(table(spark, [(i, generate_text(i)) for i in range(50)]))


def scan_spans(spark, scanner, texts):
    return [
        row.spans
        for row in scanner.scan(table(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def test_query_assignment_span_starts_at_variable_name(spark, tmp_path):
    texts = [
        f'é Token = "{HEX_SECRET}"',
        "AKIA" + "Z7" * 8 + "SECRET=abcdef",
        "password: short",
    ]
    table(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    expected = ["assign:2:35,hex:11:35", "access:0:26,assign:20:33", ""]
    assert_rows(
        queries.secret_spans(spark, str(tmp_path)).select("doc_id", "base_sha256"),
        enumerate(
            hashlib.sha256(serialized_spans.encode()).hexdigest()
            for serialized_spans in expected
        ),
    )


def test_patterns_match_python_reference_on_fuzzed_input(spark, scanner):
    parts = [
        "Token",
        "API_key=",
        "passwd: ",
        "ſecret=",
        "abc",
        "AKIA",
        "Z7" * 4,
        HEX_SECRET[:12],
    ]
    parts += ["'", '"', " ", "=", "\U0001f600"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(600)] + [
        "token=token: abcdefgh"
    ]
    actual = [
        [span for span in spans if span.kind != "random"]
        for spans in scan_spans(spark, scanner, texts)
    ]
    assert actual == list(map(slow.find_secrets_by_pattern, texts))
    assert {span.kind for spans in actual for span in spans} == set(PATTERN_KINDS)


def test_distinguishes_unseen_keys_from_real_identifiers(spark, scanner):
    rng = random.Random(9)
    keys = [
        encode(rng.randbytes(20)).decode()
        for encode in (base64.b64encode, base64.b32encode) * 200
    ]
    modules = (
        pyspark.sql.functions,
        pyspark.sql.DataFrame,
        pyspark.errors,
        pytest,
        hashlib,
    )
    identifiers = [
        name for module in modules for name in dir(module) if len(name) >= 16
    ]
    flagged = list(map(bool, scan_spans(spark, scanner, keys + identifiers)))
    assert sum(flagged[: len(keys)]) >= 0.98 * len(keys)
    assert len(identifiers) > 100 and sum(flagged[len(keys) :]) <= 0.01 * len(
        identifiers
    )


def test_randomness_model_learns_from_labels(spark):
    rows = [("abab" * 9, True), ("aabb" * 9, False), (None, True), ("abab", None)]
    model = RandomnessModel.fit(
        spark.createDataFrame(rows, "sample STRING, is_secret BOOLEAN")
    )
    ratio_exprs = map(model.log_likelihood_ratio, ("'ababab'", "'aaabbb'"))
    secret_ratio, non_secret_ratio = spark.range(1).selectExpr(*ratio_exprs).first()
    assert secret_ratio > 0 > non_secret_ratio


def test_overlapping_secrets_are_redacted_with_one_placeholder(spark, scanner):
    text = f'é token = "{HEX_SECRET}", use {RANDOM_SECRET} or {HEX_SECRET}'
    [spans] = scan_spans(spark, scanner, [text])
    assert [span.kind for span in spans] == ["assign", "hex", "random", "hex"]
    redacted = scanner.redact(table(spark, [(1, f"{LONG_TEXT} {text}")])).first().text
    assert redacted == f'{LONG_TEXT} é token = "[SECRET]", use [SECRET] or [SECRET]'


def test_edge_case_rows_and_empty_table(spark):
    docs = make_edge_case_table(spark)
    scanner = SecretScanner.fit(docs)
    assert_rows(scanner.scan(docs), [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS])
    assert_rows(scanner.redact(docs), docs)
    assert SecretScanner.fit(table(spark, [])).scan(table(spark, [])).collect() == []


def test_scan_plan_has_no_python_udf_or_shuffle(spark, scanner, sample_dir):
    result = scanner.scan(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    assert not uses_python_udf(result) and "Exchange" not in get_physical_plan(result)
