"""Tests that verdicts join correctly under every strategy and that few unmatched rows are shuffled."""

import pytest

from tabclass.llm import corpus, verdicts
from tests.helpers import assert_rows
from tests.llm.samples import make_edge_case_table


@pytest.fixture(params=["broadcast", "screened", "shuffled"])
def route(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr("tabclass.operators.joins.BROADCAST_BYTES", 0)
    if request.param == "shuffled":
        monkeypatch.setattr(verdicts, "SCREENED_KEYS", 0)


def make_keyed_texts(spark, n_rows):
    return corpus.select_keyed_texts(
        spark.range(n_rows).selectExpr("id AS doc_id", "string(id) AS text")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_every_join_strategy_matches_plain_join(spark, route, how):
    docs_df = make_keyed_texts(spark, 2_000).union(make_keyed_texts(spark, 50))
    verdicts_df = (
        make_keyed_texts(spark, 3_000)
        .filter("doc.doc_id % 7 = 0")
        .selectExpr("doc", "array(text) AS notes")
    )
    assert_rows(
        verdicts.join_verdicts(docs_df, verdicts_df, how),
        docs_df.join(verdicts_df, "doc", how),
    )


def test_excludes_edge_case_rows_by_id_and_text(spark, route):
    docs_df = make_edge_case_table(spark)
    exclude_condition = "(doc_id = 4 OR text IS NULL) IS TRUE"
    filtered_df = verdicts.exclude_documents(
        docs_df, corpus.select_keyed_texts(docs_df.filter(exclude_condition))
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(filtered_df, docs_df.filter(f"NOT ({exclude_condition})"))


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    flagged_df = verdicts.add_prefilter_flag(
        make_keyed_texts(spark, 50_000), make_keyed_texts(spark, 5_000), 5_000
    )
    n_true_positives, n_passed = flagged_df.selectExpr(
        "count_if(passes AND doc.doc_id < 5000)", "count_if(passes)"
    ).first()
    assert n_true_positives == 5_000
    assert n_passed - n_true_positives < 0.02 * 45_000
