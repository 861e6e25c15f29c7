"""Tests that stored token matrices round-trip every text and that packing matches reference best fit."""

from collections import defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tabclass.llm import queries
from tabclass.llm.bin_completion import best_fit
from tabclass.llm.token_matrices import (
    to_numpy_matrix,
    best_fit_decreasing,
    build_packed_sequences,
    write_token_matrices,
)
from tabclass.llm.tokens import Vocabulary, resolve_tokenizer_path
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.samples import EDGE_CASE_ROWS, make_edge_case_table, generate_text, table

EOS_TOKEN_ID = 50256


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(
        spark,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        EOS_TOKEN_ID,
        special_as_text=True,
    )


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizers.Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))


def validate_segments(sequences, eos_token_id=EOS_TOKEN_ID):
    """Validate position IDs and padding, and yield ``(doc_id, start, token_ids)`` for each segment."""
    for row, token_ids, positions in zip(
        sequences.to_pylist(),
        to_numpy_matrix(sequences),
        to_numpy_matrix(sequences, "position_ids"),
    ):
        assert (row["cu_seqlens"][0], row["cu_seqlens"][-1]) == (0, row["n_tokens"])
        assert (
            set(token_ids[row["n_tokens"] :]) <= {eos_token_id}
            and not positions[row["n_tokens"] :].any()
        )
        for segment, (start, end) in zip(
            row["segments"], pairwise(row["cu_seqlens"]), strict=True
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            yield segment["doc_id"], segment["start"], token_ids[start:end].tolist()


def test_stored_sequences_decode_to_original_texts(
    spark, sample_dir, tokenizer, tmp_path
):
    stored_df = queries.training_sequences(spark, sample_dir, f"{tmp_path}/out")
    n_sequences = stored_df.select("sequence_id").distinct().count()
    sequences = pq.read_table(f"{tmp_path}/out")
    ids_by_doc = defaultdict(list)
    assert to_numpy_matrix(sequences).shape == (n_sequences, 4096)
    for doc_id, start, segment_ids in sorted(validate_segments(sequences)):
        assert start == len(ids_by_doc[doc_id]) and start % 4096 == 0
        ids_by_doc[doc_id] += segment_ids
    decoded = [
        (doc_id, tokenizer.decode(ids[:-1]), ids[-1])
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_rows(
        queries.read_documents(spark, sample_dir).selectExpr(
            "doc_id", "text", f"{EOS_TOKEN_ID}"
        ),
        decoded,
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from([1, 16, 21]).flatmap(
        lambda n: st.tuples(st.lists(st.integers(1, n)), st.just(n))
    )
)
def test_segment_tree_packing_matches_reference_best_fit(instance):
    lengths, capacity = instance
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(lengths))
    )
    loads = sorted(sum(lengths[item] for item in bin_items) for bin_items in bins)
    assert loads == sorted(map(sum, best_fit(lengths, capacity)))


def test_small_windows_pack_efficiently_without_shuffle(spark, vocabulary):
    docs_df = table(
        spark, [(i, generate_text(i, 1 + i % 30)) for i in range(600)]
    ).coalesce(1)
    packed_df = build_packed_sequences(
        docs_df, vocabulary, capacity=256, window_tokens=2_000
    )
    assert "Exchange" not in get_physical_plan(packed_df)
    assert packed_df.selectExpr(
        "avg(n_tokens) > 0.97 * 256", "sum(size(segments))"
    ).first() == (True, 600)


def test_large_ids_use_uint32_and_special_tokens_are_encoded_as_text(spark):
    large_vocabulary = Vocabulary(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), 70_000, special_as_text=True
    )
    sequences = build_packed_sequences(
        table(spark, [(1, "<|endoftext|>")]), large_vocabulary, capacity=16
    ).toArrow()
    [(_, _, ids)] = validate_segments(sequences, 70_000)
    assert (
        sequences["dtype"].to_pylist() == ["<u4"]
        and ids[-1] == 70_000
        and EOS_TOKEN_ID not in ids
    )


def test_handles_edge_case_rows_and_empty_table(spark, vocabulary, tokenizer, tmp_path):
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, EOS_TOKEN_ID])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, start, ids[start : start + 512])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 512)
    ]
    stored_df = write_token_matrices(
        make_edge_case_table(spark),
        vocabulary,
        f"{tmp_path}/odd",
        512,
        window_tokens=50_000,
    )
    assert_rows(validate_segments(stored_df.toArrow()), expected)
    assert (
        write_token_matrices(
            table(spark, []), vocabulary, f"{tmp_path}/empty"
        ).collect()
        == []
    )
