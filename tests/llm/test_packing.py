"""Tests that packing plans cover every token, have no gaps, and are optimal where brute force can verify it."""

import random
import zlib
from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tabclass.llm import packing, queries, tokens
from tabclass.llm.bin_completion import best_fit, pack_with_bin_completion, lower_bound
from tests.helpers import assert_rows
from tests.llm import brute_force as slow
from tests.llm.samples import EDGE_CASE_ROWS, make_edge_case_table, table

FRAGMENTS = [
    *" \n\t.,'s!aZ7é\u0301Σ漢\xa0\u3000\x1c",
    "  ",
    "'ll",
    "<|endoftext|>",
    "word",
]


def expected_pieces(rows, capacity):
    tokenizer = tokenizers.Tokenizer.from_file(
        tokens.resolve_tokenizer_path("word_bpe_49k.json")
    )
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(piece), zlib.crc32(piece)


def validate_sequence_lengths(plan, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the token count of each."""
    lengths = defaultdict(int)
    for piece in sorted(plan, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    with open(
        tokens.resolve_tokenizer_path(request.param), encoding="utf-8"
    ) as tokenizer_file:
        return tokens._CachingEncoder(tokenizer_file.read(), special_as_text=False)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    assert encoder.by_word
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(["unused", *texts])[1:])
    ] == expected


def test_falls_back_to_full_text_encoding_when_tokens_span_words():
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "two words": 1}, unk_token="?")
    )
    [ids] = tokens._CachingEncoder(tokenizer.to_str(), special_as_text=False).encode(
        pa.array(["two words"])
    )
    assert ids.tolist() == [1]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30) | st.integers(6, 16), max_size=9))
def test_small_instances_are_solved_optimally(sizes):
    bins = pack_with_bin_completion(sizes, 30, max_steps=100_000)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert lower_bound(sizes, 30) <= len(bins) == slow.min_bin_count(sizes, 30)


def test_bin_completion_matches_or_improves_on_best_fit():
    sizes = [5, 4, 3, 3, 3, 2]
    assert (
        len(best_fit(sizes, 10)),
        len(pack_with_bin_completion(sizes, 10, 1_000)),
    ) == (3, 2)
    sizes = random.Random(1).choices(range(250, 500), k=600)
    bin_counts = [
        len(pack_with_bin_completion(sizes, 1_000, steps)) for steps in (0, 500, 40_000)
    ]
    assert len(best_fit(sizes, 1_000)) == bin_counts[0] >= bin_counts[1] > bin_counts[2]


def test_query_packs_all_tokens_into_fewest_sequences(spark, sample_dir):
    plan = queries.packing_plan(spark, sample_dir).collect()
    rows = queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert_rows([piece[:5] for piece in plan], expected_pieces(rows, 4096))
    assert len(validate_sequence_lengths(plan, 4096)) == lower_bound(
        [piece.length for piece in plan], 4096
    )


def test_shard_remainders_are_merged_regardless_of_partitioning(spark):
    def build_plan(num_partitions):
        length_expr = "pmod(xxhash64(id), 40) + 1 AS length"
        pieces = spark.range(3_000, numPartitions=num_partitions).selectExpr(
            "id AS doc_id", "0 AS piece", "0L AS start", length_expr, "0L AS ids_crc32"
        )
        return packing.pack_pieces(
            pieces, 100, shard_pieces=100, search_steps=1_000
        ).collect()

    lengths = validate_sequence_lengths(baseline_plan := build_plan(1), 100)
    assert len(lengths) == -(-sum(lengths) // 100)
    assert_rows(build_plan(5), baseline_plan)


def test_duplicate_rows_are_distributed_across_shards(spark):
    duplicates = table(spark, [(1, "a b c")] * 400)
    plan = packing.pack_documents(
        duplicates, queries.load_packing_vocabulary(spark), capacity=4, shard_pieces=50
    )
    shard_counts = (
        plan.selectExpr("sequence_id >> 24 AS shard").groupBy("shard").count()
    )
    assert shard_counts.selectExpr("max(count)").first()[0] < 100


def test_edge_case_rows_and_empty_table(spark):
    vocabulary = queries.load_packing_vocabulary(spark)
    plan = packing.pack_documents(
        make_edge_case_table(spark), vocabulary, capacity=512
    ).collect()
    assert_rows([piece[:5] for piece in plan], expected_pieces(EDGE_CASE_ROWS, 512))
    validate_sequence_lengths(plan, 512)
    assert packing.pack_documents(table(spark, []), vocabulary).collect() == []


def test_packing_does_not_build_tokenizer_on_driver(spark):
    with mock.patch.object(tokenizers, "Tokenizer") as mock_tokenizer:
        vocabulary = queries.load_packing_vocabulary(spark)
        plan = packing.pack_documents(make_edge_case_table(spark), vocabulary)
    assert mock_tokenizer.mock_calls == []
    assert_rows(
        plan.drop("sequence_id", "offset"), expected_pieces(EDGE_CASE_ROWS, 4096)
    )
    tokenizer = tokenizers.Tokenizer.from_file(
        tokens.resolve_tokenizer_path("word_bpe_49k.json")
    )
    assert vocabulary.n_ids == tokenizer.get_vocab_size()
