"""Tests that SimHash fingerprints and near-duplicate groups match a brute-force, all-pairs reference."""

import random

import pytest

from tabclass.llm import queries, simhash
from tabclass.llm.components import connected_components
from tests.helpers import assert_rows
from tests.llm import brute_force as slow
from tests.llm.samples import EDGE_CASE_ROWS, make_edge_case_table, generate_text, table


def within_hamming_distance(max_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def test_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row.doc_id: slow.simhash(row.text)
        for row in queries.read_documents(spark, sample_dir).collect()
    }
    groups = slow.smallest_reachable(fingerprints, within_hamming_distance(3))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]
    assert_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "text", ["", "one", "One\x0bTWO", "a b c d", "É é\xa0x\x1cy z w", "go " * 70_000]
)
def test_fingerprint_matches_reference_for_short_tied_and_long_texts(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == slow.simhash(text)


@pytest.mark.parametrize(
    ("max_distance", "block_rows"), [(3, 1024), (3, 60), (1, 20), (0, 1024)]
)
def test_spanning_edges_preserve_connectivity_in_dense_clusters_and_chains(
    spark, monkeypatch, max_distance, block_rows
):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    rng = random.Random(5)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [rng.getrandbits(64) for _ in range(100)]
    values += [flip_random_bits(values[0], rng.randint(1, 4)) for _ in range(300)]
    for step in range(200):
        values.append(flip_random_bits(values[-1], 4 if step % 50 == 0 else 3))
    signed_values = {value - 2**63: value - 2**63 for value in values}

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint LONG"
    )
    expected = slow.smallest_reachable(
        signed_values, within_hamming_distance(max_distance)
    ).items()
    actual = connected_components(
        simhash.find_spanning_edges(fingerprints_df, max_distance)
    )
    assert_rows(actual, [(node, root) for node, root in expected if node != root])


def test_connected_components_of_long_path_star_and_self_loop(spark, as_if_huge):
    edges = (
        [(i, i + 1) for i in range(20)]
        + [(99, i) for i in range(50, 99)]
        + [(7, 8), (200, 200)]
    )
    expected = [(i, 0) for i in range(1, 21)] + [(i, 50) for i in range(51, 100)]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a LONG, b LONG")), expected
    )


def test_drops_near_duplicates_and_keeps_smallest_id(spark):
    text = generate_text(7, 3_000)
    deduplicated = simhash.drop_near_duplicates(
        table(spark, [(3, text), (2, f"{text} more"), (1, generate_text(8))])
    )
    assert_rows(deduplicated.select("doc_id"), [(1,), (2,)])


def test_edge_case_rows(spark):
    component_ids = [1, 1, 1, 4, 4, 4, 4, None, 1, -(2**63), 2**63 - 1]
    groups = simhash.near_duplicate_groups(make_edge_case_table(spark)).select(
        "doc_id", "component_id"
    )
    assert_rows(
        groups,
        [
            (doc_id, component_id)
            for (doc_id, _), component_id in zip(EDGE_CASE_ROWS, component_ids)
        ],
    )

    deduplicated = simhash.drop_near_duplicates(make_edge_case_table(spark))
    assert deduplicated.dtypes == make_edge_case_table(spark).dtypes
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [EDGE_CASE_ROWS[i] for i in (0, 3, 5, 7, 9, 10)],
    )


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(table(spark, [])).collect() == []
