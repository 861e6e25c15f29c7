"""Exact set-similarity self-join over SpotSigs fingerprints.

Sets of very different lengths cannot be similar, so sets are partitioned by length and compared
only within the same or an adjacent partition. Candidates come from an inverted index over each
set's rarest signatures (prefix filtering). They are pruned further by an upper bound on the
remaining overlap (positional filtering) before their Jaccard similarity is computed.

Identical fingerprints are deduplicated before matching. Large near-duplicate groups are first connected
through one member of each posting list, and pairs already in the same class are never generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tabclass.llm.components import connected_components
from tabclass.llm.spotsigs import (
    DEFAULT_SPOTSIGS_CONFIG,
    SpotSigsConfig,
    compute_fingerprints,
    jaccard_similarity,
    length_partition,
)
from tabclass.operators import joins
from tabclass.storage.scratch import checkpoint, scratch_folder

# Signatures in at most this many sets are treated as equally rare. Any fixed ordering gives the same classes.
_RARE_THRESHOLD = 16
# Long posting lists are salted into parts of about this many entries, to spread the search across tasks.
LIST_PART_ROWS = 256
_POSTING_PARTITION_KEYS = ["list", "part"]


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    config: SpotSigsConfig = DEFAULT_SPOTSIGS_CONFIG,
) -> DataFrame:
    """Return ``doc_id, class_id`` for every row, using the smallest id among transitively similar documents.

    Texts with no words, including nulls, form one class. ``class_id`` is null if all ids in the class are null.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    digest = (
        "struct(xxhash64(signatures) AS low, xxhash64(1, signatures) AS high) AS digest"
    )
    with scratch_folder(docs.sparkSession) as scratch:
        doc_fingerprints = (scratch / "signed").write(
            compute_fingerprints(docs, config).selectExpr(
                "*", digest, "monotonically_increasing_id() AS node"
            )
        )
        distinct_digests = checkpoint(
            doc_fingerprints.groupBy("digest").agg(
                expr("min(node) AS node"),
                expr("min(doc_id) AS first_id"),
                expr("count(*) AS count"),
            )
        )
        duplicate_digests = distinct_digests.filter("count > 1")
        signature_sets = (
            joins.lookup_join(
                doc_fingerprints,
                duplicate_digests.selectExpr("digest", "node AS kept"),
                ["digest"],
                demand=duplicate_digests,
            )
            .filter("coalesce(kept, node) = node")
            .select("node", "signatures")
        )
        index = (scratch / "index").write(
            _build_prefix_index(signature_sets, threshold)
        )
        roots = _roots(index, signature_sets, threshold)

        members = checkpoint(_join_roots(distinct_digests, roots))
        classes = members.groupBy("root").agg(
            expr("min(first_id) AS class_id"), expr("sum(count) AS count")
        )
        duplicate_classes = checkpoint(classes.filter("count > 1"))
        class_lookup = joins.lookup_join(
            members.select("digest", "root"),
            duplicate_classes,
            ["root"],
            "inner",
            demand=duplicate_classes,
        )
        doc_classes = joins.lookup_join(
            doc_fingerprints.select("doc_id", "digest"),
            checkpoint(class_lookup),
            ["digest"],
            demand=duplicate_digests,
        )
        return checkpoint(
            doc_classes.selectExpr("doc_id", "coalesce(class_id, doc_id) AS class_id")
        )


def _build_prefix_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of ``list, node, length, n_left`` in which similar sets share a posting list.

    Under a global signature ordering, similar sets share a signature in the first ``1 - threshold`` of each set.
    ``n_left`` is the number of signatures from the indexed one to the end of the set, inclusive.
    """
    occurrences = signature_sets.selectExpr("node", "explode(signatures) AS signature")
    frequent_signatures = checkpoint(
        occurrences.groupBy("signature").count().filter(f"count > {_RARE_THRESHOLD}")
    )
    frequent_by_node = checkpoint(
        joins.lookup_join(
            occurrences,
            frequent_signatures,
            ["signature"],
            "inner",
            demand=frequent_signatures,
        )
        .groupBy("node")
        .agg(
            expr("sort_array(collect_list(struct(count, signature))).signature AS last")
        )
    )
    rarest_first = "coalesce(array_except(signatures, last) || last, signatures)"
    prefix_length = f"length - int(ceil({threshold}D * length - 1e-6)) + 1"
    return (
        joins.lookup_join(signature_sets, frequent_by_node, ["node"])
        .selectExpr("node", "size(signatures) AS length", f"{rarest_first} AS ordered")
        .selectExpr(
            "node",
            "length",
            f"posexplode(slice(ordered, 1, {prefix_length})) AS (place, signature)",
        )
        .withColumn("partition", length_partition("length", threshold))
        .selectExpr(
            "explode(array(xxhash64(signature, partition), xxhash64(signature, partition + 1))) AS list",
            "node",
            "length",
            "length - place AS n_left",
        )
    )


def _roots(index: DataFrame, signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``node, root`` for each set that is connected to a set with a smaller node id."""
    posting_lists = index.groupBy("list").agg(
        expr("min(node) AS head"), expr("count(*) AS count")
    )
    posting_lists = checkpoint(posting_lists.filter("count > 1"))
    postings = checkpoint(
        joins.lookup_join(index, posting_lists, ["list"], "inner", demand=posting_lists)
    )
    initial_roots = checkpoint(
        connected_components(
            _filter_similar_pairs(
                postings.select("head", "node"), signature_sets, threshold
            )
        )
    )

    # Any new edge must involve a member outside the posting list's largest class.
    postings_with_roots = _join_roots(postings, initial_roots)
    class_sizes = postings_with_roots.groupBy("list", "root").count()
    largest_classes = checkpoint(
        class_sizes.groupBy("list").agg(
            expr("max_by(root, struct(count, root)) AS largest")
        )
    )
    minority_postings = joins.lookup_join(
        postings_with_roots, largest_classes, ["list"], demand=posting_lists
    ).filter("root != largest")
    min_overlap = f"{threshold}D / (1 + {threshold}D) * (a.length + b.length) - 1e-6"
    max_salt = f"count DIV {LIST_PART_ROWS}"
    candidate_pairs = (
        minority_postings.selectExpr("*", f"explode(sequence(0, {max_salt})) AS part")
        .alias("a")
        .join(
            postings_with_roots.selectExpr(
                "*", f"pmod(hash(node), {max_salt} + 1) AS part"
            ).alias("b"),
            _POSTING_PARTITION_KEYS,
        )
        .filter(f"a.root != b.root AND least(a.n_left, b.n_left) >= {min_overlap}")
        .select("a.node", "b.node")
    )
    return checkpoint(
        connected_components(
            initial_roots.union(
                _filter_similar_pairs(candidate_pairs, signature_sets, threshold)
            )
        )
    )


def _join_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return joins.lookup_join(df, roots, ["node"]).withColumn(
        "root", coalesce("root", "node")
    )


def _filter_similar_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct node pairs whose Jaccard similarity is at least ``threshold``."""
    ordered_pairs = pairs.toDF("x", "y").selectExpr(
        "least(x, y) AS a", "greatest(x, y) AS b"
    )
    pairs = checkpoint(ordered_pairs.filter("a < b").distinct())
    nodes = pairs.selectExpr("explode(array(a, b)) AS node").distinct()
    candidate_sets = checkpoint(
        joins.lookup_join(signature_sets, nodes, ["node"], "inner")
    )
    n_bytes = joins.size_in_bytes(candidate_sets)
    pairs_with_signatures = pairs
    for side in ("a", "b"):
        lookup = candidate_sets.toDF(side, f"of_{side}")
        key_counts = pairs.groupBy(side).count()
        pairs_with_signatures = joins.lookup_join(
            pairs_with_signatures, lookup, [side], "inner", n_bytes, key_counts
        )
    return pairs_with_signatures.filter(
        jaccard_similarity("of_a", "of_b", threshold) > 0
    ).select("a", "b")
