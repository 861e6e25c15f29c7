"""Connected components of a graph stored as an edge list DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.operators import joins
from tabclass.session import get_parallelism
from tabclass.storage.scratch import checkpoint_with_sums

_EDGE_BYTES = 32
_EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node, where the root is the smallest node in its component.

    ``edges`` has two bigint columns. In each iteration, a node takes its smallest neighbour as its parent
    (hooking) and then links to its grandparent (pointer jumping), while its other edges are rewired to
    the parents of their endpoints (Liu and Tarjan, 2019). Each iteration halves path lengths, and the
    edge count never grows.
    """
    current_edges = edges.toDF("a", "b").selectExpr("a", "b", "true AS moved")
    while True:
        oriented_edges = current_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS neighbour", "moved"
        )
        checkpoint_df, (n_edges, n_moved) = checkpoint_with_sums(
            oriented_edges, "int(node != neighbour)", "int(moved)"
        )
        n_partitions = max(
            get_parallelism(edges.sparkSession), n_edges // _EDGES_PER_TASK
        )
        checkpoint_df = checkpoint_df.filter("node != neighbour").coalesce(n_partitions)
        parents = checkpoint_df.groupBy("node").agg(F.min("neighbour").alias("root"))
        if not (n_edges and n_moved):
            return parents

        n_bytes = n_edges * _EDGE_BYTES
        joined_df = joins.lookup_join(
            checkpoint_df, parents.toDF("node", "hook"), ["node"], n_bytes=n_bytes
        )
        joined_df = joins.lookup_join(
            joined_df,
            parents.toDF("neighbour", "next_hook"),
            ["neighbour"],
            n_bytes=n_bytes,
        )
        current_edges = joined_df.selectExpr(
            "IF(neighbour = hook, node, hook) AS a",
            "coalesce(next_hook, neighbour) AS b",
            "neighbour != hook OR next_hook IS NOT NULL AS moved",
        )
