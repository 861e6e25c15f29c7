"""Reduced-error pruning (Quinlan, 1987): keep only the splits that improve accuracy on validation data."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.operators.joins import lookup_join
from tabclass.storage.scratch import checkpoint
from tabclass.trees.comparison import count_by_end_node
from tabclass.trees.model import Trees
from tabclass.trees.paths import DEPTH_EXPR, explode_paths

# Up to TASK_NODES nodes, each tree is pruned whole in one task. Beyond that, trees are pruned in
# fragments of PIECE_LEVELS levels.
TASK_NODES = 1 << 18
PIECE_LEVELS = 18

_NODE_KEY = ["model_id", "node_path"]


def prune(trees: Trees, validation_df: DataFrame) -> DataFrame:
    """Return the nodes that remain after pruning: ``model_id, node_path, is_leaf, n, n_right``.

    Working bottom-up, a node becomes a leaf if its own class is correct for at least as many of the
    ``n`` rows that reach it as its pruned subtree is.
    """
    scored_nodes = _prune_bottom_up(
        _compute_node_counts(trees, validation_df), trees
    ).selectExpr(*_NODE_KEY, "n_right = n_own AS is_leaf", "n", "n_right")
    split_nodes = scored_nodes.filter("NOT is_leaf").selectExpr(
        *_NODE_KEY, "true AS is_split"
    )
    return (
        lookup_join(
            explode_paths(scored_nodes), split_nodes, _NODE_KEY, n_bytes=trees.n_bytes
        )
        .groupBy("model_id", F.expr("end_path AS node_path"), "is_leaf", "n", "n_right")
        .agg(F.expr("bool_and(went IS NULL OR is_split IS NOT NULL) AS remains"))
        .filter("remains")
        .drop("remains")
    )


def apply_pruning(trees: Trees, remaining_nodes: DataFrame) -> Trees:
    """Apply the result of ``prune`` and return the pruned trees, ready for routing or saving."""
    joined_df = trees.nodes.join(
        remaining_nodes.select(*_NODE_KEY, "is_leaf"), _NODE_KEY
    )
    split_cols = {
        c: F.expr(f"IF(is_leaf, NULL, {c})")
        for c in ("feature", "category", "threshold", "gain")
    }
    nodes = joined_df.withColumns(
        {c: expr for c, expr in split_cols.items() if c in joined_df.columns}
    )
    return Trees(checkpoint(nodes.drop("is_leaf")), trees.roles, trees.model_id)


def _compute_node_counts(trees: Trees, validation_df: DataFrame) -> DataFrame:
    """Count the rows that reach each node, those that match its class, and the matches that end there."""
    class_counts = (
        explode_paths(
            trees.route_through_all(
                validation_df,
                lambda routed_df: count_by_end_node(routed_df, trees.roles.label),
            )
        )
        .groupBy(*_NODE_KEY, "actual")
        .agg(F.expr("sum(n) AS n"), F.expr("sum(IF(went IS NULL, n, 0)) AS n_ending"))
    )
    return (
        trees.nodes.select(*_NODE_KEY, "node_class")
        .join(class_counts, _NODE_KEY, "left")
        .groupBy(*_NODE_KEY)
        .agg(
            F.expr("coalesce(sum(n), 0) AS n"),
            F.expr("sum(IF(actual = node_class, n, 0)) AS n_own"),
            F.expr("sum(IF(actual = node_class, n_ending, 0)) AS n_right"),
        )
    )


def _prune_bottom_up(counts: DataFrame, trees: Trees) -> DataFrame:
    """Set each node's ``n_right`` to the higher of its correct counts as a leaf and as a pruned subtree."""
    if trees.n_nodes() <= TASK_NODES:
        return _prune_groups(counts, "model_id")

    counts = checkpoint(counts)
    max_depth = counts.selectExpr(f"max({DEPTH_EXPR})").first()[0]
    tiers: list[DataFrame] = []
    for start_depth in reversed(range(0, max_depth + 1, PIECE_LEVELS)):
        tier_filter = (
            f"{DEPTH_EXPR} BETWEEN {start_depth} AND {start_depth + PIECE_LEVELS - 1}"
        )
        tier_nodes = counts.filter(tier_filter)
        if tiers:
            tier_nodes = tier_nodes.unionByName(
                tiers[-1].filter(f"{DEPTH_EXPR} = {start_depth + PIECE_LEVELS}")
            )
        fragments = tier_nodes.selectExpr(
            "*", f"left(node_path, {start_depth + 1}) AS piece"
        )
        tiers.append(
            _prune_groups(fragments, "model_id", "piece")
            .filter(tier_filter)
            .drop("piece")
        )
    return reduce(DataFrame.union, tiers)


def _prune_groups(nodes: DataFrame, *group_cols: str) -> DataFrame:
    def prune_group(group: pa.Table) -> pa.Table:
        paths, own_counts, ending_counts = (
            group[name].to_pylist() for name in ("node_path", "n_own", "n_right")
        )
        max_correct: dict[str, int] = {}
        for path, n_own, n_ending in sorted(
            zip(paths, own_counts, ending_counts), reverse=True
        ):
            max_correct[path] = max(
                n_own,
                n_ending
                + max_correct.get(path + "L", 0)
                + max_correct.get(path + "R", 0),
            )
        return group.drop_columns("n_right").append_column(
            "n_right", [[max_correct[path] for path in paths]]
        )

    return checkpoint(
        nodes.groupBy(*group_cols).applyInArrow(prune_group, nodes.schema)
    )
