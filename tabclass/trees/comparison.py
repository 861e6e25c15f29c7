"""Error analysis and comparison of trees on labelled data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabclass.functions.sql_text import (
    array_of,
    cast_to_string,
    literal,
    quote_identifier,
    quote_identifiers,
)
from tabclass.operators.encoding import aggregate_by_category
from tabclass.operators.joins import lookup_join
from tabclass.storage.scratch import checkpoint
from tabclass.trees.model import Trees
from tabclass.trees.paths import DEPTH_EXPR


def count_by_end_node(routed_df: DataFrame, label_col: str) -> DataFrame:
    """Count routed rows, as ``n``, by tree, terminal node and ``actual`` class."""
    grouped = routed_df.groupBy(
        "model_id", "node_path", expr(f"{cast_to_string(label_col)} AS actual")
    )
    return grouped.agg(expr("count(*) AS n"))


def errors_by_category(tree: Trees, labelled_df: DataFrame) -> DataFrame:
    """Compute ``n``, ``n_wrong`` and ``error_rate`` for every value of every categorical feature."""
    is_wrong = f"node_class != {cast_to_string(tree.roles.label)} AS _is_wrong"
    flagged_df = tree.route(labelled_df).selectExpr("*", is_wrong)
    agg_exprs = ["count(*) AS n", "count_if(_is_wrong) AS n_wrong"]
    errors_df = aggregate_by_category(flagged_df, tree.roles.categorical, agg_exprs)
    return errors_df.selectExpr("*", "n_wrong / n AS error_rate")


def compare_trees(trees: Trees, labelled_df: DataFrame) -> DataFrame:
    """For each pair of trees, count how often they agree and how often each is correct.

    Rows are pre-aggregated by their combination of predictions, so only those counts are expanded into pairs.
    """
    conditions = {
        "n": "true",
        "n_agree": "a = b",
        "both_right": "a = actual AND b = actual",
        "only_a_right": "a = actual AND b != actual",
        "only_b_right": "a != actual AND b = actual",
    }
    return (
        _collect_predictions(trees, labelled_df)
        .groupBy("actual", "votes")
        .count()
        .selectExpr("*", "inline(votes) AS (model_a, a)")
        .selectExpr("*", "inline(votes) AS (model_b, b)")
        .filter("model_a < model_b")
        .groupBy("model_a", "model_b")
        .agg(
            *(
                expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def _collect_predictions(trees: Trees, labelled_df: DataFrame) -> DataFrame:
    """Return each row's ``actual`` class and ``votes``, an array of every tree's id and predicted class."""
    actual_expr = f"{cast_to_string(trees.roles.label)} AS actual"
    if trees.is_inlined:
        vote_exprs = []
        for i, model_id in enumerate(trees.model_ids()):
            labelled_df = (
                trees.only(model_id)
                .route(labelled_df)
                .withColumnRenamed("node_class", f"_class{i}")
            )
            vote_exprs.append(
                f"struct({literal(model_id)} AS model_id, _class{i} AS node_class)"
            )
        return labelled_df.selectExpr(
            actual_expr, f"array({', '.join(vote_exprs)}) AS votes"
        )

    def collect_votes(routed_df: DataFrame) -> DataFrame:
        votes = expr("collect_list(struct(model_id, node_class)) AS votes")
        return routed_df.groupBy("_row", expr(actual_expr)).agg(votes)

    indexed_df = labelled_df.selectExpr(
        *quote_identifiers(trees.roles.labelled),
        "monotonically_increasing_id() AS _row",
    )
    per_pass_df = trees.route_through_all(checkpoint(indexed_df), collect_votes)
    return per_pass_df.groupBy("_row", "actual").agg(
        expr("sort_array(flatten(collect_list(votes))) AS votes")
    )


def accuracy_by_depth(
    tree: Trees, test_df: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Compute ``n_leaves``, ``train_right`` and ``test_right`` for the tree truncated at each depth.

    The tree must have been fitted by this package. Training is greedy, so truncating a deep tree gives
    exactly the tree that a lower depth limit would produce.
    """
    max_depth_expr = f"explode({array_of(map(literal, depths), 'BIGINT')}) AS max_depth"
    train_metrics_df = (
        tree.nodes.selectExpr("*", max_depth_expr)
        .filter(
            f"{DEPTH_EXPR} = max_depth OR ({DEPTH_EXPR} < max_depth AND feature IS NULL)"
        )
        .groupBy("max_depth")
        .agg(expr("count(*) AS n_leaves"), expr("sum(n_majority) AS train_right"))
    )
    # A lookup join against a large tree reads its input twice, so checkpoint the routed counts first.
    counts_df = checkpoint(
        count_by_end_node(
            tree.route(test_df, "model_id", quote_identifier(tree.roles.label)),
            tree.roles.label,
        )
    )
    truncated_df = counts_df.selectExpr("*", max_depth_expr).withColumn(
        "node_path", expr("left(node_path, max_depth + 1)")
    )
    node_classes_df = tree.nodes.select("node_path", "node_class")
    test_metrics_df = (
        lookup_join(truncated_df, node_classes_df, ["node_path"], n_bytes=tree.n_bytes)
        .groupBy("max_depth")
        .agg(expr("sum(IF(actual = node_class, n, 0)) AS test_right"))
    )
    return train_metrics_df.join(test_metrics_df, "max_depth")
