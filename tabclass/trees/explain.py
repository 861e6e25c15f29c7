"""Model explainability: decision paths, leaf rules and feature importance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.functions.sql_text import (
    cast_to_string,
    literal,
    quote_identifier,
    quote_identifiers,
    stack_columns,
    string_array,
)
from tabclass.operators.joins import lookup_join
from tabclass.operators.sampling import DEFAULT_SEED
from tabclass.session import get_parallelism
from tabclass.trees.model import Trees
from tabclass.trees.paths import explode_paths
from tabclass.trees.routing import (
    feature_array_exprs,
    feature_index_expr,
    split_value_expr,
)

# Feature values are permuted within random blocks of about this many rows.
_BLOCK_ROWS = 5_000


def decision_paths(tree: Trees, df: DataFrame, key_col: str) -> DataFrame:
    """Return one row per input row and visited node, with the split, ``tested_value`` and the branch taken."""
    roles = tree.roles
    routed_df = tree.route(df).selectExpr(
        quote_identifier(key_col), "model_id", "node_path", *feature_array_exprs(roles)
    )
    split_exprs = {
        "feature": "feature",
        "category": "category",
        "threshold": "threshold",
        "tested_value": split_value_expr(roles, "feature_no", "category"),
    }
    return _get_path_nodes(routed_df, tree).selectExpr(
        quote_identifier(key_col),
        "step",
        *(
            f"IF(went IS NULL, NULL, {expr}) AS {name}"
            for name, expr in split_exprs.items()
        ),
        "went",
        "node_class",
    )


def leaf_rules(tree: Trees, labelled_df: DataFrame) -> DataFrame:
    """Return the rule for each leaf that the rows reach, with its row count ``n`` and observed ``yes_rate``.

    A rule has one row per feature or indicator on the leaf's path. ``above`` is the exclusive lower bound
    and ``at_most`` is the inclusive upper bound.
    """
    roles = tree.roles
    is_positive = f"{cast_to_string(roles.label)} = {literal(roles.positive)}"
    leaf_stats_df = (
        tree.route(labelled_df)
        .groupBy("model_id", "node_path")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"count_if({is_positive}) / count(*) AS yes_rate"),
        )
    )
    category_expr = f"IF(array_contains({string_array(roles.numeric)}, feature), NULL, category) AS category"
    return (
        _get_path_nodes(leaf_stats_df, tree)
        .filter("went IS NOT NULL")
        .groupBy(F.expr("end_path AS node_path"), "feature", F.expr(category_expr))
        .agg(
            F.expr("max(IF(went = 'R', threshold, NULL)) AS above"),
            F.expr("min(IF(went = 'L', threshold, NULL)) AS at_most"),
            F.expr("max(n) AS n"),
            F.expr("max(yes_rate) AS yes_rate"),
        )
    )


def gain_importance(tree: Trees) -> DataFrame:
    """Compute each feature's ``n_splits`` and share of the row-weighted Gini gain.

    The tree must have been fitted by this package.
    """
    agg_exprs = ["sum(n * gain) AS total"]
    result_exprs = {}
    for i, name in enumerate(tree.roles.features):
        uses_feature = f"feature = {literal(name)}"
        agg_exprs += [
            f"count_if({uses_feature}) AS n{i}",
            f"sum(IF({uses_feature}, n * gain, 0)) AS gain{i}",
        ]
        result_exprs[name] = f"n{i}, coalesce(try_divide(gain{i}, total), 0D)"
    totals_df = tree.nodes.selectExpr(*agg_exprs)
    return totals_df.selectExpr(
        stack_columns(result_exprs, "feature", "n_splits, importance")
    )


def permutation_importance(
    tree: Trees, labelled_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the accuracy, and its drop from the baseline, when each feature is permuted across rows.

    A row is re-routed only if a feature on its decision path changes, since no other can affect its prediction.
    """
    roles = tree.roles
    is_correct = f"int(node_class = {cast_to_string(roles.label)})"
    path_features_df = (
        _get_path_nodes(tree.nodes.select("model_id", "node_path"), tree)
        .filter("went IS NOT NULL")
        .groupBy(F.expr("end_path AS node_path"))
        .agg(F.expr("collect_set(feature_no) AS _on_path"))
    )
    path_features_bytes = tree.n_bytes + 8 * len(roles.features) * tree.n_nodes()
    routed_df = tree.route(_add_permuted_features(labelled_df, tree, seed))
    # Trial -1 is the unpermuted baseline. Every row has it, so it provides the row count and base accuracy.
    when_clauses = " ".join(
        f"WHEN {i} THEN {c} != _donor.{c}"
        for i, c in enumerate(quote_identifiers(roles.features))
    )
    changed_features = (
        f"filter(coalesce(_on_path, array()), _no -> CASE _no {when_clauses} END)"
    )
    trials_df = lookup_join(
        routed_df, path_features_df, ["node_path"], n_bytes=path_features_bytes
    ).selectExpr("*", f"explode(array_append({changed_features}, -1)) AS _trial")
    permuted_df = trials_df.selectExpr(
        "_trial",
        f"{is_correct} AS _was_right",
        quote_identifier(roles.label),
        *(
            f"IF(_trial = {i}, _donor.{name}, {name}) AS {name}"
            for i, name in enumerate(quote_identifiers(roles.features))
        ),
    )
    per_trial_df = (
        tree.route(permuted_df)
        .groupBy("_trial")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(_was_right) AS n_right"),
            F.expr(f"sum(_was_right - {is_correct}) AS n_lost"),
        )
    )

    agg_exprs = [
        f"sum(IF(_trial = -1, {name}, 0)) AS {name}" for name in ("n", "n_right")
    ]
    result_exprs = {}
    for i, name in enumerate(roles.features):
        agg_exprs.append(f"sum(IF(_trial = {i}, n_lost, 0)) AS lost{i}")
        result_exprs[name] = f"n_right / n, (n_right - lost{i}) / n"
    return (
        per_trial_df.selectExpr(*agg_exprs)
        .selectExpr(
            stack_columns(result_exprs, "feature", "base_accuracy, shuffled_accuracy")
        )
        .selectExpr("*", "base_accuracy - shuffled_accuracy AS accuracy_drop")
    )


def _add_permuted_features(labelled_df: DataFrame, tree: Trees, seed: int) -> DataFrame:
    """Add ``_donor``: the features of the next row in a randomly ordered random block, wrapping around."""
    roles = tree.roles
    n_blocks = labelled_df.count() // _BLOCK_ROWS + 1
    features = f"struct({', '.join(quote_identifiers(roles.features))})"
    window_spec = f"PARTITION BY _block ORDER BY _draw, {quote_identifier(roles.key)}"
    donor_expr = f"coalesce(lead({features}) OVER ({window_spec}), first({features}) OVER ({window_spec})) AS _donor"
    hash_expr = f"xxhash64({literal(seed)}, {quote_identifier(roles.key)})"
    return (
        labelled_df.selectExpr(
            *quote_identifiers([roles.key, *roles.labelled]),
            f"{hash_expr} AS _draw",
            f"pmod({hash_expr}, {n_blocks}) AS _block",
        )
        .repartition(
            max(get_parallelism(labelled_df.sparkSession), n_blocks // 100), "_block"
        )
        .selectExpr(*quote_identifiers(roles.labelled), donor_expr)
    )


def _get_path_nodes(paths_df: DataFrame, tree: Trees) -> DataFrame:
    """Expand paths with ``explode_paths`` and join each node's split condition and class."""
    nodes_df = tree.nodes.selectExpr(
        "model_id",
        "node_path",
        "feature",
        f"{feature_index_expr(tree.roles)} AS feature_no",
        "category",
        "threshold",
        "node_class",
    )
    return lookup_join(
        explode_paths(paths_df),
        nodes_df,
        ["model_id", "node_path"],
        n_bytes=tree.n_bytes,
    )
