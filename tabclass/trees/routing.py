"""Strategies for routing rows through decision trees of different sizes.

A row starts at the root. The split value is the feature itself if numeric; if categorical, it is 1 when
the feature equals the node's category and 0 otherwise. The row goes to ``L`` if that value is at most
the threshold, else to ``R``. Its end node is the first node that has no split or lacks that child.

Every router takes rows with a ``model_id`` and adds their end node as the struct ``_end``, which is
null for rows with a missing numeric feature.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    expr,
    from_json,
    get,
    lit,
    shiftright,
    struct,
)

from tabclass.functions.sql_text import (
    array_of,
    cast_to_double,
    cast_to_string,
    literal,
    string_array,
    without_codegen,
)
from tabclass.functions.validity import all_present
from tabclass.operators import joins
from tabclass.schema import Roles, require_columns
from tabclass.session import get_parallelism, get_shuffle_partitions
from tabclass.storage.scratch import checkpoint
from tabclass.trees import walker
from tabclass.trees.paths import DEPTH_EXPR, ROOT_PATH

cloudpickle.register_pickle_by_value(walker)

END_NODE_COLUMNS = ("node_path", "node_class", "yes_share")
_END_NODE_TYPE = "STRUCT<node_path: STRING, node_class: STRING, yes_share: DOUBLE>"
_END_NODE_ARROW_TYPE = pa.struct(
    zip(END_NODE_COLUMNS, (pa.string(), pa.string(), pa.float64()))
)

# The top of a tree is its root plus the nodes with more training rows than this. A branch is rooted at a
# top node and has at most two smaller children, so it has fewer than 4 * BRANCH_ROWS nodes.
BRANCH_ROWS = 50_000
# Fraction of rows sampled to detect skewed branches. It affects only partitioning, never results.
_TRAFFIC_SHARE = 0.01

# Trees too large to broadcast are split into fragments of this many levels, at most 511 nodes each.
_LEVELS_PER_FRAGMENT = 8


class Router(Protocol):
    def route(self, df: DataFrame) -> DataFrame: ...


class ExpressionRouter:
    """Router for small trees, which are inlined in the query plan as nested conditionals."""

    def __init__(self, nodes: Sequence[Row], roles: Roles):
        self._nodes = nodes
        self._roles = roles
        self._places = {
            (node.model_id, node.node_path): index for index, node in enumerate(nodes)
        }

    def route(self, df: DataFrame) -> DataFrame:
        when_clauses = " ".join(
            f"WHEN model_id = {literal(model_id)} THEN {self._end_place(index)}"
            for (model_id, path), index in self._places.items()
            if path == ROOT_PATH
        )
        is_routable = all_present(df, self._roles.numeric)
        end_index_expr = (
            f"CASE WHEN NOT {is_routable} THEN CAST(NULL AS INT) {when_clauses} END"
        )
        end_nodes_json = json.dumps(
            [{name: node[name] for name in END_NODE_COLUMNS} for node in self._nodes]
        )
        return (
            df.selectExpr("*", f"{without_codegen(end_index_expr)} AS _place")
            .withColumn(
                "_end",
                get(
                    from_json(lit(end_nodes_json), f"ARRAY<{_END_NODE_TYPE}>"), "_place"
                ),
            )
            .drop("_place")
        )

    def _end_place(self, index: int) -> str:
        node = self._nodes[index]
        if node.feature is None or node.threshold is None:
            return str(index)
        children = (
            self._places.get((node.model_id, node.node_path + side)) for side in "LR"
        )
        left, right = (
            index if child is None else self._end_place(child) for child in children
        )
        return f"IF({self._goes_right(node)}, {right}, {left})"

    def _goes_right(self, node: Row) -> str:
        require_columns(self._roles.features, [node.feature])
        if node.feature in self._roles.numeric:
            return f"{cast_to_double(node.feature)} > {literal(node.threshold)}"
        if 0 <= node.threshold < 1:
            return f"{cast_to_string(node.feature)} = {literal(node.category)}"
        return str(node.threshold < 0)


class BroadcastRouter:
    """Router for trees known to fit in a broadcast, which are sent as arrays and traversed per batch."""

    def __init__(self, nodes: DataFrame, roles: Roles):
        self._roles = roles
        self._trees = _broadcast_trees(
            nodes.sparkSession,
            _select_split_columns(nodes, roles).toArrow(),
            roles,
            END_NODE_COLUMNS,
        )

    def route(self, df: DataFrame) -> DataFrame:
        get_walker = self._trees
        end_node_udf = arrow_udf(
            lambda model_id, *features: get_walker().ends(model_id, features),
            _END_NODE_TYPE,
        )
        return df.withColumn(
            "_end", end_node_udf(*map(expr, _walker_input_columns(df, self._roles)))
        )


class BranchRouter:
    """Router for fitted trees of any size. Rows traverse the broadcast top, then shuffle once by branch."""

    def __init__(self, nodes: DataFrame, roles: Roles):
        self._roles = roles
        top_nodes = _select_split_columns(self.top_of(nodes), roles).toArrow()
        indexed_top_nodes = top_nodes.append_column(
            "branch", pa.array(range(len(top_nodes)), pa.int64())
        )
        self._top = get_top_walker = _broadcast_trees(
            nodes.sparkSession, indexed_top_nodes, roles, ["branch"]
        )
        branch_udf = arrow_udf(
            lambda model_id, path: get_top_walker().along(model_id, path).flatten()[0],
            "LONG",
        )
        keyed_nodes = _select_split_columns(nodes, roles).select(
            branch_udf("model_id", "node_path").alias("_branch"),
            struct("*").alias("_node"),
        )
        self._nodes = keyed_nodes.filter("_branch IS NOT NULL")

    @staticmethod
    def top_of(nodes: DataFrame) -> DataFrame:
        return nodes.filter(f"n > {BRANCH_ROWS} OR node_path = '{ROOT_PATH}'")

    def route(self, df: DataFrame, select_exprs: Sequence[str] = ("*",)) -> DataFrame:
        get_top_walker = self._top
        n_numeric = len(self._roles.numeric)
        n_partitions = max(
            get_shuffle_partitions(df.sparkSession), get_parallelism(df.sparkSession)
        )
        branch_udf = arrow_udf(
            lambda model_id, *features: get_top_walker()
            .ends(model_id, features)
            .flatten()[0],
            "LONG",
        )
        input_cols = [expr(column) for column in _walker_input_columns(df, self._roles)]
        branch = coalesce(branch_udf(*input_cols), lit(-1)).alias("_branch")

        branch_counts = (
            df.sample(_TRAFFIC_SHARE, seed=0).select(branch).groupBy("_branch").count()
        )
        n_salts_expr = f"CAST(ceil(count / sum(count) OVER () * {4 * n_partitions}) AS INT) AS _salts"
        skewed_branches = checkpoint(
            branch_counts.selectExpr("_branch", n_salts_expr).filter("_salts > 1")
        )
        features = struct(
            *(column.alias(f"f{i}") for i, column in enumerate(input_cols))
        )
        keyed_df = df.select(
            branch,
            features.alias("_features"),
            expr(f"struct({', '.join(select_exprs)}) AS _row"),
        )
        keyed_df, nodes = (
            side.join(broadcast(skewed_branches), "_branch", "left")
            for side in (keyed_df, self._nodes)
        )
        # Salt by partition ID, which is stable across task retries and also spreads out duplicate rows.
        row_salt_expr = "pmod(spark_partition_id(), coalesce(_salts, 1)) AS _salt"
        node_salt_expr = "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
        return (
            keyed_df.selectExpr(
                "2 * _branch + 1 AS _order", row_salt_expr, "_features", "_row"
            )
            .unionByName(
                nodes.selectExpr("2 * _branch AS _order", node_salt_expr, "_node"),
                allowMissingColumns=True,
            )
            .repartition(n_partitions, shiftright("_order", 1), "_salt")
            .sortWithinPartitions("_order")
            .mapInArrow(
                lambda batches: walker.walk_branches(
                    batches, n_numeric, _END_NODE_ARROW_TYPE
                ),
                keyed_df.selectExpr(
                    "_row", f"CAST(NULL AS {_END_NODE_TYPE}) AS _end"
                ).schema.toNullable(),
            )
            .select("_row.*", "_end")
        )


def _select_split_columns(nodes: DataFrame, roles: Roles) -> DataFrame:
    """Select the node columns needed to build a ``TreeWalker``."""
    feature_no_expr = f"{feature_index_expr(roles)} AS feature_no"
    return nodes.selectExpr(
        "model_id", *END_NODE_COLUMNS, "category", "threshold", feature_no_expr
    )


def _broadcast_trees(
    spark: SparkSession, node_table: pa.Table, roles: Roles, end_columns: Sequence[str]
) -> Callable[[], walker.TreeWalker]:
    """Broadcast the trees and return a function that gets their ``TreeWalker`` inside a task.

    Nodes are linked once on the driver, so that tasks make no further copies.
    """
    broadcast_arrays = spark.sparkContext.broadcast(
        vars(walker.TreeWalker(node_table, len(roles.numeric), ROOT_PATH, end_columns))
    )
    return lambda: walker.TreeWalker.from_arrays(broadcast_arrays.value)


def _walker_input_columns(df: DataFrame, roles: Roles) -> list[str]:
    """Return the ``TreeWalker`` inputs: ``model_id`` (null if a numeric feature is missing) and features."""
    return [
        f"IF({all_present(df, roles.numeric)}, CAST(model_id AS BIGINT), NULL)",
        *map(cast_to_double, roles.numeric),
        *map(cast_to_string, roles.categorical),
    ]


class JoinRouter:
    """Router for trees of any size, which are split into fragments and joined to rows one tier at a time."""

    def __init__(self, nodes: DataFrame, roles: Roles):
        self._roles = roles
        self._pieces = checkpoint(_split_into_fragments(nodes, roles))
        tier_sizes = self._pieces.groupBy("_tier").agg(
            expr(f"sum({joins.row_size_expr(self._pieces.schema)})")
        )
        self._tier_bytes = dict(sorted(tier_sizes.collect()))
        # Assume a stream is distributed like the training data or, without counts, halves at each split.
        frequency_expr = (
            "n" if "n" in nodes.columns else f"pow(0.5, least({DEPTH_EXPR}, 1000))"
        )
        self._traffic = nodes.selectExpr(
            "model_id", "node_path AS _top", f"{frequency_expr} AS count"
        )

    def route(self, df: DataFrame) -> DataFrame:
        start_path_expr = (
            f"IF({all_present(df, self._roles.numeric)}, '{ROOT_PATH}', NULL)"
        )
        initial_end_expr = (
            f"CAST(struct({start_path_expr}, NULL, NULL) AS {_END_NODE_TYPE}) AS _end"
        )
        df = df.selectExpr("*", *feature_array_exprs(self._roles), initial_end_expr)
        # ``at`` is an index into the fragment's arrays. It becomes negative (``~index``) when the row stops.
        value_expr = split_value_expr(self._roles, "_feature_no[at]", "_category[at]")
        traversal_expr = f"""aggregate(
            sequence(0, {_LEVELS_PER_FRAGMENT}), 0,
            (at, _unused) -> CASE WHEN at < 0 THEN at
                                  WHEN {value_expr} <= _threshold[at] THEN _left[at]
                                  ELSE _right[at] END,
            at -> named_struct('node_path', _top || _steps[~at],
                               'node_class', _node_class[~at],
                               'yes_share', _yes_share[~at]))"""
        fragment_cols = [name for name in self._pieces.columns if name != "model_id"]
        shuffled_tiers = [
            tier
            for tier, n_bytes in self._tier_bytes.items()
            if n_bytes > joins.BROADCAST_BYTES
        ]
        for tier, n_bytes in self._tier_bytes.items():
            if tier in shuffled_tiers[1:] and not df.isStreaming:
                # A shuffled lookup join reads its input twice, which would recompute all earlier shuffles.
                df = checkpoint(df)
            keyed_df = df.selectExpr("*", "_end.node_path AS _top")
            fragments = self._pieces.filter(f"_tier = {tier}")
            expected_counts = self._traffic.filter(
                f"length(_top) = {1 + tier * _LEVELS_PER_FRAGMENT}"
            )
            key_counts = expected_counts if df.isStreaming else None
            df = joins.lookup_join(
                keyed_df, fragments, ["model_id", "_top"], "left", n_bytes, key_counts
            ).selectExpr(
                f"* EXCEPT (_end, {', '.join(fragment_cols)})",
                f"IF(_tier IS NULL, _end, {traversal_expr}) AS _end",
            )
        return df.selectExpr(
            "* EXCEPT (_end, _numbers, _texts)",
            "IF(_end.node_class IS NULL, NULL, _end) AS _end",
        )


def _split_into_fragments(nodes: DataFrame, roles: Roles) -> DataFrame:
    """Return one row of parallel arrays per fragment. A fragment's root is also a leaf of its parent."""
    tiers_expr = f"sequence(greatest({DEPTH_EXPR} - 1, 0) DIV {_LEVELS_PER_FRAGMENT}, {DEPTH_EXPR} DIV {_LEVELS_PER_FRAGMENT})"
    fragment_nodes = nodes.selectExpr(
        "*", f"explode({tiers_expr}) AS _tier"
    ).selectExpr(
        "model_id",
        "_tier",
        f"left(node_path, 1 + _tier * {_LEVELS_PER_FRAGMENT}) AS _top",
        f"""struct(substring(node_path, 2 + _tier * {_LEVELS_PER_FRAGMENT}) AS steps,
                   {feature_index_expr(roles)} AS feature_no,
                   category, threshold, node_class, yes_share) AS member""",
    )
    fragments = fragment_nodes.groupBy("model_id", "_tier", "_top").agg(
        expr("sort_array(collect_list(member)) AS members")
    )
    fields = ("steps", "feature_no", "category", "threshold", "node_class", "yes_share")
    arrays_df = fragments.filter("members[0].steps = ''").selectExpr(
        "model_id", "_tier", "_top", *(f"members.{name} AS _{name}" for name in fields)
    )

    def child_indices_expr(side: str) -> str:
        return f"""transform(
            transform(_steps, steps -> int(array_position(_steps, steps || '{side}'))),
            (child, at) -> IF(child = 0 OR _feature_no[at] IS NULL, ~at, child - 1))"""

    return arrays_df.selectExpr(
        "*",
        f"{child_indices_expr('L')} AS _left",
        f"{child_indices_expr('R')} AS _right",
    )


def feature_array_exprs(roles: Roles) -> list[str]:
    """Return SQL for the feature arrays ``_numbers`` and ``_texts``, which ``split_value_expr`` reads."""
    return [
        f"{array_of(map(cast_to_double, roles.numeric), 'DOUBLE')} AS _numbers",
        f"{array_of(map(cast_to_string, roles.categorical), 'STRING')} AS _texts",
    ]


def feature_index_expr(roles: Roles) -> str:
    """Return SQL for the index of a node's feature in ``roles.features``, or null if it has no split."""
    index_expr = f"int(array_position({string_array(roles.features)}, feature)) - 1"
    return f"""CASE WHEN threshold IS NULL THEN NULL
                    WHEN {index_expr} < 0 THEN raise_error('missing column(s): ' || feature)
                    ELSE {index_expr} END"""


def split_value_expr(roles: Roles, feature_no: str, category: str) -> str:
    """Return SQL for the numeric value or 0/1 indicator that a node compares with its threshold."""
    n_numeric = len(roles.numeric)
    indicator_expr = f"IF(get(_texts, {feature_no} - {n_numeric}) = {category}, 1D, 0D)"
    return (
        f"IF({feature_no} < {n_numeric}, get(_numbers, {feature_no}), {indicator_expr})"
    )
