"""Distributed training of exact Gini decision trees, for any number of trees and any table size.

A node is *open* while it has more rows than one task should hold: more than one core's share, or more
than fit in memory. All open nodes of a level are split together using counts aggregated by Spark, by
``crown`` while the counts are small and by ``splits`` otherwise. Once a child is small enough it is
*deferred*, and a final shuffle sends each deferred node's rows to a task that grows its whole subtree.
All three code paths apply the same rules, so the tree never depends on size limits, core count or
partitioning. The approach follows PLANET (Panda et al., VLDB 2009), with exact thresholds instead of
histograms.

Nodes are kept in a DataFrame throughout, since an unpruned tree grows with its training data.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType

from tabclass.functions.sql_text import array_of, literal
from tabclass.operators import joins
from tabclass.operators.encoding import Encoder
from tabclass.session import get_parallelism, ensure_min_partitions
from tabclass.storage.folders import Folder
from tabclass.storage.scratch import (
    RollingTable,
    checkpoint,
    scratch_folder,
    materialize,
)
from tabclass.trees import blocks, crown, splits, subtree
from tabclass.trees.binning import Bins
from tabclass.trees.examples import encode_examples, decode_splits
from tabclass.trees.paths import ROOT_PATH

cloudpickle.register_pickle_by_value(subtree)

log = logging.getLogger(__name__)

# A task's arrays hold about rows * (features + 3 * classes) values. This limit keeps them under 1 GB.
_MAX_VALUES_PER_TASK = 30_000_000
# At this size, growing the subtree in one task is faster than another distributed pass.
MIN_TASK_ROWS = 8_192
# Each level adds a join to the query plan. The rows are rewritten to truncate the lineage after this
# many levels, or once half of them have been deferred.
_LEVELS_PER_REWRITE = 6
# Upper bound on the size of an open node's lookup record, which is only a few numbers.
_NODE_BYTES = 80
# Maximum number of tasks per core. Beyond it, each task grows several subtrees sequentially.
_TASKS_PER_CORE = 32


@dataclass(frozen=True)
class Limits:
    """Optional training limits. With none set, a tree is exact and fully grown.

    ``max_depth`` is the maximum number of splits on a path. ``max_bins`` makes continuous features cheaper
    to fit: a feature with more distinct values is evaluated at only that many global quantiles, in every
    node. ``task_rows`` overrides the row count at which a node is deferred; it never changes the tree.
    """

    max_depth: int | None = None
    max_bins: int | None = None
    task_rows: int | None = None

    def __post_init__(self) -> None:
        for name, minimum in (("max_depth", 0), ("max_bins", 2), ("task_rows", 1)):
            if getattr(self, name) is not None and getattr(self, name) < minimum:
                raise ValueError(
                    f"{name} must be at least {minimum}, not {getattr(self, name)}"
                )


NO_LIMITS = Limits()
DEFAULT_LIMITS = Limits(max_depth=30)


def grow(
    df: DataFrame,
    encoder: Encoder,
    limits: Limits = NO_LIMITS,
    excluded_features: Mapping[int, Collection[str]] | None = None,
) -> DataFrame:
    """Grow one tree per ``model_id`` in the labelled ``df`` and return the nodes of all trees.

    ``model_id`` may be an array, in which case the row trains each listed tree but is encoded only once.
    ``excluded_features`` maps a ``model_id`` to the features that tree must not split on.

    A node is split, even at zero gain, unless it is at ``max_depth`` or all its rows have the same
    class or identical features. Ties are broken by feature order, then by lowest value.
    """
    model_ids_expr = "array(CAST(model_id AS BIGINT))"
    if isinstance(df.select("model_id").schema[0].dataType, ArrayType):
        model_ids_expr = "array_distinct(CAST(model_id AS ARRAY<BIGINT>))"
    examples = encode_examples(
        ensure_min_partitions(df), encoder, f"{model_ids_expr} AS model_ids"
    )
    unused_features = {
        model_id: [*map(encoder.roles.features.index, names)]
        for model_id, names in (excluded_features or {}).items()
    }
    with scratch_folder(df.sparkSession) as scratch:
        with closing(
            _TreeGrower(examples, unused_features, encoder, limits, scratch)
        ) as grower:
            return checkpoint(_decode_nodes(grower.run(), encoder))


def _mask_unused_features(
    examples: DataFrame, unused_features: Mapping[int, Sequence[int]], n_features: int
) -> DataFrame:
    """Set unused features to a constant so they are never split on. Expects one ``model_id`` per row."""

    def feature_expr(index: int) -> str:
        model_ids = ", ".join(
            literal(model_id)
            for model_id, indices in unused_features.items()
            if index in indices
        )
        return (
            f"IF(model_id IN ({model_ids}), 0D, features[{index}])"
            if model_ids
            else f"features[{index}]"
        )

    features_expr = (
        array_of(map(feature_expr, range(n_features)), "DOUBLE")
        if unused_features
        else "features"
    )
    return examples.selectExpr("model_id", "label", f"{features_expr} AS features")


class _TreeGrower:
    """State of one ``grow`` call. Each row has a ``node_path``, plus a ``node`` ID while that node is open."""

    def __init__(
        self,
        examples: DataFrame,
        unused_features: Mapping[int, Sequence[int]],
        encoder: Encoder,
        limits: Limits,
        scratch: Folder,
    ):
        roles = encoder.roles
        n_features = len(encoder.roles.features)
        self.scratch = scratch
        self.unused = unused_features
        self.stored_rows = RollingTable(scratch)
        self.stored_counts = RollingTable(scratch)
        self.bins = Bins(n_features)
        if limits.max_bins:
            exploded_df = examples.selectExpr("*", "explode(model_ids) AS model_id")
            self.bins = Bins.fit(
                _mask_unused_features(exploded_df, unused_features, n_features),
                roles,
                limits.max_bins,
            )
        self.n_classes = n_classes = encoder.n_classes
        observation = Observation()
        binned_df = self.bins.snap(examples)
        chunks = binned_df.mapInArrow(
            lambda batches: blocks.encode_chunks(batches, n_classes),
            blocks.CHUNK_SCHEMA,
        )
        self.chunks = crown.write_packed(
            chunks.observe(observation, expr("sum(n) AS n")), scratch / "examples"
        )
        exploded_df = self.chunks.mapInArrow(
            lambda batches: blocks.decode_chunks(batches, n_classes),
            blocks.EXAMPLE_SCHEMA,
        )
        self.examples = _mask_unused_features(exploded_df, unused_features, n_features)
        self.n_rows = observation.get["n"] or 0
        self.layout: blocks.RecordLayout | None = None
        self.rules = subtree.TreeParams(
            n_numeric=len(roles.numeric),
            positive=encoder.class_index(roles.positive),
            max_depth=limits.max_depth,
            tolerance=splits.TIE_TOLERANCE,
        )
        self.cores = get_parallelism(examples.sparkSession)
        rows_per_core = max(1, self.n_rows // self.cores)
        self.task_rows = limits.task_rows or _default_task_rows(encoder, rows_per_core)
        # A tree with more than one core's share of the rows is never grown entirely in a single task.
        self.root_rows = min(self.task_rows, rows_per_core)
        self.n_tasks = max(
            1, min(self.n_rows // self.root_rows, _TASKS_PER_CORE * self.cores)
        )

    def run(self) -> DataFrame:
        tree_sizes = (
            self.chunks.selectExpr("inline(trees)")
            .groupBy("model_id")
            .agg(expr("sum(n) AS n"))
        )
        large_trees = tree_sizes.where(f"n > {self.root_rows}")
        root_sizes = dict(large_trees.take(crown.MAX_TREES + 1))
        if len(root_sizes) > crown.MAX_TREES:
            roots = checkpoint(large_trees.selectExpr("model_id", "model_id AS node"))
            df = joins.lookup_join(self.examples, roots, ["model_id"]).selectExpr(
                "*", "int(NULL) AS task"
            )
            df, roots = (
                table.withColumn("node_path", lit(ROOT_PATH)) for table in (df, roots)
            )
            return self.bins.pin_thresholds(
                self.split_open_nodes(df, roots, roots.count(), 0)
            )

        tree_top = crown.TreeTop(root_sizes, self.rules, self.task_rows)
        tree_top.grow(self.chunks, self.unused, self.n_classes, self.scratch / "blocks")
        self.layout = tree_top.layout
        has_small_trees = not root_sizes or sum(root_sizes.values()) < self.n_rows
        return self.bins.pin_thresholds(
            reduce(DataFrame.unionByName, self.complete(tree_top, has_small_trees))
        )

    def complete(
        self, tree_top: crown.TreeTop, has_small_trees: bool
    ) -> Iterator[DataFrame]:
        """Yield the nodes in ``tree_top``, the nodes below it, and those of trees too small to be in it."""
        spark = self.examples.sparkSession
        df = self.examples.selectExpr(
            "*", f"{tree_top.root_number} AS node", f"'{ROOT_PATH}' AS node_path"
        )
        null_task_expr = "int(NULL) AS task"
        if has_small_trees:
            yield self.finish(df.where("node IS NULL").selectExpr("*", null_task_expr))
        if tree_top.levels:
            yield self.finish(tree_top.resting_blocks(self.n_tasks))
            yield spark.createDataFrame(pa.concat_tables(tree_top.levels)).coalesce(1)
        if tree_top.open:
            open_nodes = spark.createDataFrame(tree_top.open_nodes())
            df = (
                tree_top.open_rows(open_nodes)
                if tree_top.levels
                else df.where("node IS NOT NULL")
            )
            df = df.selectExpr("*", null_task_expr)
            yield self.split_open_nodes(
                df, open_nodes, len(tree_top.open), len(tree_top.levels)
            )

    def close(self) -> None:
        self.stored_rows.close()
        self.stored_counts.close()

    def split_open_nodes(
        self, df: DataFrame, open_nodes: DataFrame, n_open: int, depth: int
    ) -> DataFrame:
        """Split level by level from ``depth`` until no node is open. Return the nodes from ``depth`` down."""
        counts = splits.value_counts(df.where("node IS NOT NULL"))
        levels = []
        deferred_dfs = []
        n_stored = self.n_rows
        while True:
            level_bytes = n_open * _NODE_BYTES
            log.info("splitting %d open node(s) at depth %d", n_open, depth)
            counts = self.stored_counts.replace(counts)
            level = materialize(self.decide(open_nodes, counts, depth), n_open)
            levels.append(level.selectExpr(*subtree.NODE_SCHEMA.names))
            routed_df = self.descend(df, level, level_bytes)
            df = routed_df.drop("smaller_side_of")
            n_open, n_open_rows = level.selectExpr(
                "count(left_node) + count(right_node)",
                "sum(nvl2(left_node, n_left, 0) + nvl2(right_node, n_right, 0))",
            ).first()
            if not n_open:
                subtrees = self.finish(reduce(DataFrame.unionByName, deferred_dfs, df))
                return subtrees.unionByName(
                    reduce(DataFrame.union, levels).coalesce(self.cores)
                )

            is_rewrite_due = (
                2 * n_open_rows < n_stored or len(levels) % _LEVELS_PER_REWRITE == 0
            )
            if is_rewrite_due or level_bytes > joins.BROADCAST_BYTES:
                deferred_df = (self.scratch / f"resting-{depth}").write(
                    routed_df.where("node IS NULL")
                )
                open_df = self.stored_rows.replace(routed_df.where("node IS NOT NULL"))
                deferred_dfs.append(deferred_df.drop("smaller_side_of"))
                routed_df = deferred_df.union(open_df)
                df = open_df.drop("smaller_side_of")
                n_stored = n_open_rows
            counts = self.child_counts(counts, routed_df, level, level_bytes)
            open_nodes = level.selectExpr(
                "model_id",
                "stack(2, left_node, node_path || 'L', right_node, node_path || 'R') AS (node, node_path)",
            )
            depth += 1

    def decide(self, open_nodes: DataFrame, counts: DataFrame, depth: int) -> DataFrame:
        """Return one row per open node with its class statistics, best split and open child IDs."""
        class_stats = (
            counts.where("feature_no = 0")
            .groupBy("node", "label")
            .agg(expr("sum(n) AS n"))
            .groupBy("node")
            .agg(
                expr("sum(n) AS n"),
                expr("min(struct(-n, label)).label AS majority"),
                expr("max(n) AS n_majority"),
                expr(f"sum(IF(label = {self.rules.positive}, n, 0)) AS n_positive"),
            )
        )
        splittable_counts = counts.limit(0) if depth == self.rules.max_depth else counts
        max_counts = splits.max_value_counts(counts, self.n_rows)
        candidates = splits.generate_candidate_splits(
            splittable_counts, self.rules.n_numeric, max_counts
        )
        best_splits = splits.select_best_splits(candidates).withColumnRenamed(
            "node", "split_node"
        )
        return (
            class_stats.join(
                best_splits, expr("node = split_node AND n_majority < n"), "left"
            )
            .join(open_nodes, "node")
            .selectExpr("*", "2 * monotonically_increasing_id() AS first_child")
            .selectExpr(
                "*",
                f"IF(n_left > {self.task_rows}, first_child, NULL) AS left_node",
                f"IF(n_right > {self.task_rows}, first_child + 1, NULL) AS right_node",
                f"greatest(n_left, n_right) > {self.task_rows} AS has_open_child",
                "n_left < n_right AS left_is_smaller",
            )
        )

    def descend(self, df: DataFrame, level: DataFrame, level_bytes: int) -> DataFrame:
        """Route the rows of open nodes to their children, dropping rows whose node became a leaf.

        ``smaller_side_of`` holds the parent's ID for the rows that ``child_counts`` has to count.
        """
        node_splits = level.selectExpr(
            "node",
            "feature_no",
            "value",
            "left_node",
            "right_node",
            "has_open_child",
            "left_is_smaller",
        )
        goes_left = f"""IF(feature_no < {self.rules.n_numeric},
                           get(features, feature_no) <= value,
                           get(features, feature_no) != value)"""
        return (
            joins.lookup_join(df, node_splits, ["node"], n_bytes=level_bytes)
            .where("node IS NULL OR feature_no IS NOT NULL")
            .selectExpr("*", f"{goes_left} AS goes_left")
            .selectExpr(
                "model_id",
                "label",
                "features",
                "task",
                "IF(goes_left, left_node, right_node) AS node",
                "IF(node IS NULL, node_path, node_path || IF(goes_left, 'L', 'R')) AS node_path",
                "IF(has_open_child AND goes_left = left_is_smaller, node, NULL) AS smaller_side_of",
            )
        )

    def child_counts(
        self,
        counts: DataFrame,
        routed_df: DataFrame,
        level: DataFrame,
        level_bytes: int,
    ) -> DataFrame:
        """Compute the open children's value counts, deriving the larger child's as parent minus sibling.

        Most splits are unbalanced, so only a fraction of the rows needs to be recounted.
        """
        smaller_df = routed_df.where("smaller_side_of IS NOT NULL").withColumn(
            "node", col("smaller_side_of")
        )
        group_cols = ["node", "feature_no", "value", "label"]
        sibling_counts = (
            splits.unpivot_features(smaller_df)
            .selectExpr(*group_cols, "1L AS smaller", "-1L AS larger")
            .union(counts.selectExpr(*group_cols, "0L", "n"))
            .groupBy(*group_cols)
            .agg(expr("sum(smaller) AS smaller"), expr("sum(larger) AS larger"))
        )
        children = level.selectExpr(
            "node",
            "IF(left_is_smaller, left_node, right_node) AS smaller_node",
            "IF(left_is_smaller, right_node, left_node) AS larger_node",
        )
        return (
            joins.lookup_join(sibling_counts, children, ["node"], "inner", level_bytes)
            .selectExpr(
                "stack(2, smaller_node, smaller, larger_node, larger) AS (node, n)",
                *group_cols[1:],
            )
            .where("node IS NOT NULL AND n > 0")
        )

    def finish(self, df: DataFrame) -> DataFrame:
        """Grow the subtree of every deferred node, from individual rows or packed blocks.

        Each group has at most ``task_rows`` rows.
        """
        params, layout = self.rules, self.layout

        def grow_from_rows(group: pa.Table) -> pa.Table:
            return subtree.grow_subtree(group, params)

        def grow_from_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_batch = next(batches)
            root, (*ranks, labels) = subtree.get_subtree_root(
                first_batch
            ), layout.columns(chain([first_batch], batches))
            levels = subtree.grow_from_ranks(root, labels, ranks, layout.values, params)
            # Keep only the rows still being split in memory: release the inputs and stream finished levels.
            del first_batch, ranks, labels
            for level in levels:
                yield from level.to_batches()

        is_packed = "records" in df.columns
        payload_cols = ("records",) if is_packed else ("label", "features")
        task_expr = (
            f"coalesce(task, pmod(hash(model_id, node_path), {self.n_tasks})) AS task"
        )
        return (
            df.selectExpr(task_expr, "model_id", "node_path", *payload_cols)
            .repartitionById(self.n_tasks, "task")
            .groupBy("task", "model_id", "node_path")
            .applyInArrow(
                grow_from_blocks if is_packed else grow_from_rows,
                from_arrow_schema(subtree.NODE_SCHEMA),
            )
        )


def _default_task_rows(encoder: Encoder, rows_per_core: int) -> int:
    """Return a per-task row limit that fits in memory and yields enough subtrees to use all cores."""
    # A task never sees more classes than it has rows, regardless of the table's total class count.
    n_classes = min(encoder.n_classes, math.isqrt(_MAX_VALUES_PER_TASK // 3))
    max_rows_in_memory = _MAX_VALUES_PER_TASK // (
        len(encoder.roles.features) + 3 * n_classes
    )
    return min(max_rows_in_memory, max(MIN_TASK_ROWS, rows_per_core))


def _decode_nodes(nodes: DataFrame, encoder: Encoder) -> DataFrame:
    decoded_df = encoder.decode(
        decode_splits(nodes, encoder), {encoder.roles.label: "majority"}, "node_class"
    )
    return decoded_df.selectExpr(
        "model_id",
        "node_path",
        "feature",
        "category",
        "threshold",
        "node_class",
        "n_positive / n AS yes_share",
        "n",
        "n_majority",
        "gain",
    )
