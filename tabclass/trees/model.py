"""Fitted decision trees."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit

from tabclass.functions.sql_text import array_of, literal, quote_identifiers
from tabclass.functions.validity import all_present, require_features
from tabclass.operators.encoding import Encoder
from tabclass.operators.joins import size_in_bytes
from tabclass.schema import Roles, require_columns, check_column_conflicts
from tabclass.storage.scratch import checkpoint
from tabclass.trees.growth import NO_LIMITS, Limits, grow
from tabclass.trees.paths import ROOT_PATH
from tabclass.trees.routing import (
    END_NODE_COLUMNS,
    BranchRouter,
    BroadcastRouter,
    ExpressionRouter,
    JoinRouter,
    Router,
)

NODE_COLUMNS = (
    "model_id",
    "node_path",
    "feature",
    "category",
    "threshold",
    "node_class",
    "yes_share",
)

# Trees within all three limits are inlined as a SQL expression.
INLINE_NODES = 4_096
MAX_INLINE_DEPTH = 48
MAX_INLINE_TREES = 32
# Larger trees are broadcast up to this size, about two million nodes. Beyond it they are partitioned by
# branch, or joined if the input is streaming or the trees have no training counts.
BROADCAST_TREE_BYTES = 256 << 20

# Number of trees per pass over the data, for jobs that route every row through every tree.
TREES_PER_PASS = 1_000


class Trees:
    """One or more decision trees, stored as a DataFrame with one row per ``model_id`` and ``node_path``.

    The root path is ``T``, and each child appends ``L`` or ``R``. A node's split is defined by ``feature``,
    ``threshold`` and, for an indicator, ``category``. ``node_class`` is the predicted class, and
    ``yes_share`` is the fraction of its training rows in the positive class. Trees fitted by this library
    also have ``n`` (training row count), ``n_majority`` (count of ``node_class`` rows) and ``gain``.
    """

    def __init__(self, nodes: DataFrame, roles: Roles, model_id: int | None = None):
        """Pass ``model_id`` if ``nodes`` holds a single tree; input rows then do not need that column."""
        require_columns(nodes.columns, NODE_COLUMNS)
        check_column_conflicts(roles.labelled, ["model_id", *END_NODE_COLUMNS])
        self.nodes = nodes
        self.roles = roles
        self.model_id = model_id

    @classmethod
    def fit(cls, df: DataFrame, encoder: Encoder, limits: Limits = NO_LIMITS) -> Trees:
        """Fit a single tree on labelled rows with no missing values."""
        return cls(
            grow(df.withColumn("model_id", lit(0)), encoder, limits), encoder.roles, 0
        )

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        encoder: Encoder,
        limits: Limits = NO_LIMITS,
        excluded_features: Mapping[int, Collection[str]] | None = None,
    ) -> Trees:
        """Fit one tree per ``model_id`` in ``df``. All trees share each pass over the data.

        ``model_id`` may be an array. ``excluded_features`` lists the features each tree must not split on.
        """
        return cls(grow(df, encoder, limits, excluded_features), encoder.roles)

    def model_ids(self) -> list[int]:
        """Return the sorted IDs of the trees that have a root. Raise ``ValueError`` if there are none."""
        return [model_id for page in self._pages() for model_id in page]

    @property
    def is_inlined(self) -> bool:
        """Whether the trees are few and small enough to be inlined as a SQL expression."""
        return self._listed is not None

    def only(self, model_id: int) -> Trees:
        """Return the tree with the given ``model_id``."""
        tree = Trees(
            self.nodes.filter(f"model_id = {literal(model_id)}"), self.roles, model_id
        )
        if self._listed is not None:
            tree._listed = [node for node in self._listed if node.model_id == model_id]
        return tree

    def newest(self) -> Trees:
        """Return the tree with the highest ``model_id`` among those that have a root."""
        if self._listed is not None:
            latest_id = max(
                (node.model_id for node in self._listed if node.node_path == ROOT_PATH),
                default=None,
            )
        else:
            latest_id = self._roots.selectExpr("max(model_id)").first()[0]
        if latest_id is None:
            raise ValueError("there is no tree with a root")
        return self.only(latest_id)

    def n_nodes(self) -> int:
        return self.nodes.count() if self._listed is None else len(self._listed)

    def fingerprint(self) -> int:
        """Return a hash that changes when any node changes."""
        return self.nodes.selectExpr(
            f"bit_xor(xxhash64({', '.join(NODE_COLUMNS)}))"
        ).first()[0]

    @cached_property
    def n_bytes(self) -> int:
        """Estimated in-memory size of the ``NODE_COLUMNS``, in bytes."""
        if self._listed is None:
            return size_in_bytes(self.nodes.selectExpr(*NODE_COLUMNS))
        return sum(
            16 + len(str(value).encode()) for node in self._listed for value in node
        )

    def route(self, df: DataFrame, *select_exprs: str) -> DataFrame:
        """Add the ``node_path``, ``node_class`` and ``yes_share`` of each row's end node.

        With multiple trees, a row is routed through the one matching its ``model_id``. The three
        columns are null if there is no such tree, or if any numeric feature is missing.
        If given, ``select_exprs`` replace the input columns, so that unneeded columns are not shuffled.
        """
        if self.model_id is not None:
            df = df.withColumn("model_id", expr(literal(self.model_id)))
        require_columns(df.columns, ["model_id"])
        require_features(df, self.roles)
        output_exprs = select_exprs or quote_identifiers(
            name for name in df.columns if name not in END_NODE_COLUMNS
        )
        if not df.isStreaming and self._branch_router:
            return self._branch_router.route(df, output_exprs).selectExpr(
                "* EXCEPT (_end)", "_end.*"
            )
        return self._router.route(df).selectExpr(*output_exprs, "_end.*")

    def score(self, df: DataFrame) -> DataFrame:
        """Like ``route``, but return the class as ``predicted`` and add a ``status``: scored or bad_number."""
        check_column_conflicts(self.roles.features, ["status", "predicted"])
        status_expr = (
            f"IF({all_present(df, self.roles.numeric)}, 'scored', 'bad_number')"
        )
        routed_df = self.route(df).withColumnRenamed("node_class", "predicted")
        return routed_df.withColumn("status", expr(status_expr))

    def route_through_all(
        self,
        df: DataFrame,
        aggregate_fn: Callable[[DataFrame], DataFrame] = lambda routed_df: routed_df,
    ) -> DataFrame:
        """Route every row through every tree, for any number of trees.

        Each pass handles a batch of whole trees and reduces their routed rows with ``aggregate_fn``. The
        results of all passes are unioned.
        """
        results = []
        for page in self._pages():
            if results:
                results[-1] = checkpoint(results[-1])
            page_nodes = self.nodes.filter(
                f"model_id BETWEEN {literal(page[0])} AND {literal(page[-1])}"
            )
            exploded_df = df.withColumn(
                "model_id", expr(f"explode({array_of(map(literal, page), 'BIGINT')})")
            )
            results.append(
                aggregate_fn(
                    (self if self.is_inlined else Trees(page_nodes, self.roles)).route(
                        exploded_df
                    )
                )
            )
        return reduce(DataFrame.union, results)

    def _pages(self) -> Iterator[list[int]]:
        if self._listed is not None:
            page = sorted(
                node.model_id for node in self._listed if node.node_path == ROOT_PATH
            )
        else:
            page = self._first_ids("true")
        if not page:
            raise ValueError("there is no tree with a root")
        yield page
        while len(page) == TREES_PER_PASS and (
            page := self._first_ids(f"model_id > {literal(page[-1])}")
        ):
            yield page

    def _first_ids(self, condition: str) -> list[int]:
        return [
            root.model_id
            for root in self._roots.filter(condition)
            .sort("model_id")
            .take(TREES_PER_PASS)
        ]

    @property
    def _roots(self) -> DataFrame:
        return self.nodes.filter(f"node_path = '{ROOT_PATH}'").select("model_id")

    @cached_property
    def _listed(self) -> list[Row] | None:
        """The nodes collected to the driver, or None if the trees are too large to inline in a query plan."""
        nodes = self.nodes.selectExpr(*NODE_COLUMNS).take(INLINE_NODES + 1)
        can_inline = (
            len(nodes) <= INLINE_NODES
            and all(len(node.node_path) <= MAX_INLINE_DEPTH + 1 for node in nodes)
            and len({node.model_id for node in nodes}) <= MAX_INLINE_TREES
        )
        return nodes if can_inline else None

    @cached_property
    def _branch_router(self) -> BranchRouter | None:
        if (
            self._listed is None
            and "n" in self.nodes.columns
            and self.n_bytes > BROADCAST_TREE_BYTES
        ):
            top_nodes = BranchRouter.top_of(self.nodes).selectExpr(*NODE_COLUMNS)
            if size_in_bytes(top_nodes) <= BROADCAST_TREE_BYTES:
                return BranchRouter(self.nodes, self.roles)
        return None

    @cached_property
    def _router(self) -> Router:
        if self._listed is not None:
            return ExpressionRouter(self._listed, self.roles)
        if self.n_bytes <= BROADCAST_TREE_BYTES:
            return BroadcastRouter(self.nodes, self.roles)
        return JoinRouter(self.nodes, self.roles)
