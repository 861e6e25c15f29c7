"""An encoder and a tree that are fitted, saved and applied together."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any, Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions.validity import missing_column_names
from tabclass.operators.encoding import Encoder
from tabclass.schema import Roles, check_column_conflicts
from tabclass.storage.versions import Version, Versions
from tabclass.trees.growth import NO_LIMITS, Limits
from tabclass.trees.model import Trees

UnseenPolicy = Literal["refuse", "ignore", "error"]


@dataclass(frozen=True)
class Classifier:
    """A fitted encoder and decision tree for scoring new records."""

    encoder: Encoder
    tree: Trees

    @classmethod
    def fit(cls, df: DataFrame, roles: Roles, limits: Limits = NO_LIMITS) -> Classifier:
        """Fit the encoder and the tree on the same rows, which must have no missing values."""
        encoder = Encoder.fit(df, roles)
        if not encoder.n_classes:
            raise ValueError("there is no labelled row to fit on")
        return cls(encoder, Trees.fit(df, encoder, limits))

    @property
    def roles(self) -> Roles:
        return self.encoder.roles

    def score(self, df: DataFrame, unseen: UnseenPolicy = "refuse") -> DataFrame:
        """Add ``status``, ``predicted``, ``node_path``, ``yes_share``, ``n_unseen`` and ``offending``.

        A record with a missing or invalid numeric feature gets the status ``bad_number``. ``unseen`` controls
        how null or unknown categories are handled: ``refuse`` gives the record the status ``unseen``,
        ``ignore`` scores it with that feature's indicators all zero, and ``error`` raises immediately.
        ``offending`` lists the features that prevented a record from being scored. Any label column is ignored.
        """
        if unseen not in get_args(UnseenPolicy):
            raise ValueError(
                f"unseen must be one of {get_args(UnseenPolicy)}, not {unseen!r}"
            )
        check_column_conflicts(self.roles.features, ["unseen", "n_unseen", "offending"])
        if unseen == "error":
            self.encoder.require_seen(df)
        is_rejected = "size(unseen) > 0" if unseen == "refuse" else "false"
        invalid_numeric_cols = missing_column_names(df, self.roles.numeric)
        column_exprs = {
            "status": f"IF(status = 'scored' AND {is_rejected}, 'unseen', status)",
            "n_unseen": "CAST(size(unseen) AS BIGINT)",
            "offending": f"concat({invalid_numeric_cols}, IF({is_rejected}, unseen, array()))",
            **{
                c: f"IF({is_rejected}, NULL, {c})"
                for c in ("predicted", "node_path", "yes_share")
            },
        }
        scored_df = self.encoder.mark_unseen(self.tree.score(df))
        return scored_df.withColumns(
            {c: F.expr(expr) for c, expr in column_exprs.items()}
        ).drop("unseen")

    def save(self, path: str, **metadata: Any) -> Version:
        """Publish this model as the current version at ``path``."""
        with Versions(self.tree.nodes.sparkSession, path).publish(
            **metadata
        ) as version:
            self.write_to(version)
        return version

    def write_to(self, version: Version) -> None:
        """Write the model to a version that is being published."""
        version.notes.update(roles=asdict(self.roles), model_id=self.tree.model_id)
        version.write_all(vocabulary=self.encoder.counts, nodes=self.tree.nodes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load the current model version from ``path``. Uncommitted versions are never read."""
        return cls.read_from(Versions(spark, path).current())

    @classmethod
    def read_from(cls, version: Version) -> Classifier:
        tree = read_tree(version)
        return cls(Encoder(tree.roles, version.read("vocabulary")), tree)


def read_tree(version: Version) -> Trees:
    """Read the tree of a saved model, without its encoder."""
    return Trees(
        version.read("nodes"),
        Roles(**version.notes["roles"]),
        version.notes["model_id"],
    )
