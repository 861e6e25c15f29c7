"""Join prediction requests to the ground-truth labels that arrive later.

A request has ``request_id``, ``prospect_id`` and ``sent_at`` in addition to its features. An outcome
has ``outcome_id``, ``prospect_id``, ``decided_at`` and the label. In both cases, a prospect's later
records supersede the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabclass.functions.sql_text import quote_identifier, quote_identifiers
from tabclass.functions.validity import all_present
from tabclass.operators.joins import lookup_join
from tabclass.operators.ordering import latest_per_key
from tabclass.schema import Roles, require_columns
from tabclass.storage.scratch import checkpoint

PROSPECT_KEY = ("prospect_id",)
REQUEST_VERSION_COLUMNS = ("sent_at", "request_id")
OUTCOME_VERSION_COLUMNS = ("decided_at", "outcome_id")


def get_latest_requests(requests_df: DataFrame) -> DataFrame:
    """Return the latest request for each non-null ``prospect_id``."""
    return latest_per_key(
        requests_df.filter("prospect_id IS NOT NULL"),
        PROSPECT_KEY,
        REQUEST_VERSION_COLUMNS,
    )


def is_valid_outcome(outcomes_df: DataFrame, label_col: str) -> str:
    """Build a SQL condition that checks an outcome has a ``prospect_id``, a label and a ``decided_at``."""
    return all_present(outcomes_df, ["prospect_id", label_col, "decided_at"])


def get_latest_outcomes(outcomes_df: DataFrame, label_col: str) -> DataFrame:
    """Return the latest valid outcome for each prospect."""
    valid_df = outcomes_df.filter(is_valid_outcome(outcomes_df, label_col))
    projected_df = valid_df.selectExpr(
        *PROSPECT_KEY, *OUTCOME_VERSION_COLUMNS, quote_identifier(label_col)
    )
    return latest_per_key(projected_df, PROSPECT_KEY, OUTCOME_VERSION_COLUMNS)


def label_requests(
    requests_df: DataFrame,
    outcomes_df: DataFrame,
    roles: Roles,
    demand: DataFrame | None = None,
) -> DataFrame:
    """Join each prospect's latest outcome to the features of its latest request as of ``decided_at``.

    Outcomes are deduplicated per prospect first, so the join never fans out. ``demand`` optionally holds
    the ``count`` of requests per prospect, which saves a large join from recomputing it.
    """
    require_columns(
        requests_df.columns, [*PROSPECT_KEY, *REQUEST_VERSION_COLUMNS, *roles.features]
    )
    feature_cols = quote_identifiers(
        name for name in requests_df.columns if name in roles.features
    )
    candidates_df = requests_df.selectExpr(
        *PROSPECT_KEY, *REQUEST_VERSION_COLUMNS, *feature_cols
    )
    latest_outcomes_df = checkpoint(get_latest_outcomes(outcomes_df, roles.label))
    joined_df = lookup_join(
        candidates_df,
        latest_outcomes_df,
        PROSPECT_KEY,
        "inner",
        demand=demand,
        is_unique=True,
    )
    as_of_df = joined_df.filter("sent_at <= decided_at")
    return latest_per_key(as_of_df, PROSPECT_KEY, REQUEST_VERSION_COLUMNS).selectExpr(
        *PROSPECT_KEY,
        "request_id",
        "outcome_id",
        "decided_at",
        *feature_cols,
        quote_identifier(roles.label),
    )
