"""Jobs that apply a model to new records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabclass.functions.sql_text import quote_identifiers
from tabclass.functions.validity import missing_column_names
from tabclass.operators.ordering import top_k_per_group
from tabclass.operators.outcomes import get_latest_requests
from tabclass.schema import Field, require_columns
from tabclass.sources.batches import conform_batches
from tabclass.sources.cells import STATUS_TO_REASON
from tabclass.storage.versions import TableSubset, Version, Versions
from tabclass.trees.classifier import Classifier, UnseenPolicy
from tabclass.trees.model import Trees


def score_records(
    model: Classifier,
    records: DataFrame,
    key: str,
    output: str,
    unseen: UnseenPolicy = "refuse",
) -> Version:
    """Publish ``predictions`` with a status for every record, and a ``quarantine`` of rejected records.

    Records are deduplicated. See ``Classifier.score`` for the ``unseen`` category policy.
    """
    require_columns(records.columns, [key, *model.roles.features])
    # Only quarantined rows need their features, which keeps most rows narrow during deduplication.
    features_expr = f"IF(status = 'scored', NULL, struct({', '.join(quote_identifiers(model.roles.features))})) AS _features"
    prediction_cols = [key, "status", "predicted", "yes_share", "n_unseen"]
    input_df = records.selectExpr(
        quote_identifiers(dict.fromkeys([key, *model.roles.features]))
    )
    scored_df = (
        model.score(input_df, unseen)
        .selectExpr(*quote_identifiers(prediction_cols), "offending", features_expr)
        .distinct()
    )
    quarantine_cols = [key, *model.roles.features, "status", "offending"]
    with Versions(records.sparkSession, output).publish(unseen=unseen) as version:
        version.write_divided(
            scored_df.selectExpr("* EXCEPT (_features)", "_features.*"),
            predictions=TableSubset("true", prediction_cols),
            quarantine=TableSubset(
                "status != 'scored'", quarantine_cols, STATUS_TO_REASON
            ),
        )
    return version


def score_batches(
    tree: Trees, batches: DataFrame, fields: Sequence[Field], output: str
) -> Version:
    """Publish ``predictions`` for column-oriented batches, and a ``quarantine`` of rejected batches."""
    records = (
        conform_batches(batches, fields)
        .withColumnRenamed("status", "reason")
        .drop("offending")
    )
    offending_expr = f"{missing_column_names(records, tree.roles.numeric)} AS offending"
    prediction_cols = ["batch_id", "record_no", "status", "predicted", "yes_share"]
    with Versions(batches.sparkSession, output).publish() as version:
        version.write_divided(
            tree.score(records).selectExpr(
                *prediction_cols, offending_expr, "reason", "missing"
            ),
            predictions=TableSubset("record_no >= 0", [*prediction_cols, "offending"]),
            quarantine=TableSubset("record_no < 0", ["batch_id", "reason", "missing"]),
        )
    return version


def build_call_lists(tree: Trees, requests: DataFrame, length: int = 20) -> DataFrame:
    """Return the top ``length`` prospects per branch, ranked by their latest request's ``yes_share``.

    Requests are scored first so that only a few columns are shuffled.
    """
    scored_df = tree.route(requests).select(
        "branch_id", "prospect_id", "request_id", "sent_at", "yes_share"
    )
    eligible_df = get_latest_requests(scored_df).filter(
        "branch_id IS NOT NULL AND yes_share IS NOT NULL"
    )
    order_by = ["yes_share DESC", "prospect_id"]
    ranked_df = top_k_per_group(
        eligible_df, ["branch_id"], order_by, length, "call_rank"
    )
    return ranked_df.select(
        "branch_id", "call_rank", "prospect_id", "request_id", "yes_share"
    )
