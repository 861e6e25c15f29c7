"""Score streaming requests and join the predictions to their observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabclass.functions.sql_text import cast_to_string
from tabclass.operators.outcomes import is_valid_outcome
from tabclass.operators.selection import filter_scorable_rows
from tabclass.schema import require_columns
from tabclass.streaming.feed import StreamHandle, append_to_folder, deduplicate_stream
from tabclass.trees.model import Trees


def score_requests(
    requests: DataFrame, tree: Trees, output: str, every: str | None = None
) -> StreamHandle:
    """Append predictions to ``<output>/predictions``, deduplicated by ``request_id``."""
    require_columns(requests.columns, ["request_id", "prospect_id"])
    scored_df = tree.score(requests).select(
        "request_id", "prospect_id", "status", "predicted"
    )
    return append_to_folder(
        deduplicate_stream(scored_df, "request_id"), output, "predictions", every
    )


def match_outcomes(
    requests: DataFrame,
    outcomes: DataFrame,
    tree: Trees,
    output: str,
    window_days: int = 30,
    n_salts: int = 4,
    every: str | None = None,
) -> StreamHandle:
    """Join predictions to outcomes decided within ``window_days`` and append to ``<output>/matches``.

    Either side may arrive first and arbitrarily late, so both are buffered in the join state. To limit
    skew, a prospect's rows are spread across time buckets of ``window_days`` and ``n_salts`` salt
    values. Neither parameter may change once the stream has run.
    """
    label = tree.roles.label

    def time_bucket(time_col: str) -> str:
        return f"floor(unix_date(date({time_col})) / {window_days:d})"

    valid_requests = filter_scorable_rows(requests, tree.roles).dropna(
        subset=["prospect_id", "sent_at"]
    )
    scored_df = tree.score(valid_requests).select(
        "request_id", "prospect_id", "sent_at", "predicted"
    )
    # An outcome within the window falls in the request's time bucket or the next one.
    predictions_df = deduplicate_stream(scored_df, "request_id").selectExpr(
        "*",
        f"pmod(hash(request_id), {n_salts:d}) AS salt",
        f"explode(sequence({time_bucket('sent_at')}, {time_bucket('sent_at')} + 1)) AS period",
    )
    valid_outcomes = outcomes.filter(is_valid_outcome(outcomes, label))
    actuals_df = valid_outcomes.selectExpr(
        "outcome_id", "prospect_id", "decided_at", f"{cast_to_string(label)} AS actual"
    )
    salted_actuals_df = deduplicate_stream(actuals_df, "outcome_id").selectExpr(
        "*",
        f"{time_bucket('decided_at')} AS period",
        f"explode(sequence(0, {n_salts - 1})) AS salt",
    )
    matches_df = (
        predictions_df.join(salted_actuals_df, ["prospect_id", "period", "salt"])
        .filter(
            f"decided_at BETWEEN sent_at AND sent_at + INTERVAL {window_days:d} DAYS"
        )
        .selectExpr(
            "request_id",
            "outcome_id",
            "actual",
            "predicted",
            "actual = predicted AS is_right",
        )
    )
    return append_to_folder(matches_df, output, "matches", every)
