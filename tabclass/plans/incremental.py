"""Batch jobs that update a table through incremental loads, in ``arrived_at`` order.

The input must be file-based. Each job tracks a per-file watermark in ``<output_folder>/inputs``. A rerun
resumes partially processed files and ingests every new or modified file, regardless of the timestamps
it contains. Each load is committed separately and is idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tabclass.functions.sql_text import literal
from tabclass.operators import outcomes as pairing
from tabclass.operators.joins import lookup_join, row_size_expr, size_in_bytes
from tabclass.schema import Roles, require_columns
from tabclass.storage.loaded_table import IncrementalTable
from tabclass.storage.scratch import checkpoint
from tabclass.trees.model import Trees

DEFAULT_N_LOADS = 3

_MODIFICATION_TIME_COLUMN = "_metadata.file_modification_time"
_FILE_METADATA_EXPR = f"struct(_metadata.file_path AS path, _metadata.file_size AS size, {_MODIFICATION_TIME_COLUMN} AS modified) AS _file"


def upsert_predictions(
    requests_df: DataFrame,
    tree: Trees,
    output_folder: str,
    n_loads: int = DEFAULT_N_LOADS,
) -> IncrementalTable:
    """Upsert the prediction for each prospect's latest request into ``<output_folder>/predictions``.

    Requests with a null ``prospect_id`` go to ``<output_folder>/quarantine``.
    """
    spark = requests_df.sparkSession
    target_table = IncrementalTable(
        spark,
        f"{output_folder}/predictions",
        pairing.PROSPECT_KEY,
        pairing.REQUEST_VERSION_COLUMNS,
    )
    quarantine_table = IncrementalTable(
        spark, f"{output_folder}/quarantine", ["request_id"], ["arrived_at"]
    )
    output_cols = ["prospect_id", "request_id", "sent_at", "predicted", "yes_share"]

    for load_df in iter_pending_loads(requests_df, output_folder, n_loads):
        quarantine_table.add(
            load_df.filter("prospect_id IS NULL").selectExpr(
                "*", "'no_prospect' AS reason"
            )
        )
        target_table.add(
            tree.score(load_df.filter("prospect_id IS NOT NULL")).select(output_cols)
        )
    return target_table


def merge_outcomes(
    requests_df: DataFrame,
    outcomes_df: DataFrame,
    roles: Roles,
    output_folder: str,
    n_loads: int = DEFAULT_N_LOADS,
) -> IncrementalTable:
    """Upsert one training row per prospect, labelled by its latest outcome, into ``<output_folder>/labelled``.

    Outcomes that are ``incomplete`` or precede all of their prospect's requests (``no_request``) go
    to ``<output_folder>/quarantine``.
    """
    spark = requests_df.sparkSession
    target_table = IncrementalTable(
        spark,
        f"{output_folder}/labelled",
        pairing.PROSPECT_KEY,
        pairing.OUTCOME_VERSION_COLUMNS,
    )
    quarantine_table = IncrementalTable(
        spark, f"{output_folder}/quarantine", ["outcome_id"], ["arrived_at"]
    )
    agg_exprs = F.expr("min(sent_at) AS first_sent_at"), F.expr("count(*) AS count")
    request_stats_df = checkpoint(requests_df.groupBy("prospect_id").agg(*agg_exprs))
    first_sent_df = request_stats_df.drop("count")
    first_sent_bytes = size_in_bytes(first_sent_df)
    reason_expr = f"""CASE WHEN NOT {pairing.is_valid_outcome(outcomes_df, roles.label)} THEN 'incomplete'
                      WHEN (first_sent_at <= decided_at) IS NOT TRUE THEN 'no_request' END AS reason"""

    for load_df in iter_pending_loads(outcomes_df, output_folder, n_loads):
        joined_df = lookup_join(
            load_df,
            first_sent_df,
            pairing.PROSPECT_KEY,
            n_bytes=first_sent_bytes,
            is_unique=True,
        )
        rejected_df = joined_df.selectExpr(
            "* EXCEPT (first_sent_at)", reason_expr
        ).filter("reason IS NOT NULL")
        quarantine_table.add(rejected_df)
        target_table.add(
            pairing.label_requests(requests_df, load_df, roles, demand=request_stats_df)
        )
    return target_table


def iter_pending_loads(
    source_df: DataFrame, output_folder: str, n_loads: int
) -> Iterator[DataFrame]:
    """Yield the rows not yet ingested into ``output_folder`` as up to ``n_loads`` loads of similar size.

    A load is marked as processed when the next is requested. Rows with a null ``arrived_at`` go in the last.
    """
    require_columns(source_df.columns, ["arrived_at"])
    if n_loads < 1:
        raise ValueError("at least one load is needed")
    progress_table = IncrementalTable(
        source_df.sparkSession,
        f"{output_folder}/inputs",
        ["_file"],
        ["_is_done", "_through"],
    )
    arrived_at_type = dict(source_df.dtypes)["arrived_at"]
    files_df = source_df.selectExpr(_FILE_METADATA_EXPR).distinct()
    if progress_table.last_load() is None:
        files_df = files_df.selectExpr(
            "*", "false AS _is_done", f"CAST(NULL AS {arrived_at_type}) AS _through"
        )
    else:
        files_df = files_df.join(progress_table.read(), "_file", "left").filter(
            "_is_done IS NOT TRUE"
        )
    files_df = checkpoint(files_df)
    file_stats_df = files_df.selectExpr(
        "unix_micros(min(_file.modified))", f"sum({row_size_expr(files_df.schema)})"
    )
    min_modified_micros, n_bytes = file_stats_df.first()
    if min_modified_micros is None:
        if progress_table.last_load() is None:
            # An empty first load initialises the table schemas.
            yield source_df.limit(0)
            progress_table.add(files_df)
        return

    # Spark pushes the modification time filter down to the file listing, so older files are not opened.
    recent_df = source_df.filter(
        f"{_MODIFICATION_TIME_COLUMN} >= timestamp_micros({min_modified_micros})"
    ).selectExpr("*", _FILE_METADATA_EXPR)
    pending_df = lookup_join(recent_df, files_df, ["_file"], "inner", n_bytes).filter(
        "(arrived_at <= _through) IS NOT TRUE"
    )
    pending_df = pending_df.drop(*files_df.columns)
    quantile_exprs = [
        f"percentile_approx(arrived_at, {i / n_loads})" for i in range(1, n_loads)
    ]
    *cutoffs, max_arrived_at = pending_df.selectExpr(
        *(f"string({expr})" for expr in [*quantile_exprs, "max(arrived_at)"])
    ).first()
    for cutoff in dict.fromkeys(
        cutoff for cutoff in cutoffs if cutoff != max_arrived_at
    ):
        watermark_expr = f"CAST({literal(cutoff)} AS {arrived_at_type})"
        yield pending_df.filter(f"arrived_at <= {watermark_expr}")
        progress_table.add(
            files_df.selectExpr(
                "_file",
                "false AS _is_done",
                f"greatest(_through, {watermark_expr}) AS _through",
            )
        )
        pending_df = pending_df.filter(
            f"arrived_at > {watermark_expr} OR arrived_at IS NULL"
        )
    yield pending_df
    progress_table.add(files_df.withColumn("_is_done", lit(True)))
