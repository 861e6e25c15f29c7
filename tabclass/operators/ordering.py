"""Ordered window operations, partitioned so that a large group does not overload a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tabclass.functions.sql_text import quote_identifiers
from tabclass.session import get_parallelism
from tabclass.storage.scratch import checkpoint

# Groups with more rows than this are range-partitioned before a window function is applied.
WINDOW_ROWS = 1_000_000


def partition_for_window(
    df: DataFrame, by: Sequence[str], order_col: str, max_group_rows: int
) -> DataFrame:
    """Partition ``df`` for ``add_running_totals``, given an upper bound on the group size.

    Small groups are not split. Otherwise the rows are range-partitioned, tagged with their partition
    ID in a ``stripe`` column, and checkpointed so that every downstream step sees the same ranges.
    """
    parallelism = get_parallelism(df.sparkSession)
    if max_group_rows <= WINDOW_ROWS:
        # Windows are expensive relative to their input size, so Spark must not coalesce these partitions.
        return df.repartition(parallelism, *by) if by else df
    partitioned_df = df.repartitionByRange(
        max(parallelism, df.count() // WINDOW_ROWS + 1), *by, order_col
    )
    return checkpoint(partitioned_df.withColumn("stripe", spark_partition_id()))


def window_partition_columns(df: DataFrame, by: Sequence[str]) -> list[str]:
    """Return the columns that identify the bounded-size groups created by ``partition_for_window``."""
    return [*by, "stripe"] if "stripe" in df.columns else list(by)


def add_running_totals(
    df: DataFrame, by: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add running totals to the output of ``partition_for_window``. ``order_col`` must be unique per group.

    Each value column gets ``<col>_through``, its cumulative sum including the current row, and
    ``<col>_total``, its sum over the group. ``next_<order_col>`` is the next row's ``order_col``.
    """
    if "stripe" not in df.columns:
        return df.selectExpr("*", *_window_columns(by, order_col, value_cols))

    partition_cols = window_partition_columns(df, by)
    stripe_totals_df = df.groupBy(*partition_cols).agg(
        F.min(order_col).alias(order_col),
        *(F.sum(value_col).alias(value_col) for value_col in value_cols),
    )
    stripe_offsets_df = stripe_totals_df.selectExpr(
        "*", *_window_columns(by, order_col, value_cols)
    ).selectExpr(*partition_cols, "struct(*) AS _stripe")
    column_exprs = {
        f"next_{order_col}": f"coalesce(next_{order_col}, _stripe.next_{order_col})"
    }
    for value_col in value_cols:
        offset_expr = f"_stripe.{value_col}_through - _stripe.{value_col}"
        column_exprs[f"{value_col}_through"] = f"{value_col}_through + {offset_expr}"
        column_exprs[f"{value_col}_total"] = f"_stripe.{value_col}_total"
    return (
        df.selectExpr("*", *_window_columns(partition_cols, order_col, value_cols))
        .join(stripe_offsets_df, partition_cols)
        .withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
        .drop("_stripe")
    )


def _window_columns(
    by: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> list[str]:
    window = (
        f"PARTITION BY {', '.join(by)} ORDER BY {order_col}"
        if by
        else f"ORDER BY {order_col}"
    )
    frame = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    exprs = [f"lead({order_col}) OVER ({window}) AS next_{order_col}"]
    for value_col in value_cols:
        exprs.append(
            f"sum({value_col}) OVER ({frame} CURRENT ROW) AS {value_col}_through"
        )
        exprs.append(
            f"sum({value_col}) OVER ({frame} UNBOUNDED FOLLOWING) AS {value_col}_total"
        )
    return exprs


def top_k_per_group(
    df: DataFrame, by: Sequence[str], sort_exprs: Sequence[str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group by the SQL ``sort_exprs``, ranked from 1 in ``rank_col``.

    Spark pushes the limit down to each input partition before the shuffle, so even a heavily skewed
    group shuffles at most ``k`` rows per partition.
    """
    window = f"PARTITION BY {', '.join(quote_identifiers(by))} ORDER BY {', '.join(sort_exprs)}"
    ranked_df = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked_df.filter(f"{rank_col} <= {k}").withColumn(
        rank_col, F.expr(f"CAST({rank_col} AS BIGINT)")
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols``. Nulls count as oldest."""
    sort_exprs = [f"{name} DESC NULLS LAST" for name in quote_identifiers(version_cols)]
    return top_k_per_group(df, key_cols, sort_exprs, 1, "_rank").drop("_rank")
