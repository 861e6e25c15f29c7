"""Node path helpers. The root path is ``T``, and each child appends ``L`` or ``R`` to its parent's path."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROOT_PATH = "T"
DEPTH_EXPR = "(length(node_path) - 1)"


def explode_paths(df: DataFrame) -> DataFrame:
    """Explode each row into one row per node from the root down to its ``node_path``.

    The original path is renamed to ``end_path``. ``step`` is 0 at the root, and ``went`` is the
    direction taken next (``L`` or ``R``), or null at the last node.
    """
    steps_df = df.selectExpr("*", f"explode(sequence(0L, {DEPTH_EXPR})) AS step")
    return steps_df.withColumnRenamed("node_path", "end_path").selectExpr(
        "*",
        "left(end_path, step + 1) AS node_path",
        "nullif(substring(end_path, step + 2, 1), '') AS went",
    )
