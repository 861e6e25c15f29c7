"""Quantile binning to bound the cost of the split search on high-cardinality features.

An exact search shuffles one count per distinct value, which is about one per row for a continuous
feature. Rounding each value up to the next of a fixed number of quantiles bounds the shuffle size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tabclass.functions.sql_text import array_of, literal
from tabclass.operators import ordering
from tabclass.schema import Roles
from tabclass.storage.scratch import checkpoint


@dataclass(frozen=True)
class Bins:
    """Ascending upper bin edges for each binned feature, keyed by ``feature_no``."""

    n_features: int
    edges: dict[int, list[float]] = field(default_factory=dict)

    @classmethod
    def fit(cls, examples: DataFrame, roles: Roles, max_bins: int) -> Bins:
        """Fit roughly equal-frequency bins to numeric features with over ``max_bins`` distinct values.

        The edges are exact quantiles, so they depend only on the data and not on its partitioning.
        """
        explode_expr = f"posexplode(slice(features, 1, {len(roles.numeric)})) AS (feature_no, value)"
        counts_df = checkpoint(
            examples.selectExpr(explode_expr).groupBy("feature_no", "value").count()
        )
        high_cardinality = {
            i: n
            for i, n in counts_df.groupBy("feature_no").count().collect()
            if n > max_bins
        }
        if not high_cardinality:
            return cls(len(roles.features))
        to_bin_df = counts_df.filter(col("feature_no").isin(*high_cardinality))
        partitioned_df = ordering.partition_for_window(
            to_bin_df, ["feature_no"], "value", max(high_cardinality.values())
        )
        bin_index = f"CAST({{}} AS DECIMAL(19, 0)) * {max_bins} DIV count_total".format
        quantiles_df = (
            ordering.add_running_totals(
                partitioned_df, ["feature_no"], "value", ["count"]
            )
            .filter(
                f"{bin_index('count_through')} > {bin_index('count_through - count')}"
            )
            .groupBy("feature_no")
            .agg(expr("sort_array(collect_list(value))"))
        )
        edges = {
            i: [*quantiles[:-1], math.inf]
            for i, quantiles in sorted(quantiles_df.collect())
        }
        return cls(len(roles.features), edges)

    def snap(self, examples: DataFrame) -> DataFrame:
        """Replace each value of a binned feature with the upper edge of its bin."""
        if not self.edges:
            return examples
        # Bucketizer's bins include their lower bound, so start each one just above the previous edge.
        splits = [
            [-math.inf, *(math.nextafter(e, math.inf) for e in edges)]
            for edges in self.edges.values()
        ]
        input_cols = {f"_raw{i}": expr(f"features[{i}]") for i in self.edges}
        output_cols = [f"_bin{i}" for i in self.edges]
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=list(input_cols), outputCols=output_cols
        )
        feature_exprs = (
            (
                f"{_array_literal(self.edges[i])}[int(_bin{i})]"
                if i in self.edges
                else f"features[{i}]"
            )
            for i in range(self.n_features)
        )
        binned_df = bucketizer.transform(examples.withColumns(input_cols))
        return binned_df.withColumn(
            "features", expr(array_of(feature_exprs, "DOUBLE"))
        ).drop(*input_cols, *output_cols)

    def pin_thresholds(self, splits: DataFrame) -> DataFrame:
        """Use the bin edge as a binned feature's threshold, since a midpoint would split the next bin."""
        is_binned = (
            f"array_contains({array_of(map(str, self.edges), 'INT')}, feature_no)"
        )
        return splits.withColumn(
            "next_value", expr(f"IF({is_binned}, value, next_value)")
        )


def _array_literal(values: list[float]) -> str:
    """Build a SQL array of doubles from one string, which parses far faster than thousands of literals."""
    return f"CAST(split({literal(' '.join(map(repr, values)))}, ' ') AS ARRAY<DOUBLE>)"
