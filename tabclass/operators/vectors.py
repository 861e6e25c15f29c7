"""Assemble features into a vector column for ``pyspark.ml`` estimators."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabclass.functions.sql_text import cast_to_double
from tabclass.operators.encoding import UNSEEN_INDEX, Encoder


def with_feature_vector(
    df: DataFrame, encoder: Encoder, output_col: str = "features"
) -> DataFrame:
    """Add a feature vector column. Unseen categories are one-hot encoded as all zeros."""
    numeric_cols = {
        f"_number{i}": expr(cast_to_double(name))
        for i, name in enumerate(encoder.roles.numeric)
    }
    index_cols = {
        name: f"_index{i}" for i, name in enumerate(encoder.roles.categorical)
    }
    one_hot_cols = [f"_block{i}" for i in range(len(index_cols))]
    df = encoder.index(df.withColumns(numeric_cols), index_cols)

    # Map unseen values to an extra last category, which OneHotEncoder drops.
    # Setting the category counts in the column metadata saves it a pass over the data.
    for name, index_col in index_cols.items():
        n_categories = encoder.widths[name]
        df = df.withColumn(
            index_col,
            expr(f"IF({index_col} = {UNSEEN_INDEX}, {n_categories}, {index_col})"),
        )
        df = df.withMetadata(
            index_col, {"ml_attr": {"type": "nominal", "num_vals": n_categories + 1}}
        )
    if one_hot_cols:
        df = (
            OneHotEncoder(inputCols=list(index_cols.values()), outputCols=one_hot_cols)
            .fit(df)
            .transform(df)
        )
    assembled_df = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol=output_col
    ).transform(df)
    return assembled_df.drop(*numeric_cols, *index_cols.values(), *one_hot_cols)
