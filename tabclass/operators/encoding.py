"""One-hot encoding of features and indexing of class labels.

The vocabulary is a table, so columns can have any cardinality. The encoding is sparse: a categorical
feature is stored as the index of its active indicator, and zero indicators are never materialized.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tabclass.functions.sql_text import (
    any_of,
    array_of,
    cast_to_double,
    cast_to_string,
    literal,
    names_where,
    explode_with_index,
    quote_identifier,
    stack_columns,
    string_array,
)
from tabclass.functions.validity import require_features
from tabclass.operators.joins import lookup_join, row_size_expr
from tabclass.operators.ordering import partition_for_window, add_running_totals
from tabclass.schema import Roles, require_columns
from tabclass.storage.scratch import checkpoint

# The index assigned to null and out-of-vocabulary values.
UNSEEN_INDEX = -1

# Columns within both limits are encoded with an inline expression; larger ones use a lookup join.
INLINE_CATEGORIES = 64
MAX_INLINE_BYTES = 64 << 10


class UnseenCategoryError(ValueError):
    """A record has a category that the encoder was not fitted on."""


class Encoder:
    """Indexes the values of each categorical feature and of the label, in code point order.

    In the feature matrix the numeric features take the first slots, followed by one block of
    indicators for each categorical feature.
    """

    def __init__(self, roles: Roles, counts_df: DataFrame):
        """``counts_df`` is a materialized table with a count ``n`` per ``column_name`` and ``category``."""
        self.roles = roles
        self.counts = counts_df
        columns = (*roles.categorical, roles.label)
        self.widths = dict.fromkeys(columns, 0)
        self._bytes = dict.fromkeys(columns, 0)
        sizes_df = counts_df.groupBy("column_name").agg(
            expr("count(*)"), expr(f"sum({row_size_expr(counts_df.schema)})")
        )
        for name, width, n_bytes in sizes_df.collect():
            self.widths[name], self._bytes[name] = width, n_bytes

        offsets = list(
            accumulate(
                map(self.widths.get, roles.categorical), initial=len(roles.numeric)
            )
        )
        self.n_slots = offsets.pop()
        self.first_slots = dict(zip(roles.categorical, offsets))
        self._listed = self._list_narrow_columns()

    @classmethod
    def fit(cls, df: DataFrame, roles: Roles) -> Encoder:
        """Learn every non-null value of the categorical features and the label, in one pass."""
        require_features(df, roles)
        counts_df = aggregate_by_category(
            df, [*roles.categorical, roles.label], ["count(*) AS n"]
        )
        return cls(roles, checkpoint(counts_df.filter("category IS NOT NULL")))

    @property
    def n_classes(self) -> int:
        return self.widths[self.roles.label]

    def vocabulary(self) -> DataFrame:
        """Return ``column_name, category, category_index, slot, n`` for every categorical feature value."""
        names = string_array(self.first_slots)
        offsets = array_of(map(literal, self.first_slots.values()), "BIGINT")
        return self._numbered.filter(
            f"column_name != {literal(self.roles.label)}"
        ).selectExpr(
            "column_name",
            "category",
            "category_index",
            f"map_from_arrays({names}, {offsets})[column_name] + category_index AS slot",
            "n",
        )

    def index(self, df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """For each ``column: output column`` pair, add the value's category index, or ``UNSEEN_INDEX``."""
        require_columns(df.columns, output_cols)
        inline_exprs = []
        for name, output_col in output_cols.items():
            if name in self._listed:
                position = f"array_position({string_array(self._listed[name])}, {cast_to_string(name)})"
                inline_exprs.append(
                    f"coalesce({position} - 1, {UNSEEN_INDEX}) AS {output_col}"
                )
            else:
                keyed_df = df.selectExpr("*", f"{cast_to_string(name)} AS _category")
                df = self._join(
                    keyed_df,
                    name,
                    "_category",
                    f"coalesce(_index, {UNSEEN_INDEX}) AS {output_col}",
                )
        return df.selectExpr("*", *inline_exprs)

    def decode(
        self, df: DataFrame, index_exprs: Mapping[str, str], output_col: str
    ) -> DataFrame:
        """Add ``output_col``: the category for each row's single non-null ``column: index expression``."""
        inline_exprs, joined_cols = [], []
        for name, index_expr in index_exprs.items():
            if name in self._listed:
                inline_exprs.append(
                    f"get({string_array(self._listed[name])}, CAST({index_expr} AS INT))"
                )
            else:
                joined_cols.append(f"_decoded{len(joined_cols)}")
                keyed_df = df.selectExpr("*", f"CAST({index_expr} AS BIGINT) AS _index")
                df = self._join(
                    keyed_df, name, "_index", f"_category AS {joined_cols[-1]}"
                )
        coalesce_args = ", ".join([*inline_exprs, *joined_cols, "CAST(NULL AS STRING)"])
        return df.selectExpr("*", f"coalesce({coalesce_args}) AS {output_col}").drop(
            *joined_cols
        )

    def class_index(self, label: str) -> int:
        """Return the index of a class label, or ``UNSEEN_INDEX``."""
        classes = self._listed.get(self.roles.label)
        if classes is not None:
            return classes.index(label) if label in classes else UNSEEN_INDEX
        row = (
            self._values_of(self.roles.label)
            .filter(f"_category = {literal(label)}")
            .first()
        )
        return row["_index"] if row else UNSEEN_INDEX

    def compact(self, df: DataFrame, *passthrough_exprs: str) -> DataFrame:
        """Select ``passthrough_exprs`` and a ``features`` array of numeric values, then category indexes.

        This is a row of the feature matrix with one entry per feature instead of one per slot.
        """
        require_features(df, self.roles)
        index_cols = self._feature_targets
        features = array_of(
            map(cast_to_double, [*self.roles.numeric, *index_cols.values()]), "DOUBLE"
        )
        return self.index(df, index_cols).selectExpr(
            *passthrough_exprs, f"{features} AS features"
        )

    def slot_of(self, feature_idx: str, value_expr: str) -> str:
        """Return a SQL expression that maps an entry of the ``compact`` features to its slot."""
        n_numeric = len(self.roles.numeric)
        offsets = array_of(
            map(literal, [*range(n_numeric), *self.first_slots.values()]), "BIGINT"
        )
        return f"{offsets}[{feature_idx}] + IF({feature_idx} < {n_numeric}, 0, bigint({value_expr}))"

    def one_hot(self, df: DataFrame, key: str) -> DataFrame:
        """Return the active indicator's index and the vector ``width`` per row and categorical feature."""
        index_cols = self._feature_targets
        widths = array_of((literal(self.widths[name]) for name in index_cols), "BIGINT")
        explode_expr = (
            f"posexplode({array_of(index_cols.values(), 'BIGINT')}) AS (_no, hot_index)"
        )
        columns = (
            f"{string_array(index_cols)}[_no] AS column_name",
            "hot_index",
            f"{widths}[_no] AS width",
        )
        return (
            self.index(df, index_cols)
            .selectExpr(quote_identifier(key), explode_expr)
            .selectExpr(quote_identifier(key), *columns)
        )

    def matrix(self, df: DataFrame, key: str) -> DataFrame:
        """Return the non-zero cells of the feature matrix in coordinate format: ``key, slot, value``.

        A null or unseen category leaves its whole block zero.
        """
        is_numeric = f"_no < {len(self.roles.numeric)}"
        slot = self.slot_of("_no", "_entry")
        value = f"IF({is_numeric}, _entry, 1D)"
        return (
            self.compact(df, quote_identifier(key))
            .selectExpr(
                quote_identifier(key), explode_with_index("features", "_no", "_entry")
            )
            .filter(f"_entry IS DISTINCT FROM IF({is_numeric}, 0D, {UNSEEN_INDEX}D)")
            .selectExpr(quote_identifier(key), f"{slot} AS slot", f"{value} AS value")
        )

    def mark_unseen(self, df: DataFrame) -> DataFrame:
        """Add ``unseen``: the names of the categorical features whose value is null or out of vocabulary."""
        index_cols = self._feature_targets
        unseen_expr = names_where(
            {
                name: f"{index_col} = {UNSEEN_INDEX}"
                for name, index_col in index_cols.items()
            }
        )
        flagged_df = self.index(df, index_cols).selectExpr(
            "*", f"{unseen_expr} AS unseen"
        )
        return flagged_df.drop(*index_cols.values())

    def unseen_report(self, df: DataFrame, key: str) -> DataFrame:
        """Return each unseen value with its distinct key count and minimum key."""
        unseen_df = self._unseen_cells(df, key).distinct()
        return unseen_df.groupBy("column_name", "category").agg(
            expr("count(*) AS n"), F.min(quote_identifier(key)).alias(f"first_{key}")
        )

    def require_seen(self, df: DataFrame) -> None:
        """Raise ``UnseenCategoryError`` with the column and value if any category is null or unseen."""
        unseen_row = self._unseen_cells(df).first() if self.roles.categorical else None
        if unseen_row is not None:
            raise UnseenCategoryError(
                f"unseen category in {unseen_row.column_name}: {unseen_row.category!r}"
            )

    @property
    def _feature_targets(self) -> dict[str, str]:
        return {name: f"_index{i}" for i, name in enumerate(self.roles.categorical)}

    @cached_property
    def _numbered(self) -> DataFrame:
        return index_categories(self.counts, max(self.widths.values()))

    def _unseen_cells(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        index_cols = self._feature_targets
        stack_exprs = {
            name: f"{cast_to_string(name)}, {index_col}"
            for name, index_col in index_cols.items()
        }
        return (
            self.index(df, index_cols)
            .filter(
                any_of(
                    f"{index_col} = {UNSEEN_INDEX}" for index_col in index_cols.values()
                )
            )
            .selectExpr(
                *map(quote_identifier, passthrough_cols),
                stack_columns(stack_exprs, "column_name", "category, _index"),
            )
            .filter(f"_index = {UNSEEN_INDEX}")
            .drop("_index")
        )

    def _values_of(self, name: str) -> DataFrame:
        categories_df = self._numbered.filter(f"column_name = {literal(name)}")
        return categories_df.selectExpr(
            "category AS _category", "category_index AS _index", "n AS count"
        )

    def _join(
        self, df: DataFrame, name: str, join_key: str, output_expr: str
    ) -> DataFrame:
        lookup_df = self._values_of(name)
        # A stream's hot keys cannot be counted in advance, so estimate them from the training counts.
        key_counts_df = lookup_df if df.isStreaming else None
        joined_df = lookup_join(
            df,
            lookup_df.drop("count"),
            [join_key],
            n_bytes=self._bytes[name],
            demand=key_counts_df,
        )
        return joined_df.selectExpr("* EXCEPT (_category, _index)", output_expr)

    def _list_narrow_columns(self) -> dict[str, list[str]]:
        inline_vocab: dict[str, list[str]] = {
            name: []
            for name, width in self.widths.items()
            if width <= INLINE_CATEGORIES and self._bytes[name] <= MAX_INLINE_BYTES
        }
        inline_df = self.counts.filter(
            f"array_contains({string_array(inline_vocab)}, column_name)"
        )
        for name, category in sorted(
            inline_df.select("column_name", "category").collect()
        ):
            inline_vocab[name].append(category)
        return inline_vocab


def aggregate_by_category(
    df: DataFrame,
    columns: Sequence[str],
    agg_exprs: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the SQL ``agg_exprs`` per ``column_name`` and ``category`` for several columns in one pass."""
    require_columns(df.columns, columns)
    values = array_of(map(cast_to_string, columns), "STRING")
    return (
        df.selectExpr("*", f"posexplode({values}) AS (_column_no, _category)")
        .groupBy("_column_no", "_category", *map(quote_identifier, by))
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            f"{string_array(columns)}[_column_no] AS column_name",
            "_category AS category",
            "* EXCEPT (_column_no, _category)",
        )
    )


def index_categories(categories_df: DataFrame, max_width: int) -> DataFrame:
    """Add ``category_index``: the zero-based rank of each distinct ``category`` within its ``column_name``."""
    partitioned_df = partition_for_window(
        categories_df.selectExpr("*", "1L AS one"),
        ["column_name"],
        "category",
        max_width,
    )
    ranked_df = add_running_totals(partitioned_df, ["column_name"], "category", ["one"])
    return ranked_df.selectExpr(
        *categories_df.columns, "one_through - 1 AS category_index"
    )
