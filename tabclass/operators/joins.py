"""Lookup joins that choose a strategy by table size and handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, lit
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tabclass.functions.sql_text import any_of, quote_identifier
from tabclass.session import get_shuffle_partitions
from tabclass.storage.scratch import checkpoint, checkpoint_with_sums

# A table is broadcast only if its size is known to be within this threshold.
BROADCAST_BYTES = 64 << 20
# Any key can become hot in a stream, so every key gets at least this many salt buckets.
STREAM_SALT_BUCKETS = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    n_bytes: int | None = None,
    demand: DataFrame | None = None,
    is_unique: bool = False,
) -> DataFrame:
    """Left or inner join ``df`` to ``lookup_df``, which has at most a few rows per join key.

    ``n_bytes`` is an upper bound on the lookup table's size; if omitted, the size is computed first.
    A small table is broadcast. A large one uses a shuffle join, with the most frequent keys salted.

    ``demand`` holds the join keys and a ``count`` proportional to each key's frequency. If omitted,
    it is computed from ``df``. A stream cannot be counted, so in that case every key is salted.

    ``is_unique`` declares one row per key, so the lookup table partitions evenly. If each partition also
    fits the broadcast threshold, a shuffle hash join is used, which avoids sorting and spilling ``df``.
    """
    on = list(on)
    if n_bytes is None:
        n_bytes = size_in_bytes(lookup_df)
    if n_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), on, how)
    if demand is None and not df.isStreaming:
        demand = df.groupBy(*on).count()
    use_hash_join = is_unique and n_bytes <= BROADCAST_BYTES * get_shuffle_partitions(
        df.sparkSession
    )
    return _salted_join(
        df, lookup_df, on, how, demand, "shuffle_hash" if use_hash_join else "merge"
    )


def size_in_bytes(df: DataFrame) -> int:
    return df.selectExpr(f"sum({row_size_expr(df.schema)})").first()[0] or 0


def checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its ``size_in_bytes``, computed in the same pass."""
    checkpointed_df, [n_bytes] = checkpoint_with_sums(df, row_size_expr(df.schema))
    return checkpointed_df, n_bytes


def row_size_expr(schema: StructType) -> str:
    """Build a SQL expression that estimates a row's size in memory, including strings and arrays."""
    return " + ".join(
        [
            "16L",
            *(_value_size_expr(quote_identifier(f.name), f.dataType) for f in schema),
        ]
    )


def _value_size_expr(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, ArrayType):
        element_size = _value_size_expr("item", data_type.elementType)
        return f"coalesce(aggregate({value_expr}, 24L, (total, item) -> total + {element_size}), 8)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _value_size_expr(f"{value_expr}.{quote_identifier(f.name)}", f.dataType)
            for f in data_type
        )
        return " + ".join(["16", *field_sizes])
    return "8"


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str,
    demand: DataFrame | None,
    join_hint: str,
) -> DataFrame:
    """Run a shuffle join in which each hot key gets salt buckets in proportion to its row count.

    With ``p`` shuffle partitions, a key outside the ``p`` most frequent has at most one partition's
    worth of rows, so only those ``p`` keys are salted.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    min_buckets = min(STREAM_SALT_BUCKETS, n_partitions) if df.isStreaming else 1
    if demand is None:
        df, lookup_df = (
            side.withColumn("_salts", lit(min_buckets)) for side in (df, lookup_df)
        )
    else:
        top_keys_df = demand.orderBy(desc("count")).limit(n_partitions)
        hot_buckets_expr = (
            f"CAST(ceil(count / sum(count) OVER () * {n_partitions}) AS INT) AS _salts"
        )
        hot_keys_df = broadcast(
            checkpoint(top_keys_df.selectExpr(*on, hot_buckets_expr))
        )
        df, lookup_df = (side.join(hot_keys_df, on, "left") for side in (df, lookup_df))

    # Salt by partition ID: it is stable across task retries and also spreads exact duplicate rows.
    # Null keys never match, so those rows can go to any partition.
    n_buckets_expr = f"greatest(_salts, {min_buckets})"
    has_null_key = any_of(f"{quote_identifier(name)} IS NULL" for name in on)
    salt_expr = f"pmod(spark_partition_id(), IF({has_null_key}, {n_partitions}, {n_buckets_expr})) AS _salt"
    salted_df = df.selectExpr("* EXCEPT (_salts)", salt_expr)
    replicated_df = lookup_df.selectExpr(
        "* EXCEPT (_salts)", f"explode(sequence(0, {n_buckets_expr} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df.hint(join_hint), [*on, "_salt"], how).drop(
        "_salt"
    )
