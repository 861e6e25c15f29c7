"""Helpers for starting streaming queries that write to tables.

Spark's checkpoint, in ``<output>/checkpoint``, records the input offsets of each micro-batch. After a
restart the last batch may be replayed with the same ID; a table that already applied it skips it.

``every`` is the trigger interval, such as "1 minute". If omitted, the query processes all available
data and stops.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabclass.session import is_local, get_parallelism
from tabclass.storage.loaded_table import IncrementalTable

# Duplicates and join matches can arrive arbitrarily late, so state must live on disk, not the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamHandle:
    """A running ``query`` and a ``read`` function that returns the current contents of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, regardless of how often or how late duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every duplicate to its key's task. Map-side deduplication
    prevents a hot key, such as from a producer stuck in a retry loop, from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates([key])


def append_to_folder(
    stream_df: DataFrame, output: str, table_name: str, every: str | None
) -> StreamHandle:
    """Append a stream's rows, exactly once, to the Parquet table ``<output>/<table_name>``."""
    spark = stream_df.sparkSession
    path = f"{output}/{table_name}"
    query = _start(
        spark,
        stream_df.writeStream.format("parquet").option("path", path),
        output,
        every,
    )
    return StreamHandle(
        query, lambda: spark.read.schema(stream_df.schema).parquet(path)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each micro-batch's new or updated rows and its ID."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(batch_fn)
    return _start(stream_df.sparkSession, writer, output, every)


def write_batch(table: IncrementalTable, batch_id: int, batch_df: DataFrame) -> None:
    """Idempotently write a micro-batch of a stateful stream to a table.

    A batch that was already applied is still computed, because that is what updates Spark's state store.
    """
    if table.has(batch_id):
        batch_df.write.format("noop").mode("append").save()
    else:
        table.apply(batch_id, batch_df)


def _start(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{output}/checkpoint").trigger(
        **trigger
    )
    default_conf = dict(_STATE_STORE_CONF)
    if is_local(spark):
        # Each shuffle partition has its own state store, and the default 200 is too many for one machine.
        default_conf["spark.sql.shuffle.partitions"] = str(get_parallelism(spark))
    # A query copies the session config when it starts. Values set by the user take precedence.
    with _START_LOCK:
        unset_keys = [key for key in default_conf if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, default_conf[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
