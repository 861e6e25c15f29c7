"""SparkSession setup and helpers for partitioning, concurrency and caching."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The JVM does not JIT-compile methods above this size, which codegen can exceed on very wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Training reuses the same generated classes at every tree level, more than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Per-session class loaders would force every fit and stream to recompile those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# Spark targets one input split per core, subject to this default minimum split size.
_MIN_SPLIT_BYTES = 4 << 20


def build_session(
    app_name: str = "tabclass",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended config. The library also works with any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_child_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext with SQL config overrides, leaving ``spark`` unchanged."""
    child_session = spark.newSession()
    defaults = child_session.conf.getAll
    for key, value in {**spark.conf.getAll, **conf_overrides}.items():
        # Skip static Spark configs, which are fixed per application; filesystem configs can still be set.
        if defaults.get(key) != value and (
            child_session.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            child_session.conf.set(key, value)
    return child_session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_partitions(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to yield one split per core; return larger scans unchanged."""
    parallelism = get_parallelism(scan_df.sparkSession)
    estimated_bytes = (
        scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        scan_df.repartition(parallelism)
        if estimated_bytes < parallelism * _MIN_SPLIT_BYTES
        else scan_df
    )


def with_fixed_partitions(scan_df: DataFrame) -> DataFrame:
    """Pin a scan's partitioning so it is identical across actions, even if the cluster is resized."""
    spark = scan_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan_df._jdf.rdd(), scan_df._jdf.schema()),
        spark,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
