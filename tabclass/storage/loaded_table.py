"""An incrementally loaded table that applies each load exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabclass.operators.ordering import latest_per_key
from tabclass.storage.versions import Version, Versions

# Compaction threshold: this many parts in the same size tier are merged into one.
MERGE_PARTS = 8


class IncrementalTable:
    """Appends loads or, given a ``key``, upserts them, keeping the highest ``version`` per key.

    Each load writes only its own rows, as a new part; superseded rows are dropped on read and
    during compaction. The cost of a load therefore scales with its own size, not the table's.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        version: Sequence[str] = (),
    ):
        self.versions = Versions(spark, path)
        self._key = key
        self._version = version

    def last_load(self) -> int | None:
        latest = self.versions.latest()
        return latest.notes["load"] if latest else None

    def has(self, load_id: int) -> bool:
        last_load_id = self.last_load()
        return last_load_id is not None and load_id <= last_load_id

    def apply(self, load_id: int, df: DataFrame) -> None:
        """Write ``df`` unless this load was already applied. Load IDs must be increasing."""
        if not self.has(load_id):
            self.add(df, load_id)

    def add(self, df: DataFrame, load_id: int = 0) -> None:
        """Write ``df`` without checking the load ID. Idempotent if the table has a key."""
        latest = self.versions.latest()
        parts = [*latest.notes["builds_on"], latest.folder.name] if latest else []
        with self.versions.publish(
            load=load_id, key=self._key, version=self._version
        ) as version:
            n_retained = len(parts) - _num_parts_to_compact(version.number)
            if parts[n_retained:]:
                df = df.unionByName(self._read(parts[n_retained:], df.schema))
            version.write("rows", _merge_on_read(df, version))
            version.notes["builds_on"] = parts[:n_retained]

    def read(self) -> DataFrame:
        """Read the current snapshot. The key is stored with the table, so readers need only the path."""
        current = self.versions.current()
        previous_parts = current.notes["builds_on"]
        df = self._read([*previous_parts, current.folder.name], current.schema("rows"))
        return _merge_on_read(df, current) if previous_parts else df

    def _read(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        folder = self.versions.folder
        return folder.spark.read.schema(schema).parquet(
            *((folder / p / "rows").path for p in parts)
        )


def _merge_on_read(df: DataFrame, table_version: Version) -> DataFrame:
    key = table_version.notes["key"]
    return latest_per_key(df, key, table_version.notes["version"]) if key else df


def _num_parts_to_compact(n_loads: int) -> int:
    """Return how many of the newest parts the ``n_loads``-th load merges under tiered compaction."""
    n_parts = 0
    while n_loads % MERGE_PARTS == 0:
        n_parts += MERGE_PARTS - 1
        n_loads //= MERGE_PARTS
    return n_parts
