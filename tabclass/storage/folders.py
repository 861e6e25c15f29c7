"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# These options round-trip any string through CSV: null is an empty field, and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Folder:
    """A path bound to a Spark session. Writes never overwrite existing data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def create(self) -> None:
        """Create the folder if it does not exist."""
        fs, path = self._locate()
        fs.mkdirs(path)

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` as Parquet and return a DataFrame backed by the written files."""
        rows.write.parquet(self.path, partitionBy=list(partition_by) or None)
        return self.read(rows.schema)

    def read(self, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        return (reader if schema is None else reader.schema(schema)).parquet(self.path)

    def write_csv(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as CSV with headers and return a DataFrame backed by the written files."""
        rows.write.options(**_CSV_OPTIONS).csv(self.path)
        return self.read_csv(rows.schema)

    def read_csv(self, schema: StructType) -> DataFrame:
        """Read CSV files written by ``write_csv``."""
        # The reader converts any string equal to nullValue to null, so use a random sentinel.
        return self.spark.read.options(**_CSV_OPTIONS).csv(
            self.path,
            schema,
            multiLine=True,
            nullValue=uuid.uuid4().hex,
            mode="FAILFAST",
        )

    def write_json(self, name: str, content: Any) -> None:
        """Atomically write a small JSON file. Raises ``FileExistsError`` if it already exists."""
        fs, target_path = (self / name)._locate()
        _, temp_path = (self / f"_{uuid.uuid4().hex}.pending")._locate()
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def read_json(self, name: str) -> Any:
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches a glob pattern, or None."""
        fs, path = (self / pattern)._locate()
        matches = fs.globStatus(path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def random_children(self) -> list[Folder]:
        """List the UUID-named subfolders, such as those created by ``new_child``."""
        fs, path = (self / ("[0-9a-f]" * 32))._locate()
        return [
            self / status.getPath().getName() for status in fs.globStatus(path) or ()
        ]

    @contextmanager
    def new_child(self, keep: bool = True) -> Iterator[Folder]:
        """Yield a new UUID-named subfolder. It is deleted on failure, or on any exit if ``keep`` is false."""
        child = self / uuid.uuid4().hex
        succeeded = False
        try:
            yield child
            succeeded = True
        finally:
            if not (succeeded and keep):
                fs, path = child._locate()
                fs.delete(path, True)

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def url_path(self) -> str:
        """Return the absolute, URL-encoded path as it appears in the file URLs that Spark reports."""
        fs, path = self._locate()
        return fs.makeQualified(path).toUri().getRawPath()

    def _locate(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this folder."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
