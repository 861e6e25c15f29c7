"""Atomic, versioned publishing of a job's output tables.

Each run writes to a new subfolder of its output folder and then adds a numbered commit file that
points to it. Readers use the latest commit. Incomplete runs are never visible, and a rerun supersedes
the previous result without modifying its files. Concurrent writers to a folder are not supported.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabclass.functions.sql_text import literal, names_where, quote_identifiers
from tabclass.session import run_concurrently
from tabclass.storage.folders import Folder

_COMMITS_DIR = "_commits"
_PARTITION_COLUMN = "stored_table"


class NoPublishedVersionError(FileNotFoundError):
    """Raised when a folder has no committed version."""


@dataclass(frozen=True)
class TableSubset:
    """A SQL filter ``condition`` and a projection of ``columns``, with optional aliases in ``renamed``."""

    condition: str
    columns: Sequence[str]
    renamed: dict[str, str] = field(default_factory=dict)

    def of(self, rows: DataFrame) -> DataFrame:
        return (
            rows.filter(self.condition)
            .selectExpr(quote_identifiers(self.columns))
            .withColumnsRenamed(self.renamed)
        )


@dataclass
class Version:
    """The output tables of one run, with JSON-serializable run metadata in ``notes``."""

    number: int
    folder: Folder
    notes: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)

    def write(
        self, name: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write a table as ``parquet`` or ``csv`` and return a DataFrame backed by the written files."""
        folder = self.folder / name
        written_df = {"parquet": folder.write, "csv": folder.write_csv}[file_format](
            rows
        )
        self.tables[name] = {
            "format": file_format,
            "schema": written_df.schema.jsonValue(),
        }
        return written_df

    def write_all(self, **tables: DataFrame) -> None:
        """Write several Parquet tables concurrently."""
        run_concurrently(
            self.folder.spark,
            *(partial(self.write, *table) for table in tables.items()),
        )

    def write_divided(self, rows: DataFrame, **subsets: TableSubset) -> None:
        """Write several Parquet tables in a single pass over ``rows``, avoiding the need to cache it.

        The files share one schema, so columns that belong only to other tables are present but null.
        """
        target_tables = names_where(
            {name: subset.condition for name, subset in subsets.items()}
        )
        # Unlike a filter, a generator is not pushed down below the operators that compute its input.
        routed_df = rows.selectExpr(
            "*", f"explode({target_tables}) AS {_PARTITION_COLUMN}"
        )
        tables_by_column = defaultdict(list)
        for name, subset in subsets.items():
            for column in quote_identifiers(subset.columns):
                tables_by_column[column].append(literal(name))
        masked_cols = (
            f"IF({_PARTITION_COLUMN} IN ({', '.join(names)}), {c}, NULL) AS {c}"
            for c, names in tables_by_column.items()
        )
        base_dir = "_and_".join(subsets)
        routed_df.selectExpr(*masked_cols, _PARTITION_COLUMN).write.parquet(
            (self.folder / base_dir).path, partitionBy=_PARTITION_COLUMN
        )

        for name, subset in subsets.items():
            path = f"{base_dir}/{_PARTITION_COLUMN}={name}"
            (self.folder / path).create()
            schema = (
                rows.selectExpr(quote_identifiers(subset.columns))
                .schema.toNullable()
                .jsonValue()
            )
            self.tables[name] = {
                "format": "parquet",
                "schema": schema,
                "path": path,
                "renamed": subset.renamed,
            }

    def folder_of(self, name: str) -> Folder:
        return self.folder / self.tables[name].get("path", name)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def read(self, name: str) -> DataFrame:
        metadata = self.tables[name]
        folder = self.folder_of(name)
        read_fn = {"parquet": folder.read, "csv": folder.read_csv}[metadata["format"]]
        return read_fn(self.schema(name)).withColumnsRenamed(
            metadata.get("renamed", {})
        )


class Versions:
    """Manages the published versions in one output folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._commits = self.folder / _COMMITS_DIR

    def latest(self) -> Version | None:
        commit_file = self._commits.last_name("[0-9]*.json")
        if commit_file is None:
            return None
        commit = self._commits.read_json(commit_file)
        return Version(
            commit["number"],
            self.folder / commit["folder"],
            commit["notes"],
            commit["tables"],
        )

    def current(self) -> Version:
        """Return the latest version, or raise ``NoPublishedVersionError`` if there is none."""
        version = self.latest()
        if version is None:
            raise NoPublishedVersionError(
                f"nothing has been published in {self.folder.path}"
            )
        return version

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the ``with`` block exits normally."""
        latest = self.latest()
        with self.folder.new_child() as folder:
            version = Version(latest.number + 1 if latest else 1, folder, notes)
            yield version
        commit = {
            "number": version.number,
            "folder": folder.name,
            "notes": version.notes,
            "tables": version.tables,
        }
        self._commits.write_json(f"{version.number:012d}.json", commit)

    def ensure(self, inputs: Any, build_fn: Callable[[Version], Any]) -> Version:
        """Return the current version if it was built from the same ``inputs``, or publish a new one.

        This lets a multi-step job skip its completed steps on restart.
        """
        inputs = json.loads(json.dumps(inputs))
        version = self.latest()
        if version is None or version.notes.get("inputs") != inputs:
            with self.publish(inputs=inputs) as version:
                build_fn(version)
        return version

    def unused_paths(self) -> list[str]:
        """List subfolders of superseded or incomplete runs, for a retention job to delete when idle."""
        latest = self.latest()
        referenced = (
            {latest.folder.name, *latest.notes.get("builds_on", ())}
            if latest
            else set()
        )
        return [
            child.path
            for child in self.folder.random_children()
            if child.name not in referenced
        ]
