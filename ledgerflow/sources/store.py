"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet has no cross-table transactions, so every write goes to a new directory and a numbered
JSON manifest in `versions/` lists each table's files. Creating the manifest is the commit: a job that
fails before then leaves only unreferenced files. Reading a table is a plain scan of its files.
Files are never overwritten or deleted, and a store supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerflow.model.tables import Table
from ledgerflow.sources.folders import Folder, list_input_files

# Directory suffix that distinguishes appended rows from rewritten ones.
_ADDED = "added"


@dataclass
class Snapshot:
    """Each table's files at a given version, plus the job progress metadata in `notes`."""

    spark: SparkSession
    location: str
    version: int = 0
    files: dict[Table, list[str]] = field(default_factory=dict)
    notes: dict[str, int | str | None] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        return table in self.files

    def paths(self, table: Table) -> list[str]:
        return self.files.get(table, [])

    def read(self, table: Table, paths: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the files in `paths`. A table that was never written is empty."""
        paths = self.paths(table) if paths is None else paths
        return (
            self.spark.read.schema(table.ddl).parquet(*paths)
            if paths
            else table.empty(self.spark)
        )


class Transaction(Snapshot):
    """An uncommitted version that reads its own writes. Threads may write to different tables concurrently."""

    def adopt(self, table: Table, paths: Collection[str]) -> None:
        """Register existing Parquet files without copying or modifying them. The files must stay in place."""
        self.files[table] = [*self.paths(table), *paths]

    def append(self, table: Table, df: DataFrame) -> list[str]:
        """Append `df` to the table and return the paths of the new files."""
        paths = self._write(table, df, _ADDED)
        self.adopt(table, paths)
        return paths

    def rewrite(self, table: Table, paths: Collection[str], df: DataFrame) -> None:
        """Replace the table's files in `paths` with the contents of `df`."""
        old_paths = set(paths)
        new_paths = self._write(table, df, "rewritten")
        self.files[table] = [
            path for path in self.paths(table) if path not in old_paths
        ] + new_paths

    def replace(self, table: Table, df: DataFrame) -> None:
        self.rewrite(table, self.paths(table), df)

    def clear(self, table: Table) -> None:
        self.files.pop(table, None)

    def _write(self, table: Table, df: DataFrame, suffix: str) -> list[str]:
        output_dir = f"{self.location}/tables/{table.name}/{self.version:010d}-{uuid.uuid4().hex}-{suffix}"
        df = table.conform(df)
        if table.kept_apart:
            df.withColumn("apart", expr(table.kept_apart)).write.partitionBy(
                "apart"
            ).parquet(output_dir)
        else:
            df.write.parquet(output_dir)
        return list_input_files(self.read(table, [output_dir]))


class Store:
    """A collection of versioned tables under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._versions = Folder(spark, f"{self.location}/versions")
        self._newest = Snapshot(spark, self.location)

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty version 0 for a new store."""
        version = self._last_version()
        if version != self._newest.version:
            self._newest = self.at(version)
        return self._newest

    def at(self, version: int) -> Snapshot:
        manifest = json.loads(self._versions.read_text(_version_filename(version)))
        files = {
            Table(**entry["table"]): entry["files"] for entry in manifest["tables"]
        }
        return Snapshot(self.spark, self.location, version, files, manifest["notes"])

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes as one version, unless it raises or another writer commits first."""
        base = self.latest()
        location = Folder(self.spark, self.location).full_path()
        tx = Transaction(
            self.spark, location, base.version + 1, dict(base.files), dict(base.notes)
        )
        yield tx
        if (tx.files, tx.notes) != (base.files, base.notes):
            tables = [
                {"table": asdict(table), "files": paths}
                for table, paths in tx.files.items()
            ]
            self._versions.publish(
                _version_filename(tx.version),
                json.dumps({"tables": tables, "notes": tx.notes}).encode(),
            )

    def additions(self, table: Table) -> str:
        """Return a glob matching all past and future appends to the table, for use as a streaming source."""
        return f"{self.location}/tables/{table.name}/*-{_ADDED}"

    def _last_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids listing them all."""

        def is_missing(version: int) -> bool:
            return not self._versions.holds(_version_filename(version))

        lower_bound, step = self._newest.version, 1
        while not is_missing(lower_bound + step):
            lower_bound, step = lower_bound + step, step * 2
        return lower_bound + bisect_left(
            range(lower_bound + 1, lower_bound + step), True, key=is_missing
        )


def _version_filename(version: int) -> str:
    return f"{version:010d}.json"
