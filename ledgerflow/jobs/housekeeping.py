"""File compaction and unused file detection for a store. These jobs never change row contents."""

from itertools import accumulate

from pyspark.sql.functions import col

from ledgerflow.jobs.settle import editing
from ledgerflow.model.tables import Table
from ledgerflow.session import map_concurrently
from ledgerflow.sources.folders import Folder, plain_path
from ledgerflow.sources.store import Store, Transaction

SMALL_FILE_BYTES = 32 << 20
COMPACTION_INTERVAL_VERSIONS = 32
_LAST_COMPACTION_KEY = "small files merged in version"


def compact(store: Store) -> None:
    """Rewrite every table sorted by key, so that changes to adjacent keys touch few files.

    This shuffles entire tables, so run it off-peak. No other job depends on it.
    """
    with editing(store) as tx:
        map_concurrently(
            tx.spark, lambda table: _merge(tx, table, tx.paths(table)), list(tx.files)
        )


def compact_small_files(
    store: Store, every: int = COMPACTION_INTERVAL_VERSIONS
) -> None:
    """Compact the small files produced by a running service, at most once per `every` versions.

    A file is merged only with smaller files whose combined row count is at least its own. Each rewrite
    of a row therefore at least doubles the size of its file, which bounds write amplification.
    """
    snapshot = store.latest()
    if snapshot.version - snapshot.notes.get(_LAST_COMPACTION_KEY, 0) < every:
        return
    with editing(store) as tx:
        candidate_tables = [
            table for table, paths in tx.files.items() if len(paths) > 2
        ]
        map_concurrently(
            tx.spark,
            lambda table: _merge(tx, table, _select_files_to_compact(tx, table)),
            candidate_tables,
        )
        tx.notes[_LAST_COMPACTION_KEY] = tx.version


def find_unused_files(store: Store, keep_versions: int) -> list[str]:
    """List data files that predate the last `keep_versions` versions and are not referenced by any of them."""
    oldest_version = store.latest().version - max(keep_versions, 1) + 1
    if oldest_version < 1:
        return []
    # Full paths have several equivalent forms. Table-relative paths are canonical and start with the version.
    referenced_paths = {
        _table_relative_path(path)
        for paths in store.at(oldest_version).files.values()
        for path in paths
    }
    all_paths = Folder(store.spark, store.location).matching(
        "tables/*/*/{*.parquet,*/*.parquet}"
    )
    return [
        path
        for path in all_paths
        if (rel_path := _table_relative_path(path)) not in referenced_paths
        and rel_path < f"{oldest_version:010d}"
    ]


def _merge(tx: Transaction, table: Table, paths: list[str]) -> None:
    if len(paths) > 1:
        tx.rewrite(table, paths, table.in_storage_order(tx.read(table, paths)))


def _select_files_to_compact(tx: Transaction, table: Table) -> list[str]:
    small_files_df = (
        tx.spark.read.format("binaryFile")
        .load(tx.paths(table))
        .filter(col("length") < SMALL_FILE_BYTES)
    )
    row_counts = {
        plain_path(uri): 0
        for (uri,) in small_files_df.select("_metadata.file_path").collect()
    }
    if row_counts:
        counts = (
            tx.read(table, row_counts).groupBy("_metadata.file_path").count().collect()
        )
        row_counts.update({plain_path(uri): count for uri, count in counts})
    paths = sorted(row_counts, key=row_counts.get)
    running_totals = enumerate(accumulate(map(row_counts.get, paths)))
    return paths[
        : max(
            (i + 1 for i, total in running_totals if total >= 2 * row_counts[paths[i]]),
            default=0,
        )
    ]


def _table_relative_path(path: str) -> str:
    return path.rpartition("/tables/")[2].partition("/")[2]
