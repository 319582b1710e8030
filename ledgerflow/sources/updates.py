"""Copy-on-write updates and deletes that rewrite only the affected files of a stored table.

Input DataFrames are evaluated twice, so they should be materialized or cheap to compute.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerflow.model.tables import Table
from ledgerflow.operators.keyed import Keys, semi_join, anti_join
from ledgerflow.sources.folders import plain_path
from ledgerflow.sources.store import Snapshot, Transaction

type Step = Callable[[DataFrame], DataFrame]


def read_with_file_path(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read the table with a `file` column containing each row's source file URI."""
    file_path = col("_metadata.file_path") if snapshot.paths(table) else lit("")
    return snapshot.read(table).withColumn("file", file_path)


def find_matching_files(snapshot: Snapshot, table: Table, filter_fn: Step) -> list[str]:
    """Return the files containing rows that match `filter_fn`. Only the columns it references are read."""
    return [
        plain_path(row.file)
        for row in filter_fn(read_with_file_path(snapshot, table))
        .select("file")
        .distinct()
        .collect()
    ]


def rewrite_matching_files(
    tx: Transaction, table: Table, filter_fn: Step, transform_fn: Step
) -> None:
    """Rewrite the files containing rows that match `filter_fn`, applying `transform_fn` to their full contents."""
    if paths := find_matching_files(tx, table, filter_fn):
        tx.rewrite(table, paths, transform_fn(tx.read(table, paths)))


def upsert(
    tx: Transaction, table: Table, df: DataFrame, replacing: DataFrame | None = None
) -> None:
    """Upsert `df` by table key. `replacing` may supply a superset of its keys, whose extra keys are deleted."""
    key = _table_key(table)
    keys_df = df if replacing is None else replacing
    paths = find_matching_files(
        tx, table, lambda target_df: semi_join(target_df, keys_df, key)
    )
    if paths or not df.isEmpty():
        tx.rewrite(
            table,
            paths,
            anti_join(tx.read(table, paths), keys_df, key).unionByName(
                table.conform(df)
            ),
        )


def delete(tx: Transaction, table: Table, keys_df: DataFrame) -> None:
    """Delete the rows whose key is in `keys_df`."""
    key = _table_key(table)
    rewrite_matching_files(
        tx,
        table,
        lambda df: semi_join(df, keys_df, key),
        lambda df: anti_join(df, keys_df, key),
    )


def _table_key(table: Table) -> Keys:
    if not table.key:
        raise ValueError(f"{table.name} has no key by which rows could be changed")
    return table.key
