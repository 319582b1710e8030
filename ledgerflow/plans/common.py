"""Shared plan utilities: default dates and store initialisation from a data folder."""

from collections.abc import Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from ledgerflow.delivery.receivers import Receiver, MockReceiver
from ledgerflow.jobs.state import (
    register_staging_if_missing,
    last_id,
    read_staging_tables,
)
from ledgerflow.model.entities import ENTITIES, Entity
from ledgerflow.session import map_concurrently
from ledgerflow.sources.scratch import new_temp_folder
from ledgerflow.sources.store import Snapshot, Store
from ledgerflow.staging.overview import union_staging_tables

# Default processing month. Snapshots are taken at its start; the change feeds and log cover the whole month.
FIRST_DAY = date(2025, 9, 1)
LAST_DAY = date(2025, 9, 30)
MID_MONTH = datetime(2025, 9, 16)
MONTH_END = datetime(2025, 10, 1)


def open_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    adopt: Iterable[Entity] = ENTITIES,
) -> Store:
    """Open the store at `store_dir`, or an application-scoped temporary one. Seed missing tables from `data_dir`."""
    store = Store(spark, store_dir or new_temp_folder(spark))
    register_staging_if_missing(store, data_dir, adopt)
    return store


def resolve_receiver(receiver: Receiver | None, store_dir: str | None) -> Receiver:
    """Return `receiver`, defaulting to a mock, which must not mark rows in a persistent store as delivered."""
    if receiver is None and store_dir is not None:
        raise ValueError(
            "Name a receiver to deliver from a store of your own; a rehearsal takes no store_dir"
        )
    return receiver or MockReceiver()


def resolve_sync_time(now: datetime | None, store_dir: str | None) -> datetime | None:
    """Return `now` if given, otherwise None (use the system clock) for a persistent store or `MONTH_END` for a dry run."""
    return now or (None if store_dir else MONTH_END)


def old_id(snapshot: Snapshot) -> Column:
    """Build the `old_id` column from `entity` and `id`: the id, or null for rows inserted since the snapshot."""
    max_ids = map_concurrently(snapshot.spark, partial(last_id, snapshot), ENTITIES)
    is_existing = " OR ".join(
        f"entity = '{entity.name}' AND id <= {max_id}"
        for entity, max_id in max_ids.items()
    )
    return when(expr(is_existing), col("id")).alias("old_id")


def staged_rows(snapshot: Snapshot, entities: Iterable[Entity] = ENTITIES) -> DataFrame:
    """Return a snapshot's staged rows in the common schema of `union_staging_tables`."""
    return union_staging_tables(read_staging_tables(snapshot, entities))
