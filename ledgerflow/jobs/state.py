"""State stored alongside the three staging tables, and helpers shared across jobs."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerflow.functions.times import timestamp_ntz_literal
from ledgerflow.model.entities import ENTITIES, Entity, Frames
from ledgerflow.model.tables import REQUEST_LOG, RESPONSES, TIME, Table
from ledgerflow.operators.keyed import Order
from ledgerflow.sources.data_folder import has_table, read_table
from ledgerflow.sources.folders import list_input_files
from ledgerflow.sources.store import Snapshot, Store, Transaction
from ledgerflow.staging.admission import PROBLEMS_TYPE, prepare_inserts

# Logged requests whose responses have not yet been applied to staging.
UNSETTLED_REQUESTS = Table("unsettled_requests", REQUEST_LOG.columns)
_LAST_REQUEST_ID_KEY = "last request id"


def rejected_rows_table(entity: Entity) -> Table:
    """Return the quarantine table for source rows rejected by the latest load, with the reasons."""
    return Table(
        f"quarantined_{entity.source.name}",
        {**entity.source.columns, "problems": PROBLEMS_TYPE},
    )


def rejected_changes_table(entity: Entity) -> Table:
    """Return the quarantine table for all in-scope CDC changes that fail staging validation, with the reasons."""
    columns = {**entity.feed.columns, "problems": PROBLEMS_TYPE}
    return Table(f"quarantined_{entity.feed.name}", columns, key=("change_seq",))


def applied_changes_table(entity: Entity) -> Table:
    """Return the table that tracks the highest `change_seq` applied to each key.

    Entries are retained after a row is deleted, so a late-arriving change cannot reinsert it.
    """
    key = entity.staged_key
    columns = {
        key: entity.staged.columns[key],
        "change_seq": "bigint",
        "arrived_at": TIME,
    }
    return Table(f"applied_{entity.feed.name}", columns, key=(key,))


def get_keys_captured_since(
    snapshot: Snapshot, entity: Entity, since: datetime | None
) -> DataFrame:
    """Return the keys whose applied change arrived at or after `since`, or all changed keys if it is None."""
    applied_df = snapshot.read(applied_changes_table(entity))
    return (
        applied_df.filter(col("arrived_at") >= timestamp_ntz_literal(since))
        if since
        else applied_df
    )


def read_staging_tables(
    snapshot: Snapshot, entities: Iterable[Entity] = ENTITIES
) -> Frames:
    return {entity: snapshot.read(entity.staged) for entity in entities}


def register_staging_if_missing(
    store: Store, data_dir: str, entities: Iterable[Entity] = ENTITIES
) -> None:
    """Register the staging tables from `data_dir` that the store does not have yet."""
    with store.transaction() as tx:
        register_staging_tables(
            tx, data_dir, [entity for entity in entities if not tx.has(entity.staged)]
        )


def register_staging_tables(
    tx: Transaction, data_dir: str, entities: Iterable[Entity]
) -> None:
    for table in (entity.staged for entity in entities):
        if not has_table(tx.spark, data_dir, table):
            raise FileNotFoundError(
                f"{data_dir} holds no {table.name}; staging is set up by a rebuild"
            )
        tx.adopt(table, list_input_files(read_table(tx.spark, data_dir, table)))


def register_log_if_missing(store: Store, data_dir: str) -> None:
    """Register the request log from `data_dir` if the store has none. Its responses are treated as applied."""
    if store.latest().has(REQUEST_LOG) or not has_table(
        store.spark, data_dir, RESPONSES
    ):
        return
    with store.transaction() as tx:
        tx.adopt(
            REQUEST_LOG, list_input_files(read_table(tx.spark, data_dir, RESPONSES))
        )
        record_last_request_id(tx, REQUEST_LOG)


def get_last_request_id(snapshot: Snapshot) -> int:
    """Return the highest settled request id, which is tracked in metadata to avoid scanning the log."""
    return snapshot.notes.get(_LAST_REQUEST_ID_KEY, 0)


def record_last_request_id(tx: Transaction, requests_table: Table) -> None:
    tx.notes[_LAST_REQUEST_ID_KEY] = max(
        get_last_request_id(tx), _get_max_value(tx, requests_table, "request_id")
    )


def last_id(snapshot: Snapshot, entity: Entity) -> int:
    """Return the last id assigned to a staged row. Inserts save it in metadata, so the table is scanned only once."""
    recorded_id = snapshot.notes.get(f"last id of {entity.name}")
    return (
        _get_max_value(snapshot, entity.staged, "id")
        if recorded_id is None
        else recorded_id
    )


def record_last_id(tx: Transaction, entity: Entity, value: int) -> None:
    tx.notes[f"last id of {entity.name}"] = value


def reserve_ids(tx: Transaction, entity: Entity) -> None:
    """Persist the id high-water mark. Call before deleting staged rows so their ids are never reused."""
    record_last_id(tx, entity, last_id(tx, entity))


def insert_rows(
    tx: Transaction, entity: Entity, df: DataFrame, order: Order = ()
) -> int:
    """Insert mapped rows into staging as pending, continuing the id sequence. Returns the inserted row count."""
    previous_last_id = last_id(tx, entity)
    inserts_df, new_last_id = prepare_inserts(df, previous_last_id, order)
    if new_last_id > previous_last_id:
        tx.append(entity.staged, inserts_df)
    record_last_id(tx, entity, new_last_id)
    return new_last_id - previous_last_id


def save_report(tx: Transaction, name: str, report_df: DataFrame) -> DataFrame:
    """Write a job's report in the same transaction as the change it describes, and return the saved report."""
    table = Table.shaped_like(name, report_df)
    tx.replace(table, report_df)
    return tx.read(table)


def _get_max_value(snapshot: Snapshot, table: Table, column: str) -> int:
    return snapshot.read(table).agg(F.max(column)).first()[0] or 0
