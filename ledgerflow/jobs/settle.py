"""Apply the receiver's responses to staging by marking accepted rows as synced or deleting them."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from ledgerflow.delivery.answers import acceptances
from ledgerflow.functions.flags import mark_synced
from ledgerflow.functions.times import timestamp_ntz_literal
from ledgerflow.jobs.state import (
    UNSETTLED_REQUESTS,
    record_last_request_id,
    reserve_ids,
)
from ledgerflow.model.entities import ENTITIES, Entity
from ledgerflow.model.tables import REQUEST_LOG
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.keyed import semi_join, anti_join, with_key_flag
from ledgerflow.session import map_concurrently, run_concurrently
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.store import Store, Transaction
from ledgerflow.sources.updates import rewrite_matching_files

_SYNC_TIMESTAMP_KEY = "unsettled requests: stamp"
_DELETE_AFTER_SYNC_KEY = "unsettled requests: delete"
_LOG_ORIGIN_KEY = "request log imported from"


def apply_responses(
    tx: Transaction, log_df: DataFrame, now: datetime, delete_after_sync: bool = False
) -> DataFrame:
    """Mark as synced, or delete, all staged rows whose key was accepted in `log_df`.

    This includes all due dates of accepted invoices. Returns the accepted keys as `entity` and `sage_id`.
    """
    accepted_df = materialize(acceptances(log_df).select("entity", "sage_id"))
    key_ranges = dict(
        accepted_df.groupBy("entity")
        .agg(array(F.min("sage_id"), F.max("sage_id")))
        .collect()
    )

    def update_staging_table(entity: Entity) -> None:
        keys_df = accepted_df.filter(col("entity") == entity.posted_as)
        # Keys in a batch tend to be clustered, so a range filter lets the scan skip most files.
        in_range = col(entity.posted_key).between(
            *map(lit, key_ranges[entity.posted_as])
        )
        join_kwargs = {"other": keys_df, "on": entity.posted_key, "other_on": "sage_id"}

        def apply_acceptances(df: DataFrame) -> DataFrame:
            if delete_after_sync:
                return anti_join(df, **join_kwargs)
            return mark_synced(
                with_key_flag(df, "accepted", **join_kwargs),
                col("accepted"),
                timestamp_ntz_literal(now),
            )

        if delete_after_sync:
            reserve_ids(tx, entity)
        rewrite_matching_files(
            tx,
            entity.staged,
            lambda df: semi_join(df.filter(in_range), **join_kwargs),
            apply_acceptances,
        )

    map_concurrently(
        tx.spark,
        update_staging_table,
        [entity for entity in ENTITIES if entity.posted_as in key_ranges],
    )
    return accepted_df


def record_requests(
    tx: Transaction, log_df: DataFrame, now: datetime, delete_after_sync: bool
) -> None:
    """Append requests to the log as unsettled, and save the sync timestamp and delete mode to apply later."""
    timestamped_df = log_df.withColumns(
        {"stamp": timestamp_ntz_literal(now), "logged_in_version": lit(tx.version)}
    )
    tx.adopt(UNSETTLED_REQUESTS, tx.append(REQUEST_LOG, timestamped_df))
    tx.notes.update(
        {
            _SYNC_TIMESTAMP_KEY: now.isoformat(),
            _DELETE_AFTER_SYNC_KEY: delete_after_sync,
        }
    )


def import_requests(
    store: Store,
    responses_df: DataFrame,
    *,
    origin: str,
    now: datetime,
    delete_after_sync: bool = False
) -> None:
    """Initialise the request log from another sender that stopped before applying its responses.

    The next job applies them. Re-importing from the same `origin` is a no-op, because the stale
    responses could otherwise be applied to rows that have changed since.
    """
    snapshot = store.latest()
    if snapshot.notes.get(_LOG_ORIGIN_KEY) == origin:
        return
    if snapshot.has(REQUEST_LOG):
        raise ValueError(
            "Another sender's log can only be imported before the store's first delivery"
        )
    with store.transaction() as tx:
        record_requests(
            tx,
            union_all([responses_df, REQUEST_LOG.empty(tx.spark)]),
            now,
            delete_after_sync,
        )
        tx.notes[_LOG_ORIGIN_KEY] = origin


def apply_pending_responses(store: Store) -> None:
    """Apply any responses that have been logged but not yet applied."""
    if not store.latest().has(UNSETTLED_REQUESTS):
        return
    with store.transaction() as tx:
        synced_at = datetime.fromisoformat(tx.notes.pop(_SYNC_TIMESTAMP_KEY))
        run_concurrently(
            tx.spark,
            lambda: apply_responses(
                tx,
                tx.read(UNSETTLED_REQUESTS),
                synced_at,
                tx.notes.pop(_DELETE_AFTER_SYNC_KEY),
            ),
            lambda: record_last_request_id(tx, UNSETTLED_REQUESTS),
        )
        tx.clear(UNSETTLED_REQUESTS)


@contextmanager
def editing(store: Store) -> Iterator[Transaction]:
    """Apply pending responses, then open a transaction for modifying staged rows.

    Responses identify keys, not row versions. If a row changed while its response was still pending,
    the change would later be marked as delivered without ever being posted.
    """
    apply_pending_responses(store)
    with store.transaction() as tx:
        yield tx
