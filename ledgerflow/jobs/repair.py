"""Idempotent repair jobs for staging. Each job returns a report of its findings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerflow.functions.flags import mark_pending, is_synced
from ledgerflow.jobs.settle import editing
from ledgerflow.jobs.state import get_keys_captured_since, save_report, reserve_ids
from ledgerflow.model.entities import (
    DEFAULT_RULES,
    DUE_DATES,
    ENTITIES,
    INVOICES,
    Entity,
    Frames,
    Rules,
)
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.keyed import semi_join, anti_join, lookup
from ledgerflow.session import map_concurrently
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.store import Store
from ledgerflow.sources.updates import delete, upsert
from ledgerflow.staging.overview import union_staging_tables
from ledgerflow.staging.repairs import (
    find_duplicate_rows,
    resynced_rows,
    find_orphaned_due_dates,
    find_partially_synced_invoices,
    resolve_duplicates,
)


def deduplicate_staging(store: Store) -> DataFrame:
    """Keep the latest staged row per business key, marked pending unless all duplicates were synced and match.

    Returns each `dropped_id` with its key, and the id and new sync flags of the retained row.
    """
    with editing(store) as tx:

        def deduplicate_entity(entity: Entity) -> DataFrame:
            duplicates_df = materialize(
                find_duplicate_rows(tx.read(entity.staged), entity)
            )
            deduplicated_df = materialize(resolve_duplicates(duplicates_df, entity))
            dropped_df = duplicates_df.filter("id <> kept_id")
            upsert(tx, entity.staged, deduplicated_df, replacing=duplicates_df)
            return lookup(
                dropped_df.select(col("id").alias("dropped_id"), "kept_id"),
                deduplicated_df,
                "kept_id",
            ).select(
                lit(entity.name).alias("entity"),
                col(entity.staged_key).cast("string").alias("business_key"),
                "dropped_id",
                "kept_id",
                "conflicting",
                "synced",
                "sync_date",
            )

        return save_report(
            tx,
            "dropped_copies",
            union_all(
                map_concurrently(tx.spark, deduplicate_entity, ENTITIES).values()
            ),
        )


def requeue_stuck(store: Store) -> DataFrame:
    """Reset invoices and all their due dates to pending where their sync flags are inconsistent."""
    with editing(store) as tx:
        partially_synced_df = find_partially_synced_invoices(
            tx.read(INVOICES.staged), tx.read(DUE_DATES.staged)
        )
        requeued_df = save_report(tx, "requeued_invoices", partially_synced_df)

        def reset_sync_flags(entity: Entity) -> None:
            synced_df = semi_join(
                tx.read(entity.staged).filter(is_synced()),
                requeued_df,
                entity.posted_key,
                "sage_id",
            )
            upsert(tx, entity.staged, materialize(mark_pending(synced_df)))

        map_concurrently(tx.spark, reset_sync_flags, (INVOICES, DUE_DATES))
        return requeued_df


def delete_stale_due_dates(
    store: Store,
    entries_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    extracted_at: datetime | None = None,
) -> DataFrame:
    """Delete staged due dates whose ledger entry is missing or out of scope.

    Keys captured since `entries_df` was extracted are retained. If `extracted_at` is None, all captured
    keys are retained.
    """
    with editing(store) as tx:
        stale_df = materialize(
            find_orphaned_due_dates(tx.read(DUE_DATES.staged), entries_df, rules)
        )
        uncaptured_df = anti_join(
            stale_df,
            get_keys_captured_since(tx, DUE_DATES, extracted_at),
            DUE_DATES.staged_key,
        )
        deleted_df = save_report(tx, "retired_due_dates", uncaptured_df)
        reserve_ids(tx, DUE_DATES)
        delete(tx, DUE_DATES.staged, deleted_df)
        return deleted_df


def resync(
    store: Store,
    sources: Frames,
    rules: Rules = DEFAULT_RULES,
    extracted_at: datetime | None = None,
) -> DataFrame:
    """Update staged rows that differ from an extract and delete those missing from it. No rows are inserted.

    Keys captured since the extract are skipped; if `extracted_at` is None, all captured keys are
    skipped. Returns every row with the `action` taken.
    """

    def resync_entity(entity: Entity) -> DataFrame:
        captured_keys_df = get_keys_captured_since(tx, entity, extracted_at)
        resynced_df = materialize(
            resynced_rows(
                tx.read(entity.staged), sources[entity], captured_keys_df, entity, rules
            )
        )
        outdated_df = resynced_df.filter("action IN ('refreshed', 'removed')")
        reserve_ids(tx, entity)
        upsert(
            tx,
            entity.staged,
            resynced_df.filter("action = 'refreshed'"),
            replacing=outdated_df,
        )
        return resynced_df

    with editing(store) as tx:
        return save_report(
            tx,
            "resynced_rows",
            union_staging_tables(
                map_concurrently(tx.spark, resync_entity, sources), keep=("action",)
            ),
        )
