"""Load staging from the accounting tables."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerflow.delivery.payloads import preview_invoices
from ledgerflow.jobs.settle import editing
from ledgerflow.jobs.state import (
    applied_changes_table,
    insert_rows,
    save_report,
    record_last_id,
    rejected_changes_table,
    rejected_rows_table,
    read_staging_tables,
)
from ledgerflow.model.entities import (
    CUSTOMERS,
    DEFAULT_RULES,
    DUE_DATES,
    ENTITIES,
    INVOICES,
    Entity,
    Frames,
    Rules,
)
from ledgerflow.reports.reconciliation import build_reconciliation_sample
from ledgerflow.reports.status import summarise_backfill
from ledgerflow.session import map_concurrently, run_concurrently
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.store import Store, Transaction
from ledgerflow.staging.admission import (
    ValidationResult,
    loadable_due_dates,
    validate_rows,
    unstaged_rows,
)

logger = logging.getLogger(__name__)


class BackfillReport(NamedTuple):
    """Reports for an operator to review after a backfill."""

    summary: DataFrame
    reconciliation_sample: DataFrame
    payload_preview: DataFrame


def rebuild(store: Store, sources: Frames, rules: Rules = DEFAULT_RULES) -> None:
    """Run a full reload of staging. Readers see the old tables until the load commits.

    Previously captured changes are not reapplied, so `sources` should be a fresh extract.
    """
    with editing(store) as tx:
        create_staging(tx)
        load_new_rows(tx, sources, rules)


def backfill(
    store: Store, sources: Frames, rules: Rules = DEFAULT_RULES
) -> BackfillReport:
    """Insert source rows missing from staging and report on the result. Rerunning inserts nothing."""
    with editing(store) as tx:
        insert_counts = load_new_rows(tx, sources, rules)
        staging = read_staging_tables(tx)
        reports = {
            "summary": summarise_backfill(staging, insert_counts),
            "reconciliation_sample": build_reconciliation_sample(
                staging[INVOICES], staging[DUE_DATES], rules.currency
            ),
            "payload_preview": preview_invoices(staging[INVOICES], staging[DUE_DATES]),
        }
        saved_reports = map_concurrently(
            tx.spark,
            lambda name: save_report(tx, f"backfill_{name}", reports[name]),
            reports,
        )
    logger.info(
        "Backfill added %s",
        {entity.name: count for entity, count in insert_counts.items()},
    )
    return BackfillReport(**saved_reports)


def create_staging(tx: Transaction) -> None:
    """Recreate the three staging tables as empty tables and reset their change-tracking state."""
    for entity in ENTITIES:
        for table in (
            entity.staged,
            applied_changes_table(entity),
            rejected_changes_table(entity),
        ):
            tx.clear(table)
        tx.adopt(entity.staged, [])
        record_last_id(tx, entity, 0)


def load_new_rows(
    tx: Transaction, sources: Frames, rules: Rules = DEFAULT_RULES
) -> dict[Entity, int]:
    """Insert new source rows into staging, quarantine invalid ones, and return insert counts by entity."""
    validated = map_concurrently(
        tx.spark,
        lambda entity: _validate_unstaged_rows(tx, sources[entity], entity, rules),
        sources,
    )
    insert_counts = dict.fromkeys(ENTITIES, 0)

    def load_entity(entity: Entity) -> None:
        if entity not in validated:
            return
        valid_df = validated[entity].admitted
        if entity is DUE_DATES:
            valid_df = loadable_due_dates(valid_df, tx.read(INVOICES.staged))
        insert_counts[entity] = insert_rows(tx, entity, valid_df)

    def load_invoices_then_due_dates() -> None:
        load_entity(INVOICES)
        load_entity(DUE_DATES)

    quarantine_tasks = [
        partial(tx.replace, rejected_rows_table(entity), result.refused)
        for entity, result in validated.items()
    ]
    run_concurrently(
        tx.spark,
        load_invoices_then_due_dates,
        partial(load_entity, CUSTOMERS),
        *quarantine_tasks,
    )
    return insert_counts


def _validate_unstaged_rows(
    tx: Transaction, source_df: DataFrame, entity: Entity, rules: Rules
) -> ValidationResult:
    """Validate source rows that are not yet staged.

    Materializing lets valid and rejected rows share one scan and anti-join. An initial load has no
    join to reuse, so it skips that step.
    """
    unstaged_df = unstaged_rows(source_df, tx.read(entity.staged), entity, rules)
    return validate_rows(
        materialize(unstaged_df) if tx.paths(entity.staged) else unstaged_df,
        entity,
        rules,
    )
