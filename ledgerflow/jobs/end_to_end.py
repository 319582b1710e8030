"""Restartable end-to-end pipeline from the accounting tables to the receiver."""

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerflow.jobs.deliver import DeliveryConfig, run_cycle
from ledgerflow.jobs.load import create_staging, load_new_rows
from ledgerflow.jobs.merge import merge_changes
from ledgerflow.jobs.settle import editing
from ledgerflow.jobs.state import read_staging_tables
from ledgerflow.model.entities import DEFAULT_RULES, Frames, Rules
from ledgerflow.operators.frames import union_labelled
from ledgerflow.reports.status import compute_table_statistics
from ledgerflow.sources.store import Store

STAGES = ("loaded", "captured", "delivered")


def load_capture_deliver(
    store: Store,
    sources: Frames,
    feeds: Frames,
    delivery: DeliveryConfig,
    *,
    run_name: str = "initial",
    rules: Rules = DEFAULT_RULES,
    now: datetime | None = None,
) -> DataFrame:
    """Rebuild staging, merge the change feeds and deliver; return staging counts after each stage.

    Completed stages are checkpointed in the store under `run_name`, so the same call resumes an interrupted run.
    """
    checkpoint_keys = {stage: f"run {run_name}: {stage}" for stage in STAGES}
    checkpoints = store.latest().notes

    if checkpoint_keys["loaded"] not in checkpoints:
        with editing(store) as tx:
            create_staging(tx)
            load_new_rows(tx, sources, rules)
            tx.notes[checkpoint_keys["loaded"]] = tx.version
    if checkpoint_keys["captured"] not in checkpoints:
        with editing(store) as tx:
            merge_changes(tx, feeds, rules)
            tx.notes[checkpoint_keys["captured"]] = tx.version
    if checkpoint_keys["delivered"] not in checkpoints:
        run_cycle(store, delivery, now)
        with store.transaction() as tx:
            tx.notes[checkpoint_keys["delivered"]] = tx.version

    versions = store.latest().notes
    stats_by_stage = {
        stage: compute_table_statistics(
            read_staging_tables(store.at(versions[checkpoint_keys[stage]]))
        )
        for stage in STAGES
    }
    return union_labelled("stage", stats_by_stage)
