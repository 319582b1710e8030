"""Merge change feeds from the accounting tables into staging."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, explode_outer

from ledgerflow.functions.flags import mark_pending
from ledgerflow.jobs.settle import editing
from ledgerflow.jobs.state import (
    applied_changes_table,
    last_id,
    record_last_id,
    rejected_changes_table,
)
from ledgerflow.model.entities import DEFAULT_RULES, Entity, Frames, Rules
from ledgerflow.operators.frames import union_all, union_labelled
from ledgerflow.operators.ordered import numbered
from ledgerflow.session import run_concurrently
from ledgerflow.sources.folders import plain_path
from ledgerflow.sources.store import Store, Transaction
from ledgerflow.sources.updates import read_with_file_path
from ledgerflow.staging.admission import is_invalid, screen_changes
from ledgerflow.staging.changes import latest_unapplied_changes, apply_after_images


def merge(store: Store, feeds: Frames, rules: Rules = DEFAULT_RULES) -> None:
    """Merge a batch of changes. Replaying it or merging an older batch leaves the rows it wrote unchanged."""
    with editing(store) as tx:
        merge_changes(tx, feeds, rules)


def merge_changes(tx: Transaction, feeds: Frames, rules: Rules = DEFAULT_RULES) -> None:
    """Upsert each changed key as pending, and quarantine changes that fail validation.

    Tables with no changes in the batch are neither read nor written.
    """
    rejection_flags = {
        entity.name: changes.filter(entity.in_capture_scope(rules)).select(
            is_invalid(entity).alias("refused")
        )
        for entity, changes in feeds.items()
    }
    distinct_flags = union_labelled("entity", rejection_flags).distinct().collect()
    tasks = []
    for entity, changes in feeds.items():
        valid_df, rejected_df = screen_changes(changes, entity, rules)
        if (entity.name, False) in distinct_flags:
            tasks.append(partial(_upsert, tx, entity, valid_df))
        if (entity.name, True) in distinct_flags:
            tasks.append(partial(_quarantine, tx, entity, rejected_df))
    run_concurrently(tx.spark, *tasks)


def _upsert(tx: Transaction, entity: Entity, changes: DataFrame) -> None:
    """Upsert changes, classifying them in one scan of the staging keys and rewriting only the affected files."""
    key = entity.staged_key
    staging_table = entity.staged
    applied_table = applied_changes_table(entity)
    classified_df = latest_unapplied_changes(
        changes,
        read_with_file_path(tx, staging_table),
        read_with_file_path(tx, applied_table),
        key,
    )
    # Inserts sort first, so their row numbers are the next available ids.
    id_offset = last_id(tx, entity)
    latest_df, last_row_number = numbered(
        classified_df, "id", ["is_staged", "first_seq"], after=id_offset
    )
    if last_row_number == id_offset:
        return
    insert_count, staged_files, applied_files = (
        latest_df.select(
            "is_staged",
            "applied_file",
            explode_outer("staged_files").alias("staged_file"),
        )
        .agg(
            count_if(~col("is_staged")),
            collect_set("staged_file"),
            collect_set("applied_file"),
        )
        .first()
    )
    record_last_id(tx, entity, id_offset + insert_count)

    def write_staged_rows() -> None:
        paths = list(map(plain_path, staged_files))
        updated_df = apply_after_images(
            tx.read(staging_table, paths), latest_df.filter("is_staged"), entity
        )
        tx.rewrite(
            staging_table,
            paths,
            union_all([updated_df, mark_pending(latest_df.filter("NOT is_staged"))]),
        )

    def write_applied_changes() -> None:
        paths = list(map(plain_path, applied_files))
        tx.rewrite(
            applied_table,
            paths,
            union_all(
                [
                    tx.read(applied_table, paths).join(latest_df, key, "left_anti"),
                    latest_df,
                ]
            ),
        )

    run_concurrently(tx.spark, write_staged_rows, write_applied_changes)


def _quarantine(tx: Transaction, entity: Entity, refused: DataFrame) -> None:
    table = rejected_changes_table(entity)
    tx.append(table, refused.join(tx.read(table), "change_seq", "left_anti"))
