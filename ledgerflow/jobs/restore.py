"""Restore lost staging tables from a snapshot, the change feeds and the request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerflow.delivery.answers import acceptances
from ledgerflow.functions.flags import mark_synced
from ledgerflow.jobs.merge import merge_changes
from ledgerflow.jobs.state import (
    register_staging_tables,
    applied_changes_table,
    save_report,
)
from ledgerflow.model.entities import DEFAULT_RULES, ENTITIES, Entity, Frames, Rules
from ledgerflow.operators.keyed import lookup
from ledgerflow.session import map_concurrently
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.store import Store
from ledgerflow.staging.overview import union_staging_tables


def restore(
    store: Store,
    snapshot_dir: str,
    feeds: Frames,
    log_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild staging in a new store without sending any requests. Change capture can resume from the result.

    Responses identify keys, not row versions, so a row only counts as delivered if an accepted request was
    sent at or after the arrival of its latest change. Returns every row with that change's `change_seq`
    and an `outdated_ack` flag, which is true if the receiver has only accepted earlier versions of the row.
    """
    if any(store.latest().has(entity.staged) for entity in ENTITIES):
        raise ValueError(
            f"{store.location} holds staging already; restore into a new location"
        )
    accepted_df = materialize(
        acceptances(log_df)
        .groupBy("entity", "sage_id")
        .agg(F.max("sent_at").alias("accepted_at"))
    )
    is_delivered = expr("accepted_at >= coalesce(arrived_at, accepted_at)")

    def restore_sync_status(entity: Entity) -> DataFrame:
        acks_df = accepted_df.filter(
            col("entity") == entity.posted_as
        ).withColumnRenamed("sage_id", entity.posted_key)
        df = lookup(
            tx.read(entity.staged),
            tx.read(applied_changes_table(entity)),
            entity.staged_key,
        )
        df = lookup(materialize(df), acks_df.drop("entity"), entity.posted_key)
        df = mark_synced(df, is_delivered, col("accepted_at"))
        tx.replace(entity.staged, df)
        return df.withColumn("outdated_ack", is_delivered.eqNullSafe(False))

    with store.transaction() as tx:
        register_staging_tables(tx, snapshot_dir, ENTITIES)
        merge_changes(tx, feeds, rules)
        restored_df = union_staging_tables(
            map_concurrently(tx.spark, restore_sync_status, ENTITIES),
            keep=("change_seq", "outdated_ack"),
        )
        return save_report(tx, "restored_rows", restored_df)
