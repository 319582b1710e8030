"""Mark staged rows as synced from the stream of receiver responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.delivery.answers import acceptances
from ledgerflow.functions.flags import mark_synced
from ledgerflow.jobs.state import read_staging_tables
from ledgerflow.model.entities import ENTITIES, Entity
from ledgerflow.model.tables import RESPONSES, TIME, Table
from ledgerflow.operators.keyed import semi_join, lookup
from ledgerflow.session import map_concurrently, run_concurrently
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.store import Snapshot, Store, Transaction
from ledgerflow.sources.updates import rewrite_matching_files, upsert
from ledgerflow.staging.overview import union_staging_tables
from ledgerflow.streaming.feeds import Batch, Subscription, apply_batches

FEEDS = (RESPONSES,)

ACCEPTED_KEYS = Table(
    "accepted_keys",
    {
        "entity": "string",
        "sage_id": "string",
        "last_accepted_at": TIME,
        "acceptances": "bigint",
    },
    key=("entity", "sage_id"),
)


def start_marking(store: Store, subscription: Subscription) -> StreamingQuery:
    """Mark all staged rows of an accepted key as synced at its latest acceptance time, regardless of arrival order."""
    return apply_batches(store, subscription, FEEDS, _mark_accepted)


def read_acknowledged_rows(snapshot: Snapshot) -> DataFrame:
    """Return each acknowledged staged row with its `sync_date` and number of accepted requests."""
    accepted_keys_df = snapshot.read(ACCEPTED_KEYS).withColumnRenamed(
        "entity", "posted_as"
    )
    joined_df = lookup(
        union_staging_tables(read_staging_tables(snapshot)),
        accepted_keys_df,
        ["posted_as", "sage_id"],
        "inner",
    )
    return joined_df.select("entity", "id", "sync_date", "acceptances")


def _mark_accepted(tx: Transaction, batch: Batch) -> None:
    incoming_df = materialize(
        acceptances(batch[RESPONSES]).selectExpr(
            "entity", "sage_id", "sent_at AS last_accepted_at", "1 AS acceptances"
        )
    )
    accepted_keys_df = materialize(
        incoming_df.unionByName(
            semi_join(tx.read(ACCEPTED_KEYS), incoming_df, ACCEPTED_KEYS.key)
        )
        .groupBy(*ACCEPTED_KEYS.key)
        .agg(
            F.max("last_accepted_at").alias("last_accepted_at"),
            F.sum("acceptances").alias("acceptances"),
        )
    )

    def mark_entity(entity: Entity) -> None:
        key = entity.posted_key
        entity_keys_df = accepted_keys_df.filter(col("entity") == entity.posted_as)
        timestamps_df = entity_keys_df.select(
            col("sage_id").alias(key), "last_accepted_at"
        )
        accepted_at = col("last_accepted_at")
        rewrite_matching_files(
            tx,
            entity.staged,
            lambda df: lookup(df, timestamps_df, key, "left_semi"),
            lambda df: mark_synced(
                lookup(df, timestamps_df, key), accepted_at.isNotNull(), accepted_at
            ),
        )

    run_concurrently(
        tx.spark,
        lambda: map_concurrently(tx.spark, mark_entity, ENTITIES),
        lambda: upsert(tx, ACCEPTED_KEYS, accepted_keys_df),
    )
