"""Monitor whether the number of changed keys per cycle exceeds the batch capacity."""

from functools import partial

from pyspark.sql.functions import col, count, count_distinct, window
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.delivery.queues import BATCH_SIZE, CYCLE_SECONDS
from ledgerflow.model.entities import DEFAULT_RULES, POSTED_ENTITIES, Rules
from ledgerflow.model.tables import TIME, Table
from ledgerflow.operators.keyed import semi_join
from ledgerflow.operators.temporal import min_time_literal
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.store import Store, Transaction
from ledgerflow.sources.updates import upsert
from ledgerflow.staging.changes import outbound_changes
from ledgerflow.streaming.feeds import Batch, Subscription, apply_batches

FEEDS = tuple(entity.feed for entity in POSTED_ENTITIES)

CHANGE_RATES = Table(
    "change_rates",
    {
        "entity": "string",
        "window_start": TIME,
        "changes": "bigint",
        "changed_keys": "bigint",
        "over_capacity": "boolean",
    },
    key=("entity", "window_start"),
)
_WINDOWED_CHANGES = Table(
    "windowed_changes",
    {
        "entity": "string",
        "window_start": TIME,
        "sage_id": "string",
        "change_seq": "bigint",
    },
    sorted_by=("window_start", "change_seq"),
)


def start_rate_watch(
    store: Store,
    subscription: Subscription,
    rules: Rules = DEFAULT_RULES,
    window_seconds: int = CYCLE_SECONDS,
    capacity: int = BATCH_SIZE,
) -> StreamingQuery:
    """Start a streaming query that maintains `CHANGE_RATES`. Late changes count toward their event-time window."""
    process_batch = partial(
        _recompute_windows,
        rules=rules,
        window_seconds=window_seconds,
        capacity=capacity,
    )
    return apply_batches(store, subscription, FEEDS, process_batch)


def _recompute_windows(
    tx: Transaction, batch: Batch, rules: Rules, window_seconds: int, capacity: int
) -> None:
    """Fully recompute each window affected by the batch, since distinct counts are not additive."""
    changes = outbound_changes(
        {entity: batch[entity.feed] for entity in POSTED_ENTITIES}, rules
    )
    windowed = changes.withColumn(
        "window_start", window("changed_at", f"{window_seconds} seconds").start
    )
    appended = tx.read(_WINDOWED_CHANGES, tx.append(_WINDOWED_CHANGES, windowed))
    recent = tx.read(_WINDOWED_CHANGES).filter(
        col("window_start") >= min_time_literal(appended, "window_start")
    )
    rates = (
        semi_join(recent, appended, CHANGE_RATES.key)
        .distinct()
        .groupBy(*CHANGE_RATES.key)
        .agg(
            count("*").alias("changes"), count_distinct("sage_id").alias("changed_keys")
        )
    )
    upsert(
        tx,
        CHANGE_RATES,
        materialize(rates.withColumn("over_capacity", col("changed_keys") > capacity)),
    )
