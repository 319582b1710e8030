"""Change data capture from the feeds into staging, run standalone or as part of the sync service."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.delivery.queues import CYCLE_SECONDS
from ledgerflow.jobs.deliver import CycleReport, DeliveryConfig, run_cycle
from ledgerflow.jobs.merge import merge_changes
from ledgerflow.jobs.state import register_log_if_missing
from ledgerflow.model.entities import DEFAULT_RULES, ENTITIES, Rules
from ledgerflow.operators.frames import union_all
from ledgerflow.sources.store import Store, Transaction
from ledgerflow.streaming.feeds import Batch, BatchWriter, Subscription, apply_batches

FEEDS = tuple(entity.feed for entity in ENTITIES)


def start_capture(
    store: Store, subscription: Subscription, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Merge the three feeds into staging. The highest `change_seq` per key wins, regardless of batch order."""
    return apply_batches(store, subscription, FEEDS, partial(_merge_batch, rules=rules))


def sync_once(
    store: Store,
    subscription: Subscription,
    delivery_config: DeliveryConfig,
    rules: Rules = DEFAULT_RULES,
    now: datetime | None = None,
) -> CycleReport:
    """Run one sync cycle for an external scheduler: capture the available changes, then deliver.

    This may share a checkpoint directory with `start_capture`, but not with `start_sync`, which is a different query.
    """
    register_log_if_missing(store, subscription.feed_dir)
    start_capture(store, subscription.every(None), rules).awaitTermination()
    return run_cycle(store, delivery_config, now)


def start_sync(
    store: Store,
    subscription: Subscription,
    delivery_config: DeliveryConfig,
    rules: Rules = DEFAULT_RULES,
    clock: Callable[[], datetime] | None = None,
) -> StreamingQuery:
    """Start the sync service: capture, then deliver, at the subscription's interval (300 seconds by default).

    Both steps run sequentially in the same micro-batch, so a change that arrives during delivery
    stays in its feed and cannot be incorrectly marked as delivered.
    """
    register_log_if_missing(store, subscription.feed_dir)
    subscription = subscription.every(subscription.interval_seconds or CYCLE_SECONDS)
    capture_writer = BatchWriter(
        store, subscription, FEEDS, partial(_merge_batch, rules=rules)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        capture_writer(batch_df, batch_id)
        run_cycle(store, delivery_config, clock() if clock else None)

    # File streams only run a batch when files arrive. One heartbeat per trigger ensures rejected rows are retried.
    heartbeat_df = (
        store.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    stream_df = union_all(
        [
            subscription.read(store.spark, FEEDS),
            heartbeat_df.select(lit("tick").alias("feed")),
        ]
    )
    return subscription.start(stream_df, process_batch)


def _merge_batch(tx: Transaction, batch: Batch, rules: Rules) -> None:
    merge_changes(tx, {entity: batch[entity.feed] for entity in ENTITIES}, rules)
