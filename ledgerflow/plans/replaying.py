"""Plans that replay archived feeds through the streaming jobs, restarting each job between replay intervals."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerflow.delivery.queues import BATCH_SIZE
from ledgerflow.delivery.receivers import Receiver, MockReceiver
from ledgerflow.functions.times import utc_now
from ledgerflow.jobs.deliver import DeliveryConfig
from ledgerflow.model.entities import DEFAULT_RULES, DUE_DATES, INVOICES, Rules
from ledgerflow.model.tables import REQUEST_LOG
from ledgerflow.plans.common import (
    MID_MONTH,
    MONTH_END,
    resolve_receiver,
    old_id,
    open_store,
    staged_rows,
)
from ledgerflow.reports.requests import extract_delivery_warnings
from ledgerflow.sources.scratch import new_folder
from ledgerflow.sources.store import Snapshot, Store
from ledgerflow.streaming import (
    acknowledgements,
    alerts,
    capture,
    change_rates,
    landing,
    reconciliation,
)
from ledgerflow.streaming.replay import (
    DEFAULT_REPLAY_INTERVALS,
    simulate_arrivals,
    replay,
)

_TURNS = (MID_MONTH, MONTH_END)


def capture_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    waves: int = DEFAULT_REPLAY_INTERVALS,
) -> DataFrame:
    """Stream the three change feeds into staging. Returns each row's key, previous id, amount and sync status."""
    store = open_store(spark, data_dir, store_dir)
    before = store.latest()
    replay(
        spark,
        data_dir,
        capture.FEEDS,
        partial(capture.start_capture, store, rules=rules),
        waves,
    )
    return _with_old_ids(before, store.latest())


def continuous_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    receiver: Receiver | None = None,
    batch_size: int = BATCH_SIZE,
    delete_after_sync: bool = False,
    turns: Sequence[datetime] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay the sync service: at each timestamp in `turns`, restart it, capture new changes and deliver the backlog.

    The last round consumes the rest of the feeds. Returns the same columns as `capture_changes`.
    With a persistent store, `turns` defaults to a single round at the current time.
    For live feeds, `streaming.capture.start_sync` runs these rounds periodically.
    """
    receiver = resolve_receiver(receiver, store_dir)
    turns = turns or ([utc_now()] if store_dir else _TURNS)
    delivery_config = DeliveryConfig(
        receiver,
        batch_size,
        whole_backlog=True,
        delete_after_sync=delete_after_sync,
        currency=rules.currency,
    )
    return _with_old_ids(
        *_run_sync_rounds(
            open_store(spark, data_dir, store_dir),
            data_dir,
            delivery_config,
            turns,
            rules,
        )
    )


def continuous_sync_delete_mode(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay the sync service in delete mode, where only a newer change can reinsert a delivered row."""
    return continuous_sync(spark, data_dir, delete_after_sync=True, rules=rules)


def delivery_warnings(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay the sync service, and return the invoices that it posted with due dates that miss their total."""
    delivery_config = DeliveryConfig(
        MockReceiver(), whole_backlog=True, currency=rules.currency
    )
    before, after = _run_sync_rounds(
        open_store(spark, data_dir, None), data_dir, delivery_config, _TURNS, rules
    )
    warnings = extract_delivery_warnings(after.read(REQUEST_LOG)).withColumn(
        "entity", lit(INVOICES.name)
    )
    return warnings.select(
        "warned_at",
        "sage_id",
        old_id(before),
        "total_amount",
        "due_count",
        "due_total",
        "gap",
        "accepted",
    )


def stream_ingest_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    waves: int = DEFAULT_REPLAY_INTERVALS,
) -> DataFrame:
    """Ingest the ledger feed, deduplicated and partitioned by day. Returns a summary of each partition."""
    archive_dir = output_dir or new_folder(spark, "landed-changes")
    job = partial(
        landing.start_landing, spark, entity=DUE_DATES, archive_dir=archive_dir
    )
    replay(spark, data_dir, [DUE_DATES.feed], job, waves)
    return landing.summarize_landed_by_day(
        landing.read_landed(spark, DUE_DATES, archive_dir), DUE_DATES
    )


def stream_change_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    waves: int = DEFAULT_REPLAY_INTERVALS,
) -> DataFrame:
    """Count changes and distinct keys per five-minute window, flagging windows that exceed one batch's capacity."""
    store = open_store(spark, data_dir, None, adopt=())
    replay(
        spark,
        data_dir,
        change_rates.FEEDS,
        partial(change_rates.start_rate_watch, store, rules=rules),
        waves,
    )
    return store.latest().read(change_rates.CHANGE_RATES)


def stream_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    waves: int = DEFAULT_REPLAY_INTERVALS,
) -> DataFrame:
    """Reconcile invoices as document and due date changes stream in. Returns the status of each changed invoice."""
    store = open_store(spark, data_dir, None, adopt=(INVOICES, DUE_DATES))
    job = partial(reconciliation.start_reconciliation, store, rules=rules)
    replay(spark, data_dir, reconciliation.FEEDS, job, waves)
    return reconciliation.changed_invoices(store.latest())


def stream_apply_acks(
    spark: SparkSession, data_dir: str, *, waves: int = DEFAULT_REPLAY_INTERVALS
) -> DataFrame:
    """Mark staged rows as synced as logged responses stream in. Returns their sync dates and acceptance counts."""
    store = open_store(spark, data_dir, None)
    replay(
        spark,
        data_dir,
        acknowledgements.FEEDS,
        partial(acknowledgements.start_marking, store),
        waves,
    )
    return acknowledgements.read_acknowledged_rows(store.latest())


def stream_undelivered_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    waves: int = DEFAULT_REPLAY_INTERVALS,
) -> DataFrame:
    """Return an alert for each customer or invoice change that the receiver did not accept within three cycles."""
    store = open_store(spark, data_dir, None, adopt=())
    replay(
        spark,
        data_dir,
        alerts.FEEDS,
        partial(alerts.start_alerting, store, rules=rules),
        waves,
    )
    alerts.flush_pending_alerts(store)
    return store.latest().read(alerts.ALERTS)


def _run_sync_rounds(
    store: Store,
    data_dir: str,
    delivery_config: DeliveryConfig,
    turns: Sequence[datetime],
    rules: Rules,
) -> tuple[Snapshot, Snapshot]:
    """Run one sync round per timestamp in `turns`. Returns the store snapshots from before and after the run."""
    before = store.latest()
    subscriptions = simulate_arrivals(store.spark, data_dir, capture.FEEDS, turns[:-1])
    for subscription, now in zip(subscriptions, turns, strict=True):
        capture.sync_once(store, subscription, delivery_config, rules, now)
    return before, store.latest()


def _with_old_ids(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the staged rows in `after` with their id in `before` as `old_id` (null for newly inserted rows)."""
    return staged_rows(after).select(
        "entity", "business_key", old_id(before), "amount", "synced", "sync_date"
    )
