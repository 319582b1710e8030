"""Plans for inspecting the backlog and delivering it to the receiver.

Plans that post data take a `receiver`. Without one they perform a dry run: responses come from an
in-process mock, and results are written to a temporary store. Unless `now` is given, a dry run
uses a fixed timestamp for reproducibility, and a run with a `store_dir` uses the system clock.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ledgerflow.delivery import payloads, queues
from ledgerflow.delivery.answers import with_accepted_flag
from ledgerflow.delivery.queues import BATCH_SIZE, CYCLE_SECONDS
from ledgerflow.delivery.receivers import Receiver
from ledgerflow.functions.flags import is_pending
from ledgerflow.functions.times import utc_now
from ledgerflow.jobs.deliver import DeliveryConfig, run_cycle, run_cycles
from ledgerflow.jobs.end_to_end import load_capture_deliver
from ledgerflow.jobs.monitor import sync_and_monitor
from ledgerflow.jobs.settle import apply_responses, editing, import_requests
from ledgerflow.jobs.state import register_log_if_missing
from ledgerflow.jobs.trace import DeliveryTrace, trace_delivery
from ledgerflow.model.entities import (
    CUSTOMERS,
    DEFAULT_RULES,
    DUE_DATES,
    INVOICES,
    POSTED_ENTITIES,
    Rules,
)
from ledgerflow.model.tables import RESPONSES
from ledgerflow.plans.common import (
    resolve_receiver,
    resolve_sync_time,
    open_store,
    staged_rows,
)
from ledgerflow.sources.data_folder import (
    read_feeds,
    read_input,
    read_sources,
    read_staging,
)


def next_customer_batch(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the customers that the next cycle will post."""
    return queues.get_next_batch(
        read_staging(spark, data_dir, [CUSTOMERS]), CUSTOMERS, batch_size
    )


def next_invoice_batch(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the next cycle's invoices, with their pending due dates and whether those sum to the invoice total."""
    staging = read_staging(spark, data_dir, [INVOICES, DUE_DATES])
    return queues.get_next_batch(staging, INVOICES, batch_size).drop(
        "due_date_ids", "due_total"
    )


def chunk_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = BATCH_SIZE,
    cycle_seconds: int = CYCLE_SECONDS,
) -> DataFrame:
    """Estimate each pending row's delivery cycle and wait time, assuming all rows are accepted."""
    return queues.estimate_backlog_schedule(
        read_staging(spark, data_dir), batch_size, cycle_seconds
    )


def customer_payloads(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Build the JSON request bodies for all pending customers."""
    return payloads.build_request_bodies(
        read_staging(spark, data_dir, [CUSTOMERS]), CUSTOMERS, batch_size
    )


def invoice_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON payload for each invoice that is ready to be posted."""
    ready_invoices = queues.get_backlog(
        read_staging(spark, data_dir, [INVOICES, DUE_DATES]), INVOICES
    )
    return payloads.build_messages(ready_invoices, INVOICES).select(
        "id", "sage_id", "payload"
    )


def invoice_request_bodies(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Build the JSON request bodies for all invoices that are ready to be posted, newest first."""
    return payloads.build_request_bodies(
        read_staging(spark, data_dir, [INVOICES, DUE_DATES]), INVOICES, batch_size
    )


def payload_preview(spark: SparkSession, data_dir: str, *, size: int = 2) -> DataFrame:
    """Preview the latest invoices in the receiver's format, with all their due dates as JSON."""
    staging = read_staging(spark, data_dir, [INVOICES, DUE_DATES])
    return payloads.preview_invoices(staging[INVOICES], staging[DUE_DATES], size)


def sync_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    receiver: Receiver | None = None,
    batch_size: int = BATCH_SIZE,
    now: datetime | None = None,
) -> DataFrame:
    """Post one batch each of customers and invoices and mark accepted rows as synced. Return posted or marked rows."""
    delivery = DeliveryConfig(resolve_receiver(receiver, store_dir), batch_size)
    trace = _run_traced_cycle(spark, data_dir, store_dir, delivery, now)
    flagged_df = trace.with_accepted(trace.with_posted(staged_rows(trace.after)))
    return flagged_df.filter("posted OR accepted").select(
        "entity", "id", "sage_id", "posted", "synced", "sync_date"
    )


def sync_cycle_delete_mode(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    receiver: Receiver | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Post one batch per entity and delete accepted rows. Return each table's counts and deleted ids."""
    delivery = DeliveryConfig(
        resolve_receiver(receiver, store_dir), batch_size, delete_after_sync=True
    )
    return _run_traced_cycle(spark, data_dir, store_dir, delivery, None).deletions()


def deliver_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    receiver: Receiver | None = None,
    batch_size: int = BATCH_SIZE,
    now: datetime | None = None,
) -> DataFrame:
    """Post the full backlog and mark accepted rows as synced. Return each staged row's resulting sync status."""
    delivery = DeliveryConfig(
        resolve_receiver(receiver, store_dir), batch_size, whole_backlog=True
    )
    trace = _run_traced_cycle(spark, data_dir, store_dir, delivery, now)
    return trace.with_posted(staged_rows(trace.after)).select(
        "entity", "id", "posted", "synced", "sync_date"
    )


def repeated_cycles(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    receiver: Receiver | None = None,
    batch_size: int = BATCH_SIZE,
    cycles: int = 12,
    now: datetime | None = None,
) -> DataFrame:
    """Run consecutive sync cycles (an hour's worth by default) and return each posted row's attempts.

    Rejected rows keep their position in the queue.
    """
    delivery = DeliveryConfig(resolve_receiver(receiver, store_dir), batch_size)
    store = open_store(spark, data_dir, store_dir)
    register_log_if_missing(store, data_dir)
    return trace_delivery(
        store,
        lambda: run_cycles(store, delivery, cycles, resolve_sync_time(now, store_dir)),
    ).attempts()


def delivery_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    receiver: Receiver | None = None,
    batch_size: int = BATCH_SIZE,
    now: datetime | None = None,
) -> DataFrame:
    """Resume a delivery interrupted before rows were marked as synced: apply its log, then post the remaining rows.

    Return the outcome for each pending customer and invoice: 'recovered' from the log, 'delivered' or
    'refused' in this run, or 'waiting' if it could not be posted.
    """
    delivery = DeliveryConfig(
        resolve_receiver(receiver, store_dir), batch_size, whole_backlog=True
    )
    store = open_store(spark, data_dir, store_dir)
    interrupted_run_log, now = read_input(
        spark, data_dir, RESPONSES
    ), resolve_sync_time(now, store_dir)

    def resume() -> None:
        import_requests(
            store, interrupted_run_log, origin=data_dir, now=now or utc_now()
        )
        run_cycle(store, delivery, now)

    trace = trace_delivery(store, resume)
    outcome = (
        when(col("posted") & col("accepted"), "delivered")
        .when(col("posted"), "refused")
        .when(col("accepted"), "recovered")
        .otherwise("waiting")
    )
    pending_df = staged_rows(trace.before, POSTED_ENTITIES).filter(is_pending())
    return trace.with_accepted(trace.with_posted(pending_df)).select(
        "entity", "id", "sage_id", outcome.alias("outcome")
    )


def end_to_end_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    receiver: Receiver | None = None,
    rules: Rules = DEFAULT_RULES,
    now: datetime | None = None,
) -> DataFrame:
    """Load staging, merge the change feeds and deliver the backlog. Return staging row counts after each stage."""
    delivery = DeliveryConfig(
        resolve_receiver(receiver, store_dir),
        whole_backlog=True,
        currency=rules.currency,
    )
    store = open_store(spark, data_dir, store_dir, adopt=())
    sources = read_sources(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    register_log_if_missing(store, data_dir)
    return load_capture_deliver(
        store,
        sources,
        feeds,
        delivery,
        rules=rules,
        now=resolve_sync_time(now, store_dir),
    )


def monitored_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    receiver: Receiver | None = None,
    rules: Rules = DEFAULT_RULES,
    now: datetime | None = None,
) -> DataFrame:
    """Merge the change feeds and deliver the backlog, appending to the existing log. Return each change's outcome."""
    delivery = DeliveryConfig(
        resolve_receiver(receiver, store_dir),
        whole_backlog=True,
        currency=rules.currency,
    )
    store = open_store(spark, data_dir, store_dir)
    return sync_and_monitor(
        store, data_dir, delivery, rules, resolve_sync_time(now, store_dir)
    )


def mark_synced(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Mark rows accepted in the response log as synced. Return each staged row's resulting sync status."""
    store = open_store(spark, data_dir, store_dir)
    sync_time = resolve_sync_time(now, store_dir) or utc_now()
    with editing(store) as tx:
        accepted_keys = apply_responses(
            tx, read_input(spark, data_dir, RESPONSES), sync_time
        )
    flagged_df = with_accepted_flag(staged_rows(store.latest()), accepted_keys)
    return flagged_df.select(
        "entity", "id", col("accepted").alias("marked"), "synced", "sync_date"
    )


def purge_synced(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Delete rows accepted in the response log. Return the remaining rows."""
    store = open_store(spark, data_dir, store_dir)
    with editing(store) as tx:
        apply_responses(
            tx,
            read_input(spark, data_dir, RESPONSES),
            utc_now(),
            delete_after_sync=True,
        )
    return staged_rows(store.latest()).select("entity", "id", "sage_id", "synced")


def _run_traced_cycle(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    delivery: DeliveryConfig,
    now: datetime | None,
) -> DeliveryTrace:
    store = open_store(spark, data_dir, store_dir)
    register_log_if_missing(store, data_dir)
    return trace_delivery(
        store, lambda: run_cycle(store, delivery, resolve_sync_time(now, store_dir))
    )
