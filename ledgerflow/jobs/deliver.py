"""Deliver pending rows to the receiver.

Requests are committed to the log first, and staging is then updated from that log. If a run stops
between the two steps, the next job completes it without resending. A task that fails while posting
is retried, so delivery is at-least-once.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if

from ledgerflow.delivery.answers import acceptances, with_parsed_responses
from ledgerflow.delivery.payloads import build_messages
from ledgerflow.delivery.posting import post_messages
from ledgerflow.delivery.queues import (
    BATCH_SIZE,
    build_outgoing_rows,
    get_backlog,
    get_next_batch,
    queue_order,
    get_candidate_rows,
)
from ledgerflow.delivery.receivers import Receiver
from ledgerflow.functions.times import timestamp_ntz_literal, utc_now
from ledgerflow.jobs.housekeeping import compact_small_files
from ledgerflow.jobs.settle import record_requests, apply_pending_responses
from ledgerflow.jobs.state import (
    UNSETTLED_REQUESTS,
    register_log_if_missing,
    get_last_request_id,
    read_staging_tables,
)
from ledgerflow.jobs.trace import trace_delivery
from ledgerflow.model.entities import (
    DEFAULT_RULES,
    ENTITIES,
    POSTED_ENTITIES,
    Entity,
    Frames,
)
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.ordered import numbered
from ledgerflow.reports.status import (
    STATISTIC_LABELS,
    update_sync_statistics,
    compute_sync_statistics,
)
from ledgerflow.session import map_concurrently, run_concurrently
from ledgerflow.sources.scratch import materialize, materialize_in_chunks
from ledgerflow.sources.store import Snapshot, Store

logger = logging.getLogger(__name__)

# Number of encoded message files each connection processes between request log commits.
_FILES_PER_SENDER = 4


@dataclass(frozen=True)
class DeliveryConfig:
    """Settings for delivering rows to a receiver."""

    receiver: Receiver
    batch_size: int = BATCH_SIZE
    # Post all pending rows, rather than one batch per entity.
    whole_backlog: bool = False
    # Remove accepted rows from staging, rather than marking them as synced.
    delete_after_sync: bool = False
    # Maximum number of concurrent requests; defaults to one per executor core.
    connections: int | None = None
    # Currency label for the pending amount in the statistics.
    currency: str = DEFAULT_RULES.currency

    def __post_init__(self):
        if self.batch_size < 1 or (
            self.connections is not None and self.connections < 1
        ):
            raise ValueError("batch_size and connections must be at least 1")

    def senders(self, spark: SparkSession) -> int:
        return self.connections or spark.sparkContext.defaultParallelism


class DeliveryResult(NamedTuple):
    """Delivery counts for one entity. `imported` and `updated` are reported by the receiver."""

    requests: int = 0
    failed: int = 0
    imported: int = 0
    updated: int = 0
    flagged: int = 0


class CycleReport(NamedTuple):
    """Staging statistics before and after a cycle, and delivery results keyed by entity name."""

    before: Row
    outcomes: dict[str, DeliveryResult]
    after: Row


def run_cycle(
    store: Store, delivery: DeliveryConfig, now: datetime | None = None
) -> CycleReport:
    """Post pending customers, then pending invoices, and apply the responses with `now` as the sync time.

    Invoices are sent even if the customer requests fail. Unaccepted rows stay pending for the next cycle.
    `now` defaults to the current time. If given, for replays, it is also logged as each request's timestamp.
    """
    start_snapshot = _prepare_store(store)
    staging = read_staging_tables(start_snapshot)
    stats_before = _log_statistics(
        "before", compute_sync_statistics(staging, delivery.currency)
    )
    pending_entities = [
        entity
        for entity in POSTED_ENTITIES
        if stats_before[STATISTIC_LABELS[entity].pending]
    ]
    entity_chunks = map_concurrently(
        store.spark, partial(_build_message_chunks, staging, delivery), pending_entities
    )
    ordered_chunks = [
        chunk_df for entity in pending_entities for chunk_df in entity_chunks[entity]
    ]
    results = _post_and_apply_responses(
        store, delivery, now, ordered_chunks, len(ordered_chunks)
    )

    end_snapshot = store.latest()
    replaced = _read_staging_diff(start_snapshot, end_snapshot)
    written = _read_staging_diff(end_snapshot, start_snapshot)
    stats_after = _log_statistics(
        "after",
        update_sync_statistics(stats_before, replaced, written, delivery.currency),
    )
    compact_small_files(store)
    return CycleReport(stats_before, results, stats_after)


def probe_and_deliver(
    store: Store, delivery: DeliveryConfig, now: datetime | None = None
) -> DataFrame:
    """Run one cycle if the receiver passes its readiness check, and return the outcome of each request."""
    delivery.receiver.probe()
    return trace_delivery(store, lambda: run_cycle(store, delivery, now)).outcomes()


def run_cycles(
    store: Store, delivery: DeliveryConfig, num_cycles: int, now: datetime | None = None
) -> dict[str, DeliveryResult]:
    """Run consecutive single-batch cycles, posting the same messages as `num_cycles` calls to `run_cycle`.

    Only a bounded prefix of each queue can be sent, so it is read once. Each cycle selects from it the
    rows not yet logged as accepted, and responses are applied to staging once at the end.
    """
    if delivery.whole_backlog:
        raise ValueError(
            "Back-to-back cycles post one batch each; the whole backlog takes a single run_cycle"
        )
    staging = read_staging_tables(_prepare_store(store))

    def build_candidate_messages(entity: Entity) -> DataFrame:
        outgoing_df = build_outgoing_rows(
            get_candidate_rows(staging, entity, num_cycles, delivery.batch_size),
            staging,
            entity,
        )
        ordered_df, _ = numbered(outgoing_df, "place", queue_order(entity))
        return build_messages(ordered_df, entity, keep=("place",))

    candidates_df = materialize(
        union_all(
            map_concurrently(
                store.spark, build_candidate_messages, POSTED_ENTITIES
            ).values()
        )
    )

    def get_next_messages() -> DataFrame:
        accepted_df = acceptances(store.latest().read(UNSETTLED_REQUESTS))
        pending_df = candidates_df.join(accepted_df, ["entity", "sage_id"], "left_anti")
        queues = (
            pending_df.filter(col("entity") == entity.name)
            for entity in POSTED_ENTITIES
        )
        batches_df = union_all(
            queue_df.orderBy("place").limit(delivery.batch_size) for queue_df in queues
        )
        # Use a single partition so that one task posts customers before invoices.
        return batches_df.coalesce(1).sortWithinPartitions("entity", "place")

    return _post_and_apply_responses(
        store,
        delivery,
        now,
        (get_next_messages() for _ in range(num_cycles)),
        num_cycles,
    )


def _prepare_store(store: Store) -> Snapshot:
    """Apply responses left by an earlier run, and register any log in the store's folder to avoid shadowing it."""
    apply_pending_responses(store)
    register_log_if_missing(store, store.location)
    return store.latest()


def _read_staging_diff(snapshot: Snapshot, other: Snapshot) -> Frames:
    """Read staged rows from the files that are in `snapshot` but not in `other`."""
    return {
        entity: snapshot.read(
            entity.staged,
            set(snapshot.paths(entity.staged)) - set(other.paths(entity.staged)),
        )
        for entity in ENTITIES
    }


def _build_message_chunks(
    staging: Frames, delivery: DeliveryConfig, entity: Entity
) -> list[DataFrame]:
    """Build an entity's messages for this cycle, split into chunks that are posted and logged sequentially.

    A backlog is encoded up front using the whole cluster, regardless of the connection limit. Chunking
    limits how much is resent after a task failure or an interrupted run.
    """
    if not delivery.whole_backlog:
        return [
            build_messages(get_next_batch(staging, entity, delivery.batch_size), entity)
        ]
    messages_df = build_messages(get_backlog(staging, entity), entity)
    return materialize_in_chunks(
        messages_df,
        files=_FILES_PER_SENDER * delivery.senders(messages_df.sparkSession),
    )


def _post_and_apply_responses(
    store: Store,
    delivery: DeliveryConfig,
    now: datetime | None,
    chunks: Iterable[DataFrame],
    num_chunks: int,
) -> dict[str, DeliveryResult]:
    """Post message chunks sequentially, committing the request log after each, then apply the responses."""
    last_id = get_last_request_id(store.latest())
    synced_at = now or utc_now()
    for chunk_number, chunk_df in enumerate(chunks, start=1):
        requests_df = post_messages(
            chunk_df,
            delivery.receiver,
            delivery.batch_size,
            delivery.senders(store.spark),
        )
        # Interleave request ids across chunks to keep them unique without counting each chunk's requests.
        log_df = requests_df.withColumn(
            "request_id", col("request_id") * num_chunks + (last_id + chunk_number)
        )
        if now:
            log_df = log_df.withColumn("sent_at", timestamp_ntz_literal(now))
        with store.transaction() as tx:
            record_requests(tx, log_df, synced_at, delivery.delete_after_sync)
    posted_df = store.latest().read(UNSETTLED_REQUESTS)
    results, _ = run_concurrently(
        store.spark,
        lambda: _report_results(posted_df),
        lambda: apply_pending_responses(store),
    )
    return results


def _report_results(requests_df: DataFrame) -> dict[str, DeliveryResult]:
    totals_df = (
        with_parsed_responses(requests_df)
        .groupBy("entity")
        .agg(
            count("*").alias("requests"),
            count_if(~col("succeeded")).alias("failed"),
            F.sum("imported").alias("imported"),
            F.sum("updated").alias("updated"),
            F.sum(array_size("warnings")).alias("flagged"),
        )
    )
    results = {entity.name: DeliveryResult() for entity in POSTED_ENTITIES}
    results.update(
        {name: DeliveryResult(*counts) for name, *counts in totals_df.collect()}
    )
    for name, result in results.items():
        logger.log(
            logging.WARNING if result.failed else logging.INFO,
            "Posted %s: %s",
            name,
            result,
        )
        if result.flagged:
            logger.warning(
                "%d invoices were sent with due dates that miss their total; the request log has the amounts",
                result.flagged,
            )
    return results


def _log_statistics(phase: str, stats_df: DataFrame) -> Row:
    row = stats_df.first()
    logger.info("Staging %s delivery: %s", phase, row.asDict())
    return row
