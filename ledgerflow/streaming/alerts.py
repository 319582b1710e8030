"""Raise an alert for each change that the receiver has not accepted by its deadline.

A change stays pending until a row arrives on any feed after its deadline, so alerts fire even while the
sender is down and logging nothing. An alert is raised if there was no acceptance between the change and
its deadline. The request log may also be late, so the alert is retracted if such an acceptance arrives later.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, some
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.delivery.answers import acceptances
from ledgerflow.delivery.queues import MAX_WAIT_SECONDS
from ledgerflow.functions.times import MICROS_PER_SECOND, to_epoch_micros
from ledgerflow.model.entities import DEFAULT_RULES, POSTED_ENTITIES, Rules
from ledgerflow.model.tables import RESPONSES, TIME, Table
from ledgerflow.operators.frames import union_labelled
from ledgerflow.operators.keyed import semi_join
from ledgerflow.operators.temporal import min_time_literal, with_event_flag
from ledgerflow.session import run_concurrently
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.store import Store, Transaction
from ledgerflow.sources.updates import upsert
from ledgerflow.staging.changes import outbound_changes
from ledgerflow.streaming.feeds import Batch, Subscription, apply_batches, arrival_times

FEEDS = (*(entity.feed for entity in POSTED_ENTITIES), RESPONSES)

_CHANGE_COLUMNS = {
    "entity": "string",
    "change_seq": "bigint",
    "sage_id": "string",
    "changed_at": TIME,
}
ALERTS = Table(
    "undelivered_changes",
    _CHANGE_COLUMNS,
    key=("entity", "change_seq"),
    sorted_by=("changed_at",),
)
_PENDING_CHANGES = Table("undecided_changes", _CHANGE_COLUMNS)
_ACCEPTANCE_TIMES = Table(
    "acceptance_times",
    {"entity": "string", "sage_id": "string", "sent_at": TIME},
    sorted_by=("sent_at", "sage_id"),
)
_JOIN_KEY = ("entity", "sage_id")
_WATERMARK_KEY = "latest arrival seen, in microseconds"


def start_alerting(
    store: Store,
    subscription: Subscription,
    rules: Rules = DEFAULT_RULES,
    patience_seconds: int = MAX_WAIT_SECONDS,
) -> StreamingQuery:
    """Start a query that maintains `ALERTS` from the customer and invoice feeds and the request log."""
    return apply_batches(
        store,
        subscription,
        FEEDS,
        partial(_update_alerts, rules=rules, patience_seconds=patience_seconds),
    )


def flush_pending_alerts(store: Store) -> None:
    """Treat the request log as complete and raise an alert for every pending change."""
    with store.transaction() as tx:
        upsert(tx, ALERTS, tx.read(_PENDING_CHANGES))
        tx.clear(_PENDING_CHANGES)


def _update_alerts(
    tx: Transaction, batch: Batch, rules: Rules, patience_seconds: int
) -> None:
    watermark, new_acceptances_df = run_concurrently(
        tx.spark,
        lambda: _advance_watermark(tx, batch),
        lambda: tx.read(
            _ACCEPTANCE_TIMES,
            tx.append(_ACCEPTANCE_TIMES, acceptances(batch[RESPONSES])),
        ),
    )
    by_state = {
        "new": outbound_changes(
            {entity: batch[entity.feed] for entity in POSTED_ENTITIES}, rules
        ),
        "waiting": tx.read(_PENDING_CHANGES),
        "alerted": semi_join(tx.read(ALERTS), new_acceptances_df, _JOIN_KEY).filter(
            col("changed_at")
            >= min_time_literal(new_acceptances_df, "sent_at")
            - timedelta(seconds=patience_seconds)
        ),
    }
    changes_df = materialize(
        union_labelled("state", by_state)
        .groupBy(*_CHANGE_COLUMNS)
        .agg(some(col("state") == "alerted").alias("alerted"))
    )
    acceptances_df = tx.read(_ACCEPTANCE_TIMES).filter(
        col("sent_at") >= min_time_literal(changes_df, "changed_at")
    )
    flagged_df = with_event_flag(
        changes_df,
        "accepted",
        acceptances_df,
        _JOIN_KEY,
        at="changed_at",
        event_at="sent_at",
        seconds=patience_seconds,
    )
    is_expired = (
        to_epoch_micros("changed_at") + patience_seconds * MICROS_PER_SECOND
        < lit(watermark)
    ).eqNullSafe(True)
    flagged_df = materialize(flagged_df.withColumn("expired", is_expired))
    new_alerts_df = flagged_df.filter("NOT alerted AND NOT accepted AND expired")
    retracted_df = flagged_df.filter("alerted AND accepted")
    run_concurrently(
        tx.spark,
        lambda: upsert(
            tx, ALERTS, new_alerts_df, replacing=new_alerts_df.union(retracted_df)
        ),
        lambda: tx.replace(
            _PENDING_CHANGES,
            flagged_df.filter("NOT alerted AND NOT accepted AND NOT expired"),
        ),
    )


def _advance_watermark(tx: Transaction, batch: Batch) -> int | None:
    timestamps = [
        tx.notes.get(_WATERMARK_KEY),
        arrival_times(batch).agg(F.max(to_epoch_micros("arrival"))).first()[0],
    ]
    tx.notes[_WATERMARK_KEY] = max(
        (ts for ts in timestamps if ts is not None), default=None
    )
    return tx.notes[_WATERMARK_KEY]
