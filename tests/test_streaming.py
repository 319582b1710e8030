"""Tests for streaming jobs across micro-batches: late and duplicate rows, restarts, and batch replays."""

import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerflow.jobs.deliver import DeliveryConfig
from ledgerflow.model.entities import CUSTOMERS, DUE_DATES, ENTITIES
from ledgerflow.model.tables import (
    ACCOUNT_CHANGES,
    DOCUMENT_CHANGES,
    ENTRY_CHANGES,
    RESPONSES,
    Table,
)
from ledgerflow.sources.store import Store
from ledgerflow.streaming.acknowledgements import read_acknowledged_rows, start_marking
from ledgerflow.streaming.alerts import ALERTS, flush_pending_alerts, start_alerting
from ledgerflow.streaming.capture import start_capture, start_sync, sync_once
from ledgerflow.streaming.change_rates import CHANGE_RATES, start_rate_watch
from ledgerflow.streaming.feeds import Subscription
from ledgerflow.streaming.landing import read_landed, start_landing
from ledgerflow.streaming.reconciliation import changed_invoices, start_reconciliation
from tests.support.receivers import RecordingReceiver
from tests.support.rows import (
    NOON,
    account,
    add_file,
    arrow_table,
    change,
    customer,
    document,
    due_date,
    entry,
    invoice,
    response,
    values,
)
from tests.support.stores import Stopped, stage, staged, stopping_at_commit


@pytest.fixture
def subscription(tmp_path) -> Subscription:
    return Subscription(str(tmp_path / "feeds"), str(tmp_path / "progress"))


def after(seconds: float):
    return NOON + timedelta(seconds=seconds)


def delete_last_checkpoint_commit(subscription: Subscription) -> None:
    """Simulate a crash after the last batch was processed but before Spark committed it to the checkpoint."""
    commits_dir = Path(subscription.progress_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_capture_resumes_after_mid_stream_failure(store, subscription):
    stage(store, [customer(5, "411A")])
    subscription = replace(subscription, max_files_per_batch=1)
    for seq, key in [(3, "411A"), (2, "411B"), (1, "411A")]:
        add_file(
            subscription.feed_dir,
            ACCOUNT_CHANGES,
            change(seq, account(key, ct_encours=seq)),
        )
    with stopping_at_commit(2, raised=StreamingQueryException):
        start_capture(store, subscription).awaitTermination()
    start_capture(store, subscription).awaitTermination()
    assert staged(store, CUSTOMERS, "id", "sage_id", "credit_limit") == [
        (5, "411A", 3),
        (6, "411B", 2),
    ]


def test_batch_with_only_ignored_changes_leaves_staging_unchanged(store, subscription):
    stage(store, [customer(1, "411A", synced=True)])
    before = store.latest()
    ignored_changes = [
        change(1, account("401X")),
        change(2, account("411A", ct_email="x" * 256)),
    ]
    add_file(subscription.feed_dir, ACCOUNT_CHANGES, *ignored_changes)
    start_capture(store, subscription).awaitTermination()
    assert all(
        store.latest().paths(entity.staged) == before.paths(entity.staged)
        for entity in ENTITIES
    )


def test_replayed_batch_and_late_change_do_not_resend_delivered_row(
    store, subscription, tmp_path
):
    stage(store)
    receiver = RecordingReceiver(tmp_path / "received")
    add_file(
        subscription.feed_dir,
        ACCOUNT_CHANGES,
        change(2, account("411A")),
        change(3, account("4110")),
    )
    sync_once(store, subscription, DeliveryConfig(receiver), now=NOON)
    delete_last_checkpoint_commit(subscription)
    add_file(subscription.feed_dir, ACCOUNT_CHANGES, change(1, account("411A")))
    sync_once(store, subscription, DeliveryConfig(receiver), now=after(300))

    assert [keys for _, keys in receiver.keys()] == [["411A", "4110"], ["4110"]]
    assert staged(store, CUSTOMERS, "sage_id", "sync_date") == [
        ("4110", None),
        ("411A", NOON),
    ]


def test_sync_retries_while_idle_and_sends_change_made_during_delivery(
    store, subscription, tmp_path
):
    stage(store, [customer(1, "4110"), customer(2, "411A")])
    receiver = RecordingReceiver(tmp_path / "received")
    cycle_times = []

    def clock():
        """Return the next timestamp. Called between the capture and delivery steps of each sync cycle."""
        if not cycle_times:
            add_file(
                subscription.feed_dir,
                ACCOUNT_CHANGES,
                change(1, account("411A", ct_intitule="Renamed")),
            )
        cycle_times.append(after(len(cycle_times)))
        return cycle_times[-1]

    query = start_sync(
        store, subscription.every(0.1), DeliveryConfig(receiver), clock=clock
    )
    try:
        deadline = time.monotonic() + 300
        while len(cycle_times) < 4 and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert [keys for _, keys in receiver.keys()][:3] == [
        ["4110", "411A"],
        ["4110", "411A"],
        ["4110"],
    ]
    assert "Renamed" in receiver.bodies()[1][1]
    assert staged(store, CUSTOMERS, "sage_id", "sync_date") == [
        ("4110", None),
        ("411A", after(1)),
    ]


@pytest.mark.parametrize("turns_before_the_stop", [0, 1])
def test_sync_resumes_after_failure(
    store, subscription, tmp_path, turns_before_the_stop
):
    stage(store)
    receiver = RecordingReceiver(tmp_path / "received")

    def run_sync(num_cycles: int) -> None:
        clock = Mock(side_effect=[*[NOON] * num_cycles, Stopped])
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_sync(
                store, subscription.every(0.1), DeliveryConfig(receiver), clock=clock
            ).awaitTermination(300)

    add_file(subscription.feed_dir, ACCOUNT_CHANGES, change(1, account("411A")))
    run_sync(turns_before_the_stop)
    add_file(subscription.feed_dir, ACCOUNT_CHANGES, change(2, account("411B")))
    run_sync(2)
    assert [keys for _, keys in receiver.keys()] == [["411A"], ["411B"]]


def test_landing_supports_single_file_feed(spark, tmp_path):
    pq.write_table(
        arrow_table(ENTRY_CHANGES, [change(1, entry(1, "F1"))]),
        tmp_path / "entry_changes.parquet",
    )
    subscription = Subscription(str(tmp_path), str(tmp_path / "progress"))
    archive_dir = str(tmp_path / "archive")
    start_landing(spark, subscription, DUE_DATES, archive_dir).awaitTermination()
    assert values(read_landed(spark, DUE_DATES, archive_dir), "change_seq") == [1]


def test_landing_deduplicates_changes_and_partitions_by_change_day(
    spark, subscription, tmp_path
):
    archive_dir = tmp_path / "archive"
    first = change(2, entry(None, "F1"))
    late = change(1, entry(1, "F1"), at=NOON - timedelta(days=400), arrived=NOON)
    add_file(subscription.feed_dir, ENTRY_CHANGES, first, first)
    start_landing(spark, subscription, DUE_DATES, str(archive_dir)).awaitTermination()

    delete_last_checkpoint_commit(subscription)
    orphaned_task_dir = (
        archive_dir / "_temporary/0/task_1_0001_m_000000/change_day=2025-09-10"
    )
    orphaned_task_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table(ENTRY_CHANGES, [first]), orphaned_task_dir / "part-0.parquet"
    )
    add_file(subscription.feed_dir, ENTRY_CHANGES, first, late)
    start_landing(spark, subscription, DUE_DATES, str(archive_dir)).awaitTermination()

    assert values(
        read_landed(spark, DUE_DATES, str(archive_dir)), "change_seq", "ec_no"
    ) == [(1, 1), (2, None)]
    assert {path.name for path in archive_dir.glob("change_day=*")} == {
        "change_day=2024-08-06",
        "change_day=2025-09-10",
    }


def test_late_change_updates_its_event_time_window(store, subscription):
    def run_rate_watch(*changes: dict) -> list[tuple]:
        add_file(subscription.feed_dir, ACCOUNT_CHANGES, *changes)
        start_rate_watch(store, subscription, capacity=1).awaitTermination()
        return values(
            store.latest().read(CHANGE_RATES),
            "window_start",
            "changes",
            "changed_keys",
            "over_capacity",
        )

    first = change(1, account("411A"))
    next_window = change(2, account("411A"), at=after(300))
    assert run_rate_watch(first, next_window) == [
        (NOON, 1, 1, False),
        (after(300), 1, 1, False),
    ]
    late = [
        change(3, account("411A"), at=after(1)),
        change(4, account("411B"), at=after(299.999999)),
    ]
    assert run_rate_watch(first, *late) == [
        (NOON, 3, 2, True),
        (after(300), 1, 1, False),
    ]


def test_reconciliation_updates_when_due_date_moves_between_invoices(
    store, subscription
):
    stage(
        store,
        invoices=[invoice(1, "F1"), invoice(2, "F2")],
        due_dates=[due_date(1, "F1"), due_date(2, "F2")],
    )

    def run_reconciliation(feed, *changes: dict) -> list[tuple]:
        add_file(subscription.feed_dir, feed, *changes)
        start_reconciliation(store, subscription).awaitTermination()
        return values(
            changed_invoices(store.latest()),
            "sage_id",
            "due_count",
            "due_total",
            "verdict",
        )

    assert run_reconciliation(ENTRY_CHANGES, change(5, entry(1, "F2"))) == [
        ("F2", 2, 200, "difference")
    ]
    assert (
        run_reconciliation(
            ENTRY_CHANGES, change(4, entry(1, "F1")), change(6, entry(1, "F3"))
        )
        == []
    )
    document_changes = [
        change(1, document("F1")),
        change(2, document("F3", do_totalttc="100.99")),
    ]
    assert run_reconciliation(DOCUMENT_CHANGES, *document_changes) == [
        ("F1", 0, 0, "no_due_dates"),
        ("F3", 1, 100, "ok"),
    ]


def test_acknowledgements_keep_latest_sync_date_and_count_replayed_batch_once(
    store, subscription
):
    stage(store, invoices=[invoice(1, "F1")], due_dates=[due_date(7, "F1")])
    add_file(
        subscription.feed_dir,
        RESPONSES,
        response(1, "invoices", {"F1": "created"}, at=after(60)),
    )
    start_marking(store, subscription).awaitTermination()
    delete_last_checkpoint_commit(subscription)
    add_file(
        subscription.feed_dir,
        RESPONSES,
        response(2, "invoices", {"F1": "updated"}, at=NOON),
    )
    start_marking(store, subscription).awaitTermination()
    acknowledged_df = read_acknowledged_rows(store.latest())
    assert values(acknowledged_df, "id", "sync_date", "acceptances") == [
        (1, after(60), 2),
        (7, after(60), 2),
    ]
    assert staged(store, DUE_DATES, "synced") == [True]


def test_alert_fires_after_deadline_and_is_retracted_by_late_arriving_response(
    store, subscription
):
    def run_alerting(changes: list[dict], responses: list[dict]) -> list[int]:
        add_file(subscription.feed_dir, ACCOUNT_CHANGES, *changes)
        add_file(subscription.feed_dir, RESPONSES, *responses)
        start_alerting(store, subscription).awaitTermination()
        return values(store.latest().read(ALERTS), "change_seq")

    changes = [
        change(1, account("411A")),
        change(2, account("411B")),
        change(3, account("411C"), at=after(800)),
    ]
    assert run_alerting(changes, [response(1, "customers", {}, at=after(900))]) == []
    assert run_alerting(
        [], [response(2, "customers", {"411B": "created"}, at=after(901))]
    ) == [1, 2]
    assert run_alerting(
        changes, [response(3, "customers", {"411A": "created"}, at=after(900))]
    ) == [2]
    flush_pending_alerts(store)
    assert values(store.latest().read(ALERTS), "change_seq") == [2, 3]


def test_alerts_fire_when_no_requests_are_logged(store, subscription):
    changes = [change(1, account("411A")), change(2, account("411B"), at=after(901))]
    add_file(subscription.feed_dir, ACCOUNT_CHANGES, *changes)
    start_alerting(store, subscription).awaitTermination()
    assert values(store.latest().read(ALERTS), "change_seq") == [1]


def test_change_delivered_by_sync_raises_no_alert(spark, subscription, tmp_path):
    sync_store = Store(spark, subscription.feed_dir)
    alert_store = Store(spark, str(tmp_path / "watcher"))
    alert_subscription = replace(subscription, progress_dir=str(tmp_path / "watching"))
    stage(sync_store)
    add_file(
        subscription.feed_dir,
        ACCOUNT_CHANGES,
        change(1, account("411A")),
        change(2, account("4110")),
    )
    start_alerting(alert_store, alert_subscription).awaitTermination()
    sync_once(
        sync_store,
        subscription,
        DeliveryConfig(RecordingReceiver(tmp_path / "received")),
        now=after(5),
    )
    start_alerting(alert_store, alert_subscription).awaitTermination()
    flush_pending_alerts(alert_store)
    assert values(alert_store.latest().read(ALERTS), "sage_id") == ["4110"]


def test_empty_file_commits_nothing_and_missing_column_fails_stream(
    store, subscription
):
    stage(store, [customer(1, "411A", email="a@x.example")])
    add_file(subscription.feed_dir, ACCOUNT_CHANGES)
    start_capture(store, subscription).awaitTermination()
    columns = {
        name: dtype
        for name, dtype in ACCOUNT_CHANGES.columns.items()
        if name != "ct_email"
    }
    add_file(
        subscription.feed_dir,
        Table(ACCOUNT_CHANGES.name, columns),
        change(1, account("411A")),
    )
    with pytest.raises(
        StreamingQueryException, match="lacks the declared columns: ct_email"
    ):
        start_capture(store, subscription).awaitTermination()
    assert store.latest().version == 1
