"""Tests for delivery payloads, request logging, and recovery from request, task and job failures."""

import json
import logging
import re
from datetime import date, datetime

import pytest

from ledgerflow.delivery.queues import with_due_dates
from ledgerflow.functions.times import utc_now
from ledgerflow.jobs.deliver import (
    DeliveryConfig,
    DeliveryResult,
    run_cycle,
    run_cycles,
)
from ledgerflow.jobs.end_to_end import load_capture_deliver
from ledgerflow.jobs.merge import merge
from ledgerflow.model.entities import CUSTOMERS, DUE_DATES, ENTITIES, INVOICES
from ledgerflow.model.tables import REQUEST_LOG, RESPONSES, STAGED_CUSTOMERS
from ledgerflow.plans import auditing, checking, delivering
from ledgerflow.sources.store import Store
from tests.support.plans import physical_plan
from tests.support.receivers import CrashingReceiver, RecordingReceiver
from tests.support.rows import (
    NOON,
    account,
    change,
    customer,
    document,
    due_date,
    entry,
    make_df,
    invoice,
    response,
    values,
    write_data_folder,
)
from tests.support.stores import make_sources, stage, staged, stopping_at_commit

LATER = datetime(2025, 9, 11)


@pytest.fixture
def receiver(tmp_path) -> RecordingReceiver:
    return RecordingReceiver(tmp_path / "received")


def stage_one_of_each(store: Store) -> None:
    stage(store, [customer(1, "411A")], [invoice(1, "FA")], [due_date(1, "FA")])


def test_cycle_sends_expected_payloads_and_reports_results(store, receiver, caplog):
    stage(
        store,
        [
            customer(
                1,
                "411'A",
                company_name='Café "Sud"\n',
                credit_limit="10.5",
                is_active=True,
            )
        ],
        [invoice(1, "FA", currency="XOF")],
        [
            due_date(1, "FA", amount=60, synced=True),
            due_date(2, "FA", amount=40, synced=None),
        ],
    )
    with caplog.at_level(logging.WARNING, "ledgerflow"):
        report = run_cycle(store, DeliveryConfig(receiver), NOON)

    assert receiver.bodies() == [
        (
            "/sync/customers",
            '[{"sage_id":"411\'A","code":null,"company_name":"Café \\"Sud\\"\\n","contact_name":null,"email":null,'
            '"phone":null,"address":null,"payment_delay":null,"currency":null,"credit_limit":10.50,'
            '"max_days_overdue":null,"risk_level":null,"notes":null,"is_active":true}]',
        ),
        (
            "/sync/invoices",
            '[{"sage_id":"FA","invoice_number":"FA","customer_sage_id":"411A","reference":null,"type":null,'
            '"invoice_date":"2024-03-01T00:00:00.000Z","currency":"XOF","total_amount":100.00,"notes":null,'
            '"created_by":null,"due_dates":[{"due_date":"2024-04-01","amount":40.00}]}]',
        ),
    ]
    assert staged(store, DUE_DATES, "amount", "synced", "sync_date") == [
        (40, True, NOON),
        (60, True, NOON),
    ]
    assert report.outcomes == {
        "customers": DeliveryResult(1, 0, 1, 0, 0),
        "invoices": DeliveryResult(1, 0, 1, 0, 1),
    }
    assert (report.before.montant_affiche, report.after.factures_en_attente) == (
        "100 XOF",
        0,
    )
    assert "1 invoices were sent with due dates that miss their total" in caplog.text
    request_log = store.latest().read(REQUEST_LOG)
    assert values(request_log, "sent_keys", "due_date_ids", "warnings") == [
        (["411'A"], [], []),
        (["FA"], [2], [(1, "FA", 100, 1, 40)]),
    ]
    assert report.after == checking.sync_stats(store.spark, store.location).first()
    acks = auditing.parse_acks(store.spark, store.location)
    assert values(acks, "sage_id", "accepted") == [("411'A", True), ("FA", True)]


def test_cycle_sends_nothing_when_no_rows_are_ready(store, receiver):
    invoices = [invoice(1, "FA"), invoice(2, "FB", synced=True), invoice(3, "FC")]
    stage(
        store,
        [customer(1, "411A", synced=True)],
        invoices,
        [due_date(1, "FA", synced=True), due_date(2, "FB")],
    )
    assert run_cycle(store, DeliveryConfig(receiver)).outcomes == {
        "customers": DeliveryResult(),
        "invoices": DeliveryResult(),
    }
    assert receiver.bodies() == []


def test_synced_rows_are_not_rewritten_and_idle_cycle_does_not_commit(store, receiver):
    stage(
        store,
        [customer(1, "411A"), customer(2, "411B"), customer(3, "411C", synced=True)],
    )
    config = DeliveryConfig(receiver, batch_size=1)
    run_cycle(store, config)
    first_snapshot = store.latest()
    run_cycle(store, config)
    second_snapshot = store.latest()
    unchanged_paths = set(first_snapshot.paths(STAGED_CUSTOMERS)) & set(
        second_snapshot.paths(STAGED_CUSTOMERS)
    )
    assert values(second_snapshot.read(STAGED_CUSTOMERS, unchanged_paths), "id") == [
        1,
        3,
    ]
    run_cycle(store, config)
    assert store.latest().version == second_snapshot.version


def test_due_dates_are_aggregated_once_for_duplicate_invoice_keys(scattered):
    invoices = scattered.range(2000).selectExpr(
        "id", "id DIV 2000 AS sage_id", "4000 AS total_amount"
    )
    due_dates = scattered.range(4000).selectExpr(
        "id",
        "id DIV 4000 AS invoice_sage_id",
        "id AS sage_ecriture_id",
        "current_date AS due_date",
        "1 AS amount",
    )
    result = with_due_dates(invoices, due_dates)
    assert set(
        re.findall(
            r"Aggregate\(keys=\[(\w+)#\d+L?\].*collect_list", physical_plan(result)
        )
    ) == {"sage_id"}
    assert result.filter("size(due_dates) = 4000 AND NOT flagged").count() == 2000


def test_persistent_store_appends_to_existing_log_and_uses_current_time(
    spark, tmp_path, receiver
):
    responses = [response(7, "customers", {"411A": "created"})]
    data_dir = write_data_folder(
        tmp_path / "data",
        {STAGED_CUSTOMERS: [customer(1, "411A")], RESPONSES: responses},
    )
    started_at = utc_now()
    (synced_at,) = values(
        delivering.sync_cycle(spark, data_dir, store_dir=data_dir, receiver=receiver),
        "sync_date",
    )
    assert started_at <= synced_at <= utc_now()
    assert values(auditing.parse_acks(spark, data_dir), "request_id", "sage_id") == [
        (7, "411A"),
        (8, "411A"),
    ]


def test_failed_request_is_logged_and_retried_next_cycle(store, tmp_path):
    stage_one_of_each(store)
    run_cycle(
        store,
        DeliveryConfig(
            RecordingReceiver(tmp_path / "first", broken_route="/sync/customers")
        ),
    )
    assert [staged(store, entity, "synced") for entity in ENTITIES] == [
        [False],
        [True],
        [True],
    ]

    healthy_receiver = RecordingReceiver(tmp_path / "second")
    run_cycle(store, DeliveryConfig(healthy_receiver))
    assert healthy_receiver.keys() == [("/sync/customers", ["411A"])]
    assert values(
        store.latest().read(REQUEST_LOG), "request_id", "http_status", "error_text"
    ) == [
        (1, None, "TimeoutError: timed out"),
        (2, 200, None),
        (3, 200, None),
    ]


@pytest.mark.parametrize("connections", [None, 1])
def test_backlog_is_sent_once_in_batches_with_customers_first(
    scattered, tmp_path, receiver, connections
):
    store = Store(scattered, str(tmp_path / "store"))
    row_ids = range(40)
    stage(
        store,
        [customer(row_id, f"411{row_id}") for row_id in row_ids],
        [invoice(row_id, f"F{row_id}") for row_id in row_ids],
        [due_date(row_id, f"F{row_id}") for row_id in row_ids],
    )
    run_cycle(
        store,
        DeliveryConfig(
            receiver, batch_size=7, whole_backlog=True, connections=connections
        ),
    )

    routes, batches = zip(*receiver.keys(), strict=True)
    assert list(routes) == sorted(routes)
    assert all(1 <= len(batch) <= 7 for batch in batches)
    assert sorted(sum(batches, [])) == sorted(
        f"{prefix}{row_id}" for prefix in ("411", "F") for row_id in row_ids
    )
    assert len(set(values(store.latest().read(REQUEST_LOG), "request_id"))) == len(
        batches
    )


def test_interrupted_backlog_resends_only_uncommitted_chunk(spark, tmp_path, receiver):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    store = Store(session, str(tmp_path / "store"))
    keys = [f"411{letter}" for letter in "ABCDEFGHIJ"]
    stage(store, [customer(row_id, key) for row_id, key in enumerate(keys)])
    config = DeliveryConfig(receiver, whole_backlog=True, connections=1)
    with stopping_at_commit(2):
        run_cycle(store, config)
    run_cycle(store, config)
    committed, uncommitted, *after_restart = (
        sorted(batch) for _, batch in receiver.keys()
    )
    assert (committed, uncommitted, sorted(sum(after_restart, []))) == (
        keys[:4],
        keys[4:8],
        keys[4:],
    )


def test_failed_task_is_retried(store, tmp_path):
    stage_one_of_each(store)
    receiver = CrashingReceiver(tmp_path / "received")
    run_cycle(store, DeliveryConfig(receiver))
    assert [keys for _, keys in receiver.keys()] == [["411A"], ["411A"], ["FA"]]
    assert values(store.latest().read(REQUEST_LOG), "entity") == [
        "customers",
        "invoices",
    ]
    assert [staged(store, entity, "synced") for entity in ENTITIES] == [
        [True],
        [True],
        [True],
    ]


def test_run_interrupted_before_marking_synced_recovers_without_resending(
    store, receiver
):
    stage_one_of_each(store)
    with stopping_at_commit(3):
        run_cycle(store, DeliveryConfig(receiver), NOON)
    assert [staged(store, entity, "synced") for entity in ENTITIES] == [
        [False],
        [False],
        [False],
    ]

    run_cycle(Store(store.spark, store.location), DeliveryConfig(receiver), LATER)
    assert len(receiver.bodies()) == 2
    assert [staged(store, entity, "sync_date") for entity in ENTITIES] == [
        [NOON],
        [NOON],
        [NOON],
    ]


@pytest.mark.parametrize("delete_after_sync", [False, True])
def test_change_after_interrupted_delivery_is_sent_despite_stale_ack(
    spark, store, receiver, delete_after_sync
):
    stage_one_of_each(store)
    config = DeliveryConfig(receiver, delete_after_sync=delete_after_sync)
    with stopping_at_commit(3):
        run_cycle(store, config)
    merge(
        store,
        {
            CUSTOMERS: make_df(
                spark, CUSTOMERS.feed, change(1, account("411A", ct_intitule="Renamed"))
            )
        },
    )
    run_cycle(store, config)
    assert [
        row["company_name"]
        for _, body in receiver.bodies()[2:]
        for row in json.loads(body)
    ] == ["Renamed"]


def test_late_arriving_change_does_not_reinsert_deleted_row(spark, store, receiver):
    stage(store)
    merge(
        store, {CUSTOMERS: make_df(spark, CUSTOMERS.feed, change(2, account("411A")))}
    )
    run_cycle(store, DeliveryConfig(receiver, delete_after_sync=True))
    merge(
        store,
        {
            CUSTOMERS: make_df(
                spark,
                CUSTOMERS.feed,
                change(1, account("411A", ct_intitule="Outdated")),
            )
        },
    )
    assert staged(store, CUSTOMERS) == []


def test_run_cycles_matches_repeated_run_cycle_calls(spark, tmp_path):
    suffixes = "3 0 3 4 3 3 1 5 6 4 7 8 9".split()
    stores = [Store(spark, str(tmp_path / name)) for name in ("single", "together")]
    receivers = [
        RecordingReceiver(tmp_path / name) for name in ("to-single", "to-together")
    ]
    for store in stores:
        stage(
            store,
            [
                customer(row_id, f"411{suffix}")
                for row_id, suffix in enumerate(suffixes)
            ],
            [
                invoice(n, f"F{suffix}", invoice_date=date(2024, 3, 20 - n))
                for n, suffix in enumerate(suffixes)
            ],
            [due_date(row_id, f"F{row_id}") for row_id in range(10) if row_id != 5],
        )
    for _ in range(3):
        run_cycle(stores[0], DeliveryConfig(receivers[0], batch_size=3), NOON)
    run_cycles(stores[1], DeliveryConfig(receivers[1], batch_size=3), 3, NOON)

    assert receivers[0].bodies() == receivers[1].bodies()
    assert all(
        staged(stores[0], entity) == staged(stores[1], entity) for entity in ENTITIES
    )


def test_second_resume_resends_only_rejected_rows(spark, tmp_path, receiver):
    tables = {
        STAGED_CUSTOMERS: [
            customer(1, "411A"),
            customer(2, "411B"),
            customer(3, "4110"),
        ],
        RESPONSES: [response(40, "customers", {"411A": "updated", "411B": "error"})],
    }
    data_dir = write_data_folder(tmp_path / "data", tables)
    store_dir = str(tmp_path / "store")
    first_result = delivering.delivery_resume(
        spark, data_dir, store_dir=store_dir, receiver=receiver
    )
    second_result = delivering.delivery_resume(
        spark, data_dir, store_dir=store_dir, receiver=receiver
    )

    assert values(first_result, "id", "outcome") == [
        (1, "recovered"),
        (2, "delivered"),
        (3, "refused"),
    ]
    assert values(second_result, "id", "outcome") == [(3, "refused")]
    assert [keys for _, keys in receiver.keys()] == [["411B", "4110"], ["4110"]]
    request_log = Store(spark, store_dir).latest().read(REQUEST_LOG)
    imported_id, resumed_id, retried_id = (
        request_id
        for _, request_id in values(request_log, "logged_in_version", "request_id")
    )
    assert 40 == imported_id < resumed_id < retried_id < 1000


def test_persistent_store_requires_explicit_receiver(spark, tmp_path):
    with pytest.raises(ValueError, match="Name a receiver"):
        delivering.sync_cycle(spark, str(tmp_path), store_dir=str(tmp_path))


def test_end_to_end_run_resumes_after_last_completed_stage(spark, store, receiver):
    sources = make_sources(spark, [account("411A")], [document("FA")], [entry(1, "FA")])
    feeds = {INVOICES: make_df(spark, INVOICES.feed, change(1, document("FB")))}
    config = DeliveryConfig(receiver, whole_backlog=True)
    with stopping_at_commit(2):
        load_capture_deliver(store, sources, feeds, config)

    for _ in range(2):
        counts = load_capture_deliver(store, make_sources(spark), feeds, config).filter(
            "entity = 'invoices'"
        )
        by_stage = values(counts, "stage", "total_rows", "synced_rows")
        assert by_stage == [("captured", 2, 0), ("delivered", 2, 1), ("loaded", 1, 0)]
        assert [keys for _, keys in receiver.keys()] == [["411A"], ["FA"]]
