"""Tests for the audit and drift reports, using small datasets with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from ledgerflow.model.tables import (
    ACCOUNT_CHANGES,
    ACCOUNTS,
    DOCUMENT_CHANGES,
    DOCUMENTS,
    ENTRIES,
    ENTRY_CHANGES,
    RESPONSES,
    STAGED_CUSTOMERS,
    STAGED_DUE_DATES,
    STAGED_INVOICES,
)
from ledgerflow.plans import auditing, checking, delivering, loading
from tests.support.rows import (
    NOON,
    account,
    change,
    customer,
    document,
    due_date,
    entry,
    invoice,
    response,
    values,
    write_data_folder,
)

FAILED_RESPONSE = {"http_status": None, "body": None}


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan, tables, **options: plan(
        spark, write_data_folder(tmp_path, tables), **options
    )


def hours_after_noon(hours: float):
    return NOON + timedelta(hours=hours)


def test_row_counts_include_duplicates_and_empty_tables(run):
    counts = dict(run(checking.row_counts, {ACCOUNTS: [account("411A")] * 2}).collect())
    assert (len(counts), counts["src_accounts"], sum(counts.values())) == (10, 2, 2)


def test_request_bodies_batch_ready_invoices_newest_first(run):
    invoices = [
        invoice(n, f"F{n}", invoice_date=date(2024, 3, n)) for n in (1, 2, 3, 4)
    ]
    tables = {
        STAGED_INVOICES: invoices,
        STAGED_DUE_DATES: [due_date(n, f"F{n}") for n in (1, 2, 3)],
    }
    bodies = run(delivering.invoice_request_bodies, tables, batch_size=2)
    batch_keys = bodies.selectExpr(
        "*", "from_json(body, 'array<struct<sage_id: string>>').sage_id AS keys"
    )
    assert values(batch_keys, "batch_no", "row_count", "keys") == [
        (1, 2, ["F3", "F2"]),
        (2, 1, ["F1"]),
    ]


def test_invalid_change_is_reported_once_per_violation(run):
    invalid = change(1, document("F1", do_date=None, do_ref="x" * 101))
    violations = run(
        checking.validate_changes,
        {DOCUMENT_CHANGES: [invalid, invalid, change(2, document(None, do_type=1))]},
    )
    assert values(violations, "column_name", "problem") == [
        ("do_date", "missing"),
        ("do_ref", "too_long"),
    ]


def test_captured_outside_backfill_uses_only_latest_change_per_key(run):
    changes = [
        document("F1", do_totalttc=0),
        document("F1"),
        document("F2"),
        document("F2", do_totalttc=-5),
    ]
    result = run(
        checking.captured_outside_backfill,
        {DOCUMENT_CHANGES: [change(*pair) for pair in enumerate(changes)]},
    )
    assert values(result, "sage_id", "reason", "amount") == [("F2", "not_positive", -5)]


def test_backfill_resends_accepted_keys_that_are_no_longer_staged(run):
    tables = {
        ACCOUNTS: [account(key) for key in ("411A", "411A", "411B", "411C")],
        STAGED_CUSTOMERS: [customer(1, "411B")],
        RESPONSES: [
            response(
                1, "customers", {"411A": "created", "411B": "created", "411C": "error"}
            )
        ],
    }
    assert run(checking.backfill_resends, tables).collect() == [
        ("customers", "411A", 2, NOON)
    ]


def test_field_drift_reports_changed_settlement_fields(run):
    unpaid = {"status_regle": 0, "montant_regle": 0}
    tables = {
        ENTRIES: [
            entry(1, "F1"),
            entry(2, "F1", ec_statusregle=1, ec_dateregle=date(2024, 5, 1)),
        ],
        STAGED_DUE_DATES: [
            due_date(1, "F1", **unpaid),
            due_date(2, "F1", **unpaid),
            due_date(3, "F1"),
        ],
    }
    drift = run(checking.due_date_field_drift, tables)
    assert values(drift, "id", "drifted_fields") == [
        (2, ["date_regle", "status_regle"])
    ]


def test_invoice_drift_reports_each_finding_type(run):
    documents = [
        document("F1"),
        document("F2"),
        document("F4", do_type=6),
        document("F5", do_totalttc=7),
    ]
    invoices = [
        invoice(1, "F1"),
        invoice(3, "F3", synced=True),
        invoice(4, "F4"),
        invoice(5, "F5"),
    ]
    drift = run(
        checking.invoice_drift, {DOCUMENTS: documents, STAGED_INVOICES: invoices}
    )
    assert values(drift, "sage_id", "finding", "delivered") == [
        ("F2", "missing", False),
        ("F3", "deleted", True),
        ("F4", "out_of_scope", False),
        ("F5", "stale", False),
    ]


def test_queue_blockers_include_only_keys_rejected_since_last_acceptance(run):
    responses = [
        response(1, "customers", {"411A": "error", "411B": "error", "411C": "error"}),
        response(
            2, "customers", {"411B": "updated", "411C": "error"}, at=hours_after_noon(1)
        ),
    ]
    queue = [customer(n, f"411{letter}") for n, letter in enumerate("ABC")]
    blockers = run(
        auditing.queue_blockers,
        {STAGED_CUSTOMERS: queue, RESPONSES: responses},
        batch_size=2,
    )
    actual = values(
        blockers, "sage_id", "batch_no", "place", "open_refusals", "blocked_places"
    )
    assert actual == [("411A", 1, 1, 1, 1), ("411C", 2, 1, 2, 2)]


def test_ledger_changes_are_counted_by_effect(run):
    row_images = [
        entry(1, "F1"),
        entry(1, "F1"),
        entry(1, "F1", ec_statusregle=1),
        entry(1, "F2"),
        entry(2, "F2"),
    ]
    effects = run(
        auditing.ledger_change_effects,
        {ENTRY_CHANGES: [change(*pair) for pair in enumerate(row_images)]},
    )
    counts = dict(values(effects, "effect", "changes"))
    assert counts == {"insert": 2, "nothing": 1, "unsent_fields": 1, "sent_fields": 1}


def test_daily_backlog_counts_change_until_subsequent_acceptance(run):
    changes = [
        change(1, account("411A")),
        change(2, account("411A"), at=hours_after_noon(24)),
        change(3, account("411B")),
    ]
    responses = [
        response(1, "customers", {"411B": "created"}, at=hours_after_noon(-1)),
        response(2, "customers", {"411A": "created"}, at=hours_after_noon(36)),
    ]
    date_range = {"first_day": date(2025, 9, 9), "last_day": date(2025, 9, 12)}
    backlog = run(
        auditing.daily_backlog,
        {ACCOUNT_CHANGES: changes, RESPONSES: responses},
        **date_range,
    )
    by_day = values(
        backlog.filter("entity = 'customers'"),
        "backlog_day",
        "waiting_changes",
        "waiting_keys",
    )
    assert [counts for _, *counts in by_day] == [[0, 0], [2, 2], [3, 2], [1, 1]]


def test_outage_requires_two_consecutive_failures(run):
    outcomes = [
        FAILED_RESPONSE,
        {},
        FAILED_RESPONSE,
        FAILED_RESPONSE,
        {},
        FAILED_RESPONSE,
        FAILED_RESPONSE,
        FAILED_RESPONSE,
    ]
    responses = [
        response(
            n, "customers", {f"411{n % 2}": "created"}, hours_after_noon(n), **overrides
        )
        for n, overrides in enumerate(outcomes)
    ]
    outages = run(
        auditing.outage_periods,
        {RESPONSES: [*responses, response(9, "invoices", {}, hours_after_noon(2.5))]},
    )
    assert values(
        outages,
        "first_request_id",
        "ended_at",
        "failures",
        "keys_delayed",
        "recovered_at",
    ) == [
        (2, hours_after_noon(3), 2, 2, hours_after_noon(4)),
        (5, hours_after_noon(7), 3, 2, None),
    ]


def test_failed_request_counts_as_attempt_but_not_rejection(run):
    statuses = ["error", "created", "error", "error", "partially_updated"]
    responses = [
        response(n, "customers", {"411A": status}, hours_after_noon(n))
        for n, status in enumerate(statuses)
    ]
    responses.append(
        response(
            9, "customers", {"411A": "error"}, hours_after_noon(9), **FAILED_RESPONSE
        )
    )
    history = run(auditing.retry_history, {RESPONSES: responses})
    assert history.collect() == [
        (
            "customers",
            "411A",
            6,
            1,
            NOON,
            hours_after_noon(9),
            hours_after_noon(1),
            3,
            True,
        )
    ]


def test_restored_row_is_synced_only_if_sent_after_its_last_change(run):
    tables = {
        STAGED_CUSTOMERS: [customer(1, "411A"), customer(2, "411D", synced=None)],
        ACCOUNT_CHANGES: [
            change(1, account("411B")),
            change(
                2, account("411C"), at=hours_after_noon(-1), arrived=hours_after_noon(1)
            ),
        ],
        RESPONSES: [
            response(1, "customers", dict.fromkeys(["411A", "411B", "411C"], "created"))
        ],
    }
    assert values(
        run(loading.restore_staging, tables),
        "business_key",
        "synced",
        "sync_date",
        "outdated_ack",
    ) == [
        ("411A", True, NOON, False),
        ("411B", True, NOON, False),
        ("411C", False, None, True),
        ("411D", None, None, False),
    ]


def test_monitored_sync_classifies_every_change_using_existing_and_new_requests(run):
    accounts = [
        account("411A"),
        account("411B"),
        account("4110"),
        account("411C", ct_email="x" * 256),
    ]
    tables = {
        ACCOUNT_CHANGES: [change(*pair) for pair in enumerate(accounts)],
        DOCUMENT_CHANGES: [change(1, document("F9"))],
        RESPONSES: [
            response(1, "customers", {"411A": "created"}, at=hours_after_noon(0.25))
        ],
    }
    assert values(
        run(delivering.monitored_sync, tables, now=hours_after_noon(2)),
        "sage_id",
        "accepted_at",
        "outcome",
    ) == [
        ("4110", None, "unaccepted"),
        ("411A", hours_after_noon(0.25), "on_time"),
        ("411B", hours_after_noon(2), "late"),
        ("411C", None, "quarantined"),
        ("F9", None, "unsent"),
    ]
