"""Tests for snapshot-based change capture, which diffs successive extracts when there is no change feed."""

from datetime import timedelta

import pytest

from ledgerflow.jobs.deliver import DeliveryConfig, run_cycle
from ledgerflow.jobs.differences import apply_differences, deletions_table, derive_feeds
from ledgerflow.jobs.merge import merge
from ledgerflow.jobs.state import rejected_rows_table
from ledgerflow.model.entities import CUSTOMERS
from ledgerflow.model.tables import ACCOUNT_CHANGES, ACCOUNTS, DOCUMENTS, ENTRIES
from ledgerflow.sources.data_folder import read_feeds, read_table
from tests.support.receivers import RecordingReceiver
from tests.support.rows import NOON, account, customer, document, entry, make_df, values
from tests.support.stores import stage, staged


def accounts(spark, *rows: dict) -> dict:
    return {CUSTOMERS: make_df(spark, ACCOUNTS, *rows)}


def test_derived_feed_continues_change_sequence_and_can_be_merged(
    spark, store, tmp_path
):
    unchanged = account("411A")
    feed_dir = str(tmp_path / "feeds")
    old_extract = accounts(
        spark,
        unchanged,
        unchanged,
        account("411B", ct_encours=1),
        account("411C"),
        account(None),
    )
    new_extract = accounts(
        spark,
        unchanged,
        account("411B", ct_encours=1),
        account("411B", ct_email=""),
        account("411D"),
    )
    diff = derive_feeds(spark, old_extract, new_extract, feed_dir, NOON)
    assert values(
        diff, "business_key", "operation", "changed_columns", "old_amount", "new_amount"
    ) == [
        ("411B", "update", ["ct_email", "ct_encours"], 1, 1),
        ("411C", "delete", [], None, None),
        ("411D", "insert", [], None, None),
    ]
    stage(store)
    merge(store, read_feeds(spark, feed_dir, [CUSTOMERS]))
    assert staged(store, CUSTOMERS, "sage_id", "email") == [
        ("411B", ""),
        ("411D", None),
    ]

    assert derive_feeds(spark, new_extract, new_extract, feed_dir, NOON).isEmpty()
    derive_feeds(spark, new_extract, old_extract, feed_dir, NOON + timedelta(days=1))
    assert values(read_table(spark, feed_dir, ACCOUNT_CHANGES), "change_seq") == [
        1,
        2,
        4,
        5,
        6,
    ]
    deletions = read_table(spark, feed_dir, deletions_table(CUSTOMERS))
    assert values(deletions, "change_seq", "ct_num") == [(3, "411C"), (7, "411D")]


def test_apply_differences_is_idempotent(spark, store, tmp_path):
    stage(
        store,
        [
            customer(1, "411A", synced=True),
            customer(2, "411C"),
            customer(9, "411B", synced=True),
        ],
    )
    old_extract = accounts(spark, account("411A"), account("411B"), account("411C"))
    new_extract = accounts(
        spark,
        account("411A", ct_encours=5),
        account("411C", ct_email="x" * 256),
        account("411D"),
    )
    assert values(
        apply_differences(store, old_extract, new_extract),
        "business_key",
        "old_id",
        "action",
        "was_synced",
    ) == [
        ("411A", 1, "updated", True),
        ("411B", 9, "deleted", True),
        ("411D", None, "inserted", False),
    ]
    assert values(store.latest().read(rejected_rows_table(CUSTOMERS)), "ct_num") == [
        "411C"
    ]

    run_cycle(store, DeliveryConfig(RecordingReceiver(tmp_path / "received")))
    assert apply_differences(store, old_extract, new_extract).isEmpty()
    assert staged(store, CUSTOMERS, "id", "credit_limit", "synced") == [
        (1, 5, True),
        (2, None, True),
        (10, None, True),
    ]
