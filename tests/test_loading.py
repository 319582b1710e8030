"""Load, merge and repair jobs: their output, idempotency and recovery after an interruption."""

from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from ledgerflow.jobs import repair
from ledgerflow.jobs.housekeeping import compact
from ledgerflow.jobs.load import backfill, rebuild
from ledgerflow.jobs.merge import merge
from ledgerflow.jobs.restore import restore
from ledgerflow.jobs.state import rejected_changes_table, rejected_rows_table
from ledgerflow.model.entities import CUSTOMERS, DUE_DATES, ENTITIES, INVOICES, Rules
from ledgerflow.model.tables import (
    ACCOUNTS,
    DOCUMENTS,
    ENTRIES,
    RESPONSES,
    STAGED_CUSTOMERS,
    Table,
)
from ledgerflow.plans import checking, loading
from ledgerflow.sources.data_folder import MissingColumnsError
from tests.support.plans import physical_plan
from tests.support.rows import (
    NOON,
    account,
    add_file,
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


def merge_rows(store, entity, *changes: dict) -> None:
    merge(store, {entity: make_df(store.spark, entity.feed, *changes)})


def all_staged_rows(store) -> list[list]:
    return [staged(store, entity) for entity in ENTITIES]


class TestLoad:
    @pytest.fixture
    def accounting(self, spark):
        return make_sources(
            spark,
            [
                account("411A", ct_intitule="Renamed"),
                account("411B"),
                account("411C", ct_telephone="9" * 51),
            ],
            [document("F1"), document("F2", do_ref="x" * 101), document(None)],
            [
                entry(1, "F1"),
                entry(1, "F1", ec_statusregle=0),
                entry(1, "F1", ec_montant=7),
                entry(2, "F2"),
            ],
        )

    def test_backfill_is_insert_only_and_idempotent(self, store, accounting):
        stage(store, customers=[customer(7, "411A", company_name="Kept", synced=None)])
        report = backfill(store, accounting)

        assert staged(store, CUSTOMERS, "id", "sage_id", "company_name", "synced") == [
            (7, "411A", "Kept", None),
            (8, "411B", "Atelier Exemple", False),
        ]
        assert staged(store, DUE_DATES, "invoice_sage_id", "amount") == [
            ("F1", 7),
            ("F1", 100),
        ]
        assert report.summary.first()[1:] == (1, 1, 2, 2, 1, 2, 1, 1, 2)
        assert values(report.reconciliation_sample, "validation") == [
            "⚠️ DIFFÉRENCE: -7"
        ]
        assert values(report.payload_preview, "sage_id") == ["F1"]

        first_run_rows = all_staged_rows(store)
        assert backfill(store, accounting).summary.first()[1:4] == (0, 0, 0)
        assert all_staged_rows(store) == first_run_rows
        rejected_df = store.latest().read(rejected_rows_table(CUSTOMERS))
        assert values(rejected_df, "ct_num", "problems") == [
            ("411C", [("ct_telephone", "too_long", 51)])
        ]

    def test_valid_and_rejected_rows_share_one_anti_join(
        self, store, accounting, monkeypatch
    ):
        stage(store, customers=[customer(7, "411A")])
        plans = []
        original_write = DataFrameWriter.parquet

        def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
            plans.append(physical_plan(writer._df))
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        backfill(store, {CUSTOMERS: accounting[CUSTOMERS]})
        assert "".join(plans).count("LeftAnti") == 1
        assert staged(store, CUSTOMERS, "sage_id") == ["411A", "411B"]
        assert values(
            store.latest().read(rejected_rows_table(CUSTOMERS)), "ct_num"
        ) == ["411C"]

    def test_interrupted_backfill_commits_nothing_and_completes_on_restart(
        self, store, accounting
    ):
        stage(store)
        with stopping_at_commit(1):
            backfill(store, accounting)
        assert all_staged_rows(store) == [[], [], []]
        backfill(store, accounting)
        assert [staged(store, entity, "id") for entity in ENTITIES] == [
            [1, 2],
            [1],
            [1, 2],
        ]

    def test_rebuild_resets_rows_ids_and_applied_changes(self, store, accounting):
        stage(store, customers=[customer(70, "411Z")])
        change_event = change(5, account("411A", ct_intitule="Edited"))
        merge_rows(store, CUSTOMERS, change_event)
        rebuild(store, accounting)
        assert (
            staged(store, CUSTOMERS, "id"),
            staged(store, CUSTOMERS, "sage_id"),
        ) == ([1, 2], ["411A", "411B"])
        merge_rows(store, CUSTOMERS, change_event)
        assert ("411A", "Edited") in staged(store, CUSTOMERS, "sage_id", "company_name")

    def test_rules_set_prefix_cutoff_and_currency(self, spark, store):
        cutoff_date = date(2023, 6, 1)
        documents = [
            document("F1", do_tiers="C1", do_date=cutoff_date),
            document("F2", do_tiers="C1", do_date=date(2023, 5, 31)),
        ]
        entries = [
            entry(1, "F1", ct_num="C1", ec_echeance=cutoff_date),
            entry(2, "F1", ct_num="C1"),
        ]
        rebuild(
            store,
            make_sources(spark, [account("C1"), account("411A")], documents, entries),
            Rules("C", cutoff_date, "EUR"),
        )
        assert staged(store, CUSTOMERS, "sage_id", "currency") == [("C1", "EUR")]
        assert staged(store, INVOICES, "sage_id", "currency") == [("F1", "EUR")]
        assert staged(store, DUE_DATES, "sage_ecriture_id") == [2]

    def test_validation_writes_full_rejected_rows(self, spark, tmp_path):
        documents = [document("F1"), document("F2", do_date=None, do_ref="R")]
        data_dir = write_data_folder(tmp_path / "data", {DOCUMENTS: documents})
        checking.validate_sources(spark, data_dir, output_dir=str(tmp_path / "refused"))
        rejected_df = spark.read.parquet(
            str(tmp_path / "refused" / "src_documents.parquet")
        )
        assert values(rejected_df, "do_piece", "do_ref", "problems") == [
            ("F2", "R", [("do_date", "missing", None)])
        ]

    def test_source_with_missing_columns_is_named_in_error(self, spark, tmp_path):
        for table in (DOCUMENTS, ENTRIES, Table(ACCOUNTS.name, {"ct_num": "string"})):
            add_file(tmp_path, table)
        with pytest.raises(
            MissingColumnsError,
            match="src_accounts .* lacks the declared columns: ct_intitule, ",
        ):
            checking.validate_sources(spark, str(tmp_path))

    def test_staging_table_with_missing_columns_is_rejected(self, spark, tmp_path):
        add_file(
            tmp_path,
            Table(STAGED_CUSTOMERS.name, {"id": "bigint", "sage_id": "string"}),
        )
        with pytest.raises(
            MissingColumnsError, match="stg_customers .* synced, sync_date"
        ):
            loading.upsert_customers(spark, str(tmp_path))


class TestMerge:
    def test_out_of_scope_batch_commits_nothing(self, store):
        stage(store, [customer(1, "411A")])
        merge_rows(store, CUSTOMERS, change(1, account("401X")))
        assert store.latest().version == 1

    def test_cdc_resumes_from_restored_staging(self, spark, store, tmp_path):
        change_event = change(1, account("411A"))
        responses_df = make_df(
            spark, RESPONSES, response(1, "customers", {"411A": "created"})
        )
        restore_args = (
            write_data_folder(tmp_path / "snapshot", {}),
            {CUSTOMERS: make_df(spark, CUSTOMERS.feed, change_event)},
            responses_df,
        )
        restore(store, *restore_args)
        merge_rows(store, CUSTOMERS, change_event, change(2, account("411B")))
        assert staged(store, CUSTOMERS, "id", "sage_id", "synced") == [
            (1, "411A", True),
            (2, "411B", False),
        ]
        with pytest.raises(ValueError, match="holds staging already"):
            restore(store, *restore_args)

    def test_upsert_overwrites_all_duplicates_applies_nulls_and_preserves_ids(
        self, store
    ):
        synced_fields = {"email": "old@x.example", "synced": True, "sync_date": NOON}
        stage(
            store,
            [
                customer(1, "411A", **synced_fields),
                customer(4, "411A"),
                customer(2, "411B", **synced_fields),
            ],
        )
        merge_rows(
            store,
            CUSTOMERS,
            change(2, account("411A")),
            change(1, account("411A", ct_email="new@x.example")),
        )
        assert staged(store, CUSTOMERS, "id", "email", "synced", "sync_date") == [
            (1, None, False, None),
            (2, "old@x.example", True, NOON),
            (4, None, False, None),
        ]

    def test_replayed_and_stale_changes_are_ignored(self, store):
        stage(store, invoices=[invoice(3, "F0")])
        changes = [
            change(9, document("F1", do_totalttc=9)),
            change(5, document("F2")),
            change(2, document("F1")),
        ]
        invalid_change = change(10, document("F1", do_date=None))
        merge_rows(store, INVOICES, *changes, invalid_change, invalid_change)
        merged_rows = staged(store, INVOICES)
        totals = staged(store, INVOICES, "id", "sage_id", "total_amount")
        assert totals == [(3, "F0", 100), (4, "F1", 9), (5, "F2", 100)]

        paths_before = store.latest().paths(INVOICES.staged)
        merge_rows(
            store,
            INVOICES,
            *changes,
            invalid_change,
            change(8, document("F1", do_totalttc=8)),
        )
        assert (staged(store, INVOICES), store.latest().paths(INVOICES.staged)) == (
            merged_rows,
            paths_before,
        )
        rejected_df = store.latest().read(rejected_changes_table(INVOICES))
        assert values(rejected_df, "change_seq", "problems") == [
            (10, [("do_date", "missing", None)])
        ]

    def test_due_date_moves_to_an_unstaged_invoice_but_not_out_of_scope(self, store):
        stage(store, due_dates=[due_date(1, "F1"), due_date(2, "F1")])
        merge_rows(
            store,
            DUE_DATES,
            change(1, entry(1, "F9")),
            change(2, entry(2, "F9", ec_montant=0)),
        )
        assert staged(store, DUE_DATES, "id", "invoice_sage_id", "amount") == [
            (1, "F9", 100),
            (2, "F1", 100),
        ]

    def test_deleted_row_id_is_not_reused(self, spark, store):
        stage(store, due_dates=[due_date(1, "F1"), due_date(2, "F1")])
        repair.delete_stale_due_dates(store, make_df(spark, ENTRIES, entry(1, "F1")))
        merge_rows(store, DUE_DATES, change(1, entry(8, "F1")))
        assert staged(store, DUE_DATES, "id", "sage_ecriture_id") == [(1, 1), (3, 8)]


class TestRepair:
    def test_deduplicated_row_stays_synced_only_if_all_duplicates_are_synced_and_match(
        self, store
    ):
        synced_fields = {"synced": True, "sync_date": NOON}
        matching = [
            customer(1, "411A", **synced_fields),
            customer(2, "411A", **synced_fields),
        ]
        conflicting = [
            customer(3, "411B", email="b@x.example", **synced_fields),
            customer(4, "411B", **synced_fields),
        ]
        partially_synced = [
            customer(5, "411C", synced=None),
            customer(6, "411C", **synced_fields),
        ]
        stage(
            store,
            customers=[
                *matching,
                *conflicting,
                *partially_synced,
                customer(7, "411D", synced=None),
            ],
        )
        assert repair.deduplicate_staging(store).count() == 3
        assert staged(store, CUSTOMERS, "id", "synced", "sync_date") == [
            (2, True, NOON),
            (4, False, None),
            (6, False, None),
            (7, None, None),
        ]
        assert repair.deduplicate_staging(store).isEmpty()

    def test_stuck_invoice_is_requeued_with_all_its_due_dates(self, store):
        synced_fields = {"synced": True, "sync_date": NOON}
        stage(
            store,
            invoices=[
                invoice(1, "F1", **synced_fields),
                invoice(2, "F2", **synced_fields),
            ],
            due_dates=[
                due_date(1, "F1", **synced_fields),
                due_date(2, "F1", synced=None),
                due_date(3, "F2", **synced_fields),
            ],
        )
        assert values(repair.requeue_stuck(store), "sage_id", "reason") == [
            ("F1", "due_dates_only")
        ]
        assert staged(store, INVOICES, "id", "synced", "sync_date") == [
            (1, False, None),
            (2, True, NOON),
        ]
        assert staged(store, DUE_DATES, "id", "synced") == [
            (1, False),
            (2, None),
            (3, True),
        ]
        assert repair.requeue_stuck(store).isEmpty()

    def test_stale_due_dates_are_deleted_and_compaction_preserves_remaining_rows(
        self, spark, store
    ):
        stage(store, due_dates=[due_date(row_id, "F1") for row_id in (1, 2, 3)])
        entries_df = make_df(
            spark,
            ENTRIES,
            entry(1, "F1"),
            entry(1, "F1", n_reglement=0),
            entry(2, "F1", ec_montant=None),
        )
        assert values(
            repair.delete_stale_due_dates(store, entries_df), "id", "reason"
        ) == [(2, "out_of_scope"), (3, "deleted")]
        assert repair.delete_stale_due_dates(store, entries_df).isEmpty()
        compact(store)
        assert (
            staged(store, DUE_DATES, "id"),
            len(store.latest().paths(DUE_DATES.staged)),
        ) == ([1], 1)

    def test_due_date_captured_since_the_extract_is_not_deleted(self, spark, store):
        stage(store, due_dates=[due_date(1, "F1")])
        merge_rows(store, DUE_DATES, change(1, entry(2, "F1")))
        for extracted_at, expected_deleted_ids in (
            (None, [1]),
            (NOON, []),
            (NOON + timedelta(seconds=1), [2]),
        ):
            report_df = repair.delete_stale_due_dates(
                store, make_df(spark, ENTRIES), extracted_at=extracted_at
            )
            assert values(report_df, "sage_ecriture_id") == expected_deleted_ids

    def test_resync_applies_each_action_and_is_idempotent(self, spark, store):
        stage(
            store,
            [
                customer(n, f"411{letter}", synced=True, sync_date=NOON)
                for n, letter in enumerate("ABCD")
            ],
        )
        merge_rows(store, CUSTOMERS, change(1, account("411A")))
        extract = {
            CUSTOMERS: make_df(
                spark,
                ACCOUNTS,
                account("411B"),
                account("411C"),
                account("411C", ct_encours=1),
            )
        }
        actions = [
            action
            for _, action in values(repair.resync(store, extract), "id", "action")
        ]
        assert actions == ["captured", "refreshed", "unresolved", "removed"]
        expected = [
            (0, "Atelier Exemple", None),
            (1, "Atelier Exemple", None),
            (2, None, NOON),
        ]
        assert staged(store, CUSTOMERS, "id", "company_name", "sync_date") == expected
        assert values(repair.resync(store, extract), "action") == [
            "captured",
            "current",
            "unresolved",
        ]

    def test_plan_without_store_dir_does_not_modify_live_store(self, spark, store):
        stage(
            store,
            invoices=[invoice(1, "F1", synced=True)],
            due_dates=[due_date(1, "F1", synced=True)],
        )
        merge_rows(store, INVOICES, change(1, document("F1")))
        version = store.latest().version
        assert values(
            loading.requeue_stuck_invoices(spark, store.location), "reason"
        ) == ["invoice_only"]
        assert store.latest().version == version
