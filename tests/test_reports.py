"""Report edge cases with hand-computed expected values, plus predicate pushdown and column pruning checks."""

import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from ledgerflow.delivery.answers import (
    acceptances,
    extract_acknowledgements,
    with_parsed_responses,
)
from ledgerflow.functions.money import format_french_amount, format_whole_amount
from ledgerflow.model.entities import CUSTOMERS, DUE_DATES, INVOICES
from ledgerflow.model.tables import (
    RESPONSES,
    STAGED_CUSTOMERS,
    STAGED_DUE_DATES,
    STAGED_INVOICES,
)
from ledgerflow.plans import checking
from ledgerflow.reports.links import cluster_customers
from ledgerflow.reports.receivables import compute_month_end_overdue
from ledgerflow.reports.reconciliation import find_mismatched_totals, reconcile
from ledgerflow.sources.data_folder import read_tables
from ledgerflow.staging.admission import validate_backfill
from tests.support.plans import physical_plan
from tests.support.rows import (
    account,
    make_response_body,
    customer,
    document,
    due_date,
    entry,
    make_df,
    invoice,
    response,
    values,
)


def test_null_account_fields_map_to_defaults(spark):
    mapped_df = CUSTOMERS.to_staged(make_df(spark, CUSTOMERS.source, account("411A")))
    assert values(mapped_df, "address", "payment_delay", "risk_level", "is_active") == [
        (" ", 30, "high", True)
    ]


def test_credit_note_is_mapped_but_out_of_scope(spark):
    credit_note_df = make_df(spark, INVOICES.source, document("A1", do_type=6))
    assert values(
        INVOICES.to_staged(credit_note_df), "type", "reference", "created_by"
    ) == [("credit_note", "", "SAGE")]
    assert credit_note_df.filter(INVOICES.in_capture_scope()).isEmpty()


def test_sentinel_payment_dates_map_to_null(spark):
    payment_dates = [date(1753, 1, 1), date(1900, 1, 1), date(1900, 1, 2)]
    entries_df = make_df(
        spark,
        DUE_DATES.source,
        *(entry(1, "F1", ec_dateregle=day) for day in payment_dates),
    )
    assert values(DUE_DATES.to_staged(entries_df), "date_regle") == [
        None,
        None,
        date(1900, 1, 2),
    ]


def test_reconciliation_tolerance_boundaries(spark):
    totals = ["1000.01", "1000.02", "1000.99", "1001.00", "999.00"]
    rows = [invoice(n, f"F{n}", total_amount=total) for n, total in enumerate(totals)]
    invoices_df = make_df(spark, STAGED_INVOICES, *rows)
    due_dates_df = make_df(
        spark,
        STAGED_DUE_DATES,
        *(due_date(n, f"F{n}", amount=1000) for n in range(len(totals))),
    )
    assert values(find_mismatched_totals(invoices_df, due_dates_df), "sage_id") == [
        "F1",
        "F2",
        "F3",
        "F4",
    ]
    assert values(
        reconcile(invoices_df, due_dates_df).filter("validation = 'ok'"), "facture"
    ) == ["F0", "F1", "F2"]


@pytest.mark.parametrize(
    ("amount", "whole", "french"),
    [
        ("2.50", "3", "2,5"),
        ("-250.50", "-251", "-250,5"),
        ("-0.40", "0", "-0,4"),
        ("1000.00", "1,000", "1 000"),
        (
            "12345678901234567890.05",
            "12,345,678,901,234,567,890",
            "12 345 678 901 234 567 890,05",
        ),
    ],
)
def test_formats_whole_and_french_amounts(spark, amount, whole, french):
    amount_col = lit(Decimal(amount))
    formatted = (
        spark.range(1)
        .select(format_whole_amount(amount_col), format_french_amount(amount_col))
        .first()
    )
    assert formatted == (whole, french.replace(" ", "\N{NARROW NO-BREAK SPACE}"))


def test_acceptances_include_only_sent_keys_from_well_formed_successful_responses(
    spark,
):
    valid_body = make_response_body({"A": "created"})
    # These bodies are intentionally malformed.
    malformed_bodies = [
        None,
        "",
        valid_body[:-1],
        valid_body + "<br>",
        f"[{valid_body}]",
    ]
    malformed_bodies += [
        valid_body.replace("true", '"true"'),
        valid_body.replace('"', "'"),
        valid_body + ',{"__end_of_text":true}]<html>',
    ]
    responses = [
        response(10 + n, "customers", {"A": "created"}, body=body)
        for n, body in enumerate(malformed_bodies)
    ]
    responses += [
        response(
            1, "customers", {"A": "created", "B": "partially_updated", "C": "Created"}
        ),
        response(
            2,
            "invoices",
            {"B": "partially_updated", "é": "updated", "X": "created"},
            sent_keys=["B", "é", "D"],
        ),
        response(3, "customers", {"A": "created"}, http_status=500),
    ]
    assert values(
        acceptances(make_df(spark, RESPONSES, *responses)), "request_id", "sage_id"
    ) == [(1, "A"), (2, "B"), (2, "é")]


def test_response_counts_are_parsed_from_any_numeric_format(spark):
    counts = ["1", "1.0", '"1"', "1e0", "null", '"many"', "[1]"]
    bodies = [
        f'{{"success": true, "data": {{"imported": {count}, "updated": 2}}}}'
        for count in counts
    ]
    responses_df = make_df(
        spark,
        RESPONSES,
        *(response(n, "customers", {}, body=body) for n, body in enumerate(bodies)),
    )
    assert values(
        with_parsed_responses(responses_df), "request_id", "imported", "updated"
    ) == [(n, n < 4, 2) for n in range(7)]


def test_malformed_element_and_duplicate_json_key_do_not_drop_valid_elements(spark):
    body = '{"success": true, "x": 1, "x": 2, "data": {"processed": [7, {"sage_id": "A", "status": "created"}]}}'
    acks_df = extract_acknowledgements(
        make_df(spark, RESPONSES, response(1, "customers", {"A": "created"}, body=body))
    )
    assert values(acks_df, "item_no", "sage_id", "accepted") == [
        (1, None, False),
        (2, "A", True),
    ]


def test_clustering_ignores_contact_shared_by_more_than_twenty_customers(spark):
    at_limit = [customer(n, f"A{n:02d}", email="a@x.example") for n in range(20)]
    over_limit = [
        customer(100 + n, f"B{n:02d}", email="b@x.example") for n in range(21)
    ]
    clusters_df = cluster_customers(
        make_df(spark, STAGED_CUSTOMERS, *at_limit, *over_limit)
    )
    assert values(clusters_df, "cluster_id", "cluster_size") == [("A00", 20)] * 20


def test_partial_payment_reduces_overdue_amount_from_payment_month(spark):
    partially_paid = due_date(
        1,
        "F1",
        due_date=date(2024, 1, 31),
        montant_regle=30,
        date_regle=date(2024, 3, 31),
    )
    fully_paid = due_date(
        2,
        "F2",
        due_date=date(2024, 1, 30),
        montant_regle=100,
        date_regle=date(2024, 3, 1),
    )
    due_dates_df = make_df(spark, STAGED_DUE_DATES, partially_paid, fully_paid)
    overdue_df = compute_month_end_overdue(
        make_df(spark, STAGED_CUSTOMERS),
        due_dates_df,
        date(2023, 12, 1),
        date(2024, 3, 1),
    )
    assert values(
        overdue_df, "month_end", "overdue_items", "overdue_customers", "overdue_amount"
    ) == [
        (date(2024, 1, 31), 1, 1, 100),
        (date(2024, 2, 29), 2, 1, 200),
        (date(2024, 3, 31), 1, 1, 70),
    ]


class TestScans:
    @pytest.fixture
    def session(self, spark):
        session = spark.newSession()
        session.conf.set("spark.sql.maxMetadataStringLength", "2000")
        return session

    def test_scope_filters_are_pushed_down(self, session, data_root):
        source_df, staged_df = read_tables(
            session, str(data_root / "sf0.001"), DUE_DATES.source, DUE_DATES.staged
        )
        plan = physical_plan(
            validate_backfill(source_df, staged_df, DUE_DATES).admitted
        )
        for pushed_filter in (
            "EqualTo(n_reglement,1)",
            "StringStartsWith(ct_num,411)",
            "GreaterThan(ec_echeance,2020-01-01)",
        ):
            assert pushed_filter in plan
        assert "ReadSchema: struct<sage_ecriture_id:bigint>" in plan

    def test_sync_stats_scans_each_table_once_and_prunes_columns(
        self, session, data_root
    ):
        plan = physical_plan(checking.sync_stats(session, str(data_root / "sf0.001")))
        read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
        assert read_schemas == [
            "synced:boolean",
            "total_amount:decimal(15,2),synced:boolean",
            "synced:boolean",
        ]
