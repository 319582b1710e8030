"""Common table expressions shared by the reference queries.

The queries define each plan's expected output as directly as possible and are not optimised for scale.
They reimplement the business rules instead of importing them, so a bug on either side causes a mismatch.
"""

from typing import NamedTuple

# DuckDB accepts trailing commas, NaN and Infinity as valid JSON, so check for them outside string literals.
PARSED_RESPONSES = r"""
parsed AS (
    SELECT *, regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf') AS lax,
           CASE WHEN http_status BETWEEN 200 AND 299 AND json_valid(body) AND NOT lax THEN body END AS doc
    FROM api_responses
), answers AS (
    SELECT *, coalesce(json_extract(doc, '$.success')::VARCHAR = 'true', false) AS succeeded,
           coalesce(TRY_CAST(json_extract_string(doc, '$.data.imported') AS BIGINT), 0) AS imported,
           coalesce(TRY_CAST(json_extract_string(doc, '$.data.updated') AS BIGINT), 0) AS updated,
           json_extract(doc, '$.data.processed[*]') AS processed
    FROM parsed
), elements AS (
    SELECT *, unnest(processed) AS element, generate_subscripts(processed, 1) AS item_no FROM answers WHERE succeeded
), items AS (
    SELECT request_id, item_no::INT AS item_no, entity, sent_at, duration_ms,
           json_extract_string(element, '$.sage_id') AS sage_id, json_extract_string(element, '$.status') AS status,
           coalesce(list_contains(sent_keys, sage_id), false) AS was_sent,
           was_sent AND coalesce(status IN ('created', 'updated')
                                 OR (entity = 'invoices' AND status = 'partially_updated'), false) AS accepted
    FROM elements
), acceptances AS (
    SELECT DISTINCT entity, sage_id, request_id, sent_at, duration_ms FROM items WHERE accepted
)"""

OUTBOUND_CHANGES = """
changes AS (
    SELECT 'customers' AS entity, change_seq, ct_num AS sage_id, changed_at
    FROM account_changes WHERE ct_num LIKE '411%'
    UNION
    SELECT 'invoices', change_seq, do_piece, changed_at
    FROM document_changes WHERE do_type = 7 AND do_tiers LIKE '411%' AND do_piece IS NOT NULL
)"""

CURRENT_ROWS = """
current_customers AS (
    SELECT * FROM stg_customers QUALIFY id = max(id) OVER (PARTITION BY sage_id)
), current_invoices AS (
    SELECT * FROM stg_invoices QUALIFY id = max(id) OVER (PARTITION BY sage_id)
), current_due_dates AS (
    SELECT * FROM stg_due_dates QUALIFY id = max(id) OVER (PARTITION BY sage_ecriture_id)
)"""

# All staged rows in a common schema. `route` and `sage_id` are the entity and key used to post each row.
STAGED = """
staged AS (
    SELECT 'customers' AS entity, 'customers' AS route, id, sage_id AS business_key, sage_id,
           credit_limit AS amount, synced, sync_date FROM stg_customers
    UNION ALL
    SELECT 'invoices', 'invoices', id, sage_id, sage_id, total_amount, synced, sync_date FROM stg_invoices
    UNION ALL
    SELECT 'due_dates', 'invoices', id, sage_ecriture_id::VARCHAR, invoice_sage_id, amount, synced, sync_date
    FROM stg_due_dates
)"""

IS_CUSTOMER = "ct_num LIKE '411%'"
IS_SALES_INVOICE = "do_type = 7 AND do_tiers LIKE '411%'"
IS_LOADED_INVOICE = (
    f"{IS_SALES_INVOICE} AND do_date >= DATE '2020-01-01' AND do_totalttc > 0"
)
IS_DUE_DATE = "n_reglement = 1 AND ct_num LIKE '411%' AND ec_echeance > DATE '2020-01-01' AND ec_montant > 0"

ACCOUNT_FITS = """greatest(length(ct_num), length(ct_telephone), 0) <= 50
    AND greatest(length(ct_intitule), length(ct_contact), length(ct_email), 0) <= 255"""
DOCUMENT_FITS = """greatest(length(do_piece), length(do_tiers), 0) <= 50
    AND greatest(length(do_ref), length(cbcreateur), 0) <= 100"""
ENTRY_FITS = "length(ct_num) <= 50 AND greatest(length(ec_reference), 0) <= 100"

# Column mappings from the accounting source tables to the staging business columns.
CUSTOMER_COLUMNS = """
    sage_id: ct_num, code: ct_num, company_name: ct_intitule, contact_name: ct_contact, email: ct_email,
    phone: ct_telephone, address: concat(ct_adresse, ' ', ct_complement), payment_delay: coalesce(n_cattarif, 30),
    currency: 'XOF', credit_limit: ct_encours, max_days_overdue: 30,
    risk_level: CASE ct_qualite WHEN 'FIDELE' THEN 'low' WHEN 'PROSPECT' THEN 'medium' ELSE 'high' END,
    notes: ct_commentaire, is_active: coalesce(ct_sommeil, 0) = 0"""
INVOICE_COLUMNS = """
    sage_id: do_piece, invoice_number: do_piece, customer_sage_id: do_tiers, reference: coalesce(do_ref, ''),
    type: 'invoice', invoice_date: do_date, currency: 'XOF', total_amount: do_totalttc, notes: coalesce(do_ref, ''),
    created_by: coalesce(cbcreateur, 'SAGE')"""
DUE_DATE_COLUMNS = """
    invoice_sage_id: left(ec_piece, 50), customer_sage_id: ct_num, sage_ecriture_id: ec_no, due_date: ec_echeance,
    amount: ec_montant, status_regle: coalesce(ec_statusregle, 0), montant_regle: coalesce(ec_montantregle, 0),
    date_regle: if(ec_dateregle > DATE '1900-01-01', ec_dateregle, NULL), reference: ec_reference"""


class Source(NamedTuple):
    """CDC metadata for an accounting table, used by queries that handle all three tables uniformly."""

    entity: str
    table: str
    scope: str
    fits: str
    mapping: str
    staged_key: str
    staged_amount: str


_IS_VALID_DOCUMENT = f"{DOCUMENT_FITS} AND do_piece IS NOT NULL AND do_date IS NOT NULL AND do_totalttc IS NOT NULL"
_IS_VALID_ENTRY = f"{ENTRY_FITS} AND ec_no IS NOT NULL AND ec_piece IS NOT NULL"
SOURCES = (
    Source(
        "customers",
        "src_accounts",
        IS_CUSTOMER,
        ACCOUNT_FITS,
        CUSTOMER_COLUMNS,
        "sage_id",
        "credit_limit",
    ),
    Source(
        "invoices",
        "src_documents",
        IS_SALES_INVOICE,
        _IS_VALID_DOCUMENT,
        INVOICE_COLUMNS,
        "sage_id",
        "total_amount",
    ),
    Source(
        "due_dates",
        "src_entries",
        IS_DUE_DATE,
        _IS_VALID_ENTRY,
        DUE_DATE_COLUMNS,
        "sage_ecriture_id",
        "amount",
    ),
)

LOADABLE_ROWS = f"""
loadable_customers AS (
    SELECT {CUSTOMER_COLUMNS} FROM src_accounts WHERE ct_num LIKE '411%' AND ct_intitule IS NOT NULL AND {ACCOUNT_FITS}
), loadable_invoices AS (
    SELECT {INVOICE_COLUMNS} FROM src_documents WHERE {IS_LOADED_INVOICE} AND do_piece IS NOT NULL AND {DOCUMENT_FITS}
), loadable_due_dates AS (
    SELECT DISTINCT {DUE_DATE_COLUMNS} FROM src_entries WHERE {IS_DUE_DATE} AND ec_no IS NOT NULL AND {ENTRY_FITS}
), rebuilt AS (
    SELECT 'customers' AS entity, 'customers' AS route, sage_id AS business_key, sage_id,
           NULL::VARCHAR AS parent_key, credit_limit AS amount FROM loadable_customers
    UNION ALL
    SELECT 'invoices', 'invoices', sage_id, sage_id, customer_sage_id, total_amount FROM loadable_invoices
    UNION ALL
    SELECT 'due_dates', 'invoices', sage_ecriture_id::VARCHAR, invoice_sage_id, invoice_sage_id, amount
    FROM loadable_due_dates SEMI JOIN loadable_invoices ON invoice_sage_id = sage_id
)"""

ELIGIBLE_CHANGES = f"""
changed_customers AS (
    SELECT DISTINCT change_seq, arrived_at, {CUSTOMER_COLUMNS}
    FROM account_changes WHERE ct_num LIKE '411%' AND {ACCOUNT_FITS}
), changed_invoices AS (
    SELECT DISTINCT change_seq, arrived_at, {INVOICE_COLUMNS} FROM document_changes
    WHERE {IS_SALES_INVOICE} AND {DOCUMENT_FITS}
      AND do_piece IS NOT NULL AND do_date IS NOT NULL AND do_totalttc IS NOT NULL
), changed_due_dates AS (
    SELECT DISTINCT change_seq, arrived_at, {DUE_DATE_COLUMNS}
    FROM entry_changes WHERE {IS_DUE_DATE} AND ec_no IS NOT NULL AND ec_piece IS NOT NULL AND {ENTRY_FITS}
), counted AS (
    SELECT 'customers' AS entity, 'customers' AS route, change_seq, arrived_at, sage_id AS business_key, sage_id,
           credit_limit AS amount FROM changed_customers
    UNION ALL
    SELECT 'invoices', 'invoices', change_seq, arrived_at, sage_id, sage_id, total_amount FROM changed_invoices
    UNION ALL
    SELECT 'due_dates', 'invoices', change_seq, arrived_at, sage_ecriture_id::VARCHAR, invoice_sage_id, amount
    FROM changed_due_dates
)"""

# Whether the mock receiver accepts a key.
IS_ACCEPTABLE = "(right(sage_id, 1) NOT IN ('0', '1', '2') OR (right(sage_id, 1) = '1' AND route = 'invoices'))"


def captured(
    output_cte: str, input_cte: str, among: str = "true", applied_if: str = "true"
) -> str:
    """Build CTEs that upsert eligible changes into `input_cte`.

    For each key, take the latest change matching `among` and apply it only if it satisfies `applied_if`.
    """
    return f"""
{output_cte}_winners AS (
    SELECT * FROM counted WHERE {among}
    QUALIFY change_seq = max(change_seq) OVER (PARTITION BY entity, business_key) AND {applied_if}
), {output_cte} AS (
    SELECT entity, route, id, business_key, sage_id, amount, synced, sync_date
    FROM {input_cte} ANTI JOIN {output_cte}_winners USING (entity, business_key)
    UNION ALL
    SELECT entity, w.route, s.id, business_key, w.sage_id, w.amount, false, NULL
    FROM {output_cte}_winners w LEFT JOIN {input_cte} s USING (entity, business_key)
)"""


def delivered(output_cte: str, input_cte: str, sync_time: str = "2025-10-01") -> str:
    """Build CTEs that simulate posting `input_cte`'s full backlog to the mock receiver, adding `posted` and `accepted`."""
    return f"""
{output_cte}_keys AS (
    SELECT *, count(DISTINCT entity) FILTER (synced IS NOT TRUE) OVER (PARTITION BY route, sage_id)
              = if(route = 'invoices', 2, 1) AS key_posted
    FROM {input_cte}
), {output_cte} AS (
    SELECT entity, route, id, business_key, sage_id, amount, key_posted AND k.synced IS NOT TRUE AS posted,
           key_posted AND {IS_ACCEPTABLE} AS accepted, if(accepted, true, k.synced) AS synced,
           if(accepted, TIMESTAMP '{sync_time}', k.sync_date) AS sync_date
    FROM {output_cte}_keys k
)"""
