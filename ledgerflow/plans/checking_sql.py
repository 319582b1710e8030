"""DuckDB reference queries for the plans in `checking`."""

from ledgerflow.model.tables import INPUT_TABLES
from ledgerflow.plans.common_sql import (
    PARSED_RESPONSES,
    ELIGIBLE_CHANGES,
    CURRENT_ROWS,
    CUSTOMER_COLUMNS,
    DUE_DATE_COLUMNS,
    IS_DUE_DATE,
    IS_LOADED_INVOICE,
    IS_SALES_INVOICE,
    LOADABLE_ROWS,
    STAGED,
)

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS total FROM {table.name}"
    for table in INPUT_TABLES
)

SYNC_STATS = f"""
WITH {STAGED}, counts AS (
    SELECT count(*) FILTER (entity = 'customers') AS total_clients,
           count(*) FILTER (entity = 'customers' AND synced) AS clients_synchronises,
           total_clients - clients_synchronises AS clients_en_attente,
           count(*) FILTER (entity = 'invoices') AS total_factures,
           count(*) FILTER (entity = 'invoices' AND synced) AS factures_synchronisees,
           total_factures - factures_synchronisees AS factures_en_attente,
           count(*) FILTER (entity = 'due_dates') AS total_echeances,
           count(*) FILTER (entity = 'due_dates' AND synced) AS echeances_synchronisees,
           total_echeances - echeances_synchronisees AS echeances_en_attente,
           (sum(amount) FILTER (entity = 'invoices' AND synced IS NOT TRUE))::DECIMAL(25,2) AS montant_en_attente,
           (abs(nullif(montant_en_attente, 0)) * 100)::BIGINT AS cents
    FROM staged
)
SELECT * EXCLUDE (cents),
       if(montant_en_attente < 0, '-', '') || replace(format('{{:,}}', cents // 100), ',', chr(8239))
           || rtrim(format(',{{:02d}}', cents % 100), '0,') || ' XOF' AS montant_affiche
FROM counts
"""

BACKLOG_BY_CUSTOMER = f"""
WITH {CURRENT_ROWS}, waiting AS (
    SELECT *, sage_id IN (SELECT invoice_sage_id FROM stg_due_dates WHERE synced IS NOT TRUE) AS ready
    FROM stg_invoices WHERE synced IS NOT TRUE
)
SELECT customer_sage_id, company_name,
       CASE WHEN c.id IS NULL THEN 'not_staged' WHEN c.synced THEN 'synced' ELSE 'pending' END AS customer_state,
       count(*) AS pending_invoices, sum(total_amount)::DECIMAL(25,2) AS pending_amount,
       min(invoice_date) AS oldest_invoice_date, count(*) FILTER (ready) AS ready_invoices,
       sum(if(ready, total_amount, 0))::DECIMAL(25,2) AS ready_amount
FROM waiting LEFT JOIN current_customers c ON c.sage_id = customer_sage_id GROUP BY ALL
"""

CHECK_TOTALS = """
SELECT i.id, sage_id, total_amount, count(*) FILTER (d.synced IS NOT TRUE) AS due_count,
       sum(if(d.synced, 0, amount))::DECIMAL(25,2) AS due_total, (total_amount - due_total)::DECIMAL(25,2) AS gap,
       sum(if(d.synced, amount, 0))::DECIMAL(25,2) AS synced_total
FROM stg_invoices i JOIN stg_due_dates d ON invoice_sage_id = sage_id WHERE i.synced IS NOT TRUE
GROUP BY i.id, sage_id, total_amount HAVING due_count > 0 AND abs(gap) > 0.01
"""

RECONCILE_INVOICES = """
WITH paired AS (
    SELECT facture: sage_id, client: i.customer_sage_id, date_facture: invoice_date, montant_facture: total_amount,
           nb_echeances: count(amount), total_echeances: sum(amount)::DECIMAL(25,2)
    FROM stg_invoices i LEFT JOIN stg_due_dates ON invoice_sage_id = sage_id GROUP BY ALL
)
SELECT *, (montant_facture - total_echeances)::DECIMAL(25,2) AS ecart,
       CASE WHEN abs(ecart) < 1 THEN 'ok' WHEN abs(ecart) >= 1 THEN 'difference' END AS validation
FROM paired
"""

RECONCILIATION_SAMPLE = f"""
SELECT 'FACTURES AVEC ÉCHÉANCES' AS type, facture, client, strftime(r.date_facture, '%d/%m/%Y') AS date_facture,
       format('{{:,}} XOF', round(r.montant_facture)::BIGINT) AS montant_facture, nb_echeances,
       format('{{:,}} XOF', round(r.total_echeances)::BIGINT) AS total_echeances,
       if(r.validation = 'ok', '✅ OK', format('⚠️ DIFFÉRENCE: {{:,}}', round(ecart)::BIGINT)) AS validation
FROM ({RECONCILE_INVOICES}) r ORDER BY r.date_facture DESC, facture, client, r.montant_facture LIMIT 5
"""

INVOICE_LINES = """
SELECT i.id AS invoice_id, (count(d.id) OVER lines)::INT AS line_no, sage_id, i.customer_sage_id, invoice_date,
       total_amount, d.id AS due_date_id, due_date, amount,
       (total_amount - coalesce(sum(amount) OVER lines, 0))::DECIMAL(25,2) AS remaining
FROM stg_invoices i LEFT JOIN stg_due_dates d ON invoice_sage_id = sage_id
WINDOW lines AS (PARTITION BY i.id ORDER BY due_date, sage_ecriture_id, d.id)
"""


def _build_validation_sql(
    accounts_table: str, documents_table: str, entries_table: str, change_seq_expr: str
) -> str:
    return f"""
WITH checks AS (
    SELECT 'customers' AS entity, {change_seq_expr} AS change_seq, ct_num AS business_key,
           unnest(['ct_num', 'ct_telephone', 'ct_intitule', 'ct_contact', 'ct_email']) AS column_name,
           unnest([ct_num, ct_telephone, ct_intitule, ct_contact, ct_email]) AS value,
           unnest([50, 50, 255, 255, 255]) AS width
    FROM {accounts_table} WHERE ct_num LIKE '411%'
    UNION ALL
    SELECT 'invoices', {change_seq_expr}, do_piece,
           unnest(['do_piece', 'do_tiers', 'do_ref', 'cbcreateur', 'do_date', 'do_totalttc']),
           unnest([do_piece, do_tiers, do_ref, cbcreateur, do_date::VARCHAR, do_totalttc::VARCHAR]),
           unnest([50, 50, 100, 100, NULL, NULL])
    FROM {documents_table} WHERE {IS_SALES_INVOICE}
    UNION ALL
    SELECT 'due_dates', {change_seq_expr}, ec_no::VARCHAR, unnest(['ct_num', 'ec_reference', 'ec_no', 'ec_piece']),
           unnest([ct_num, ec_reference, ec_no::VARCHAR, ec_piece]), unnest([50, 100, NULL, NULL])
    FROM {entries_table} WHERE {IS_DUE_DATE}
)
SELECT entity, change_seq, business_key, column_name, if(value IS NULL, 'missing', 'too_long') AS problem,
       length(value)::INT AS value_length
FROM checks
WHERE length(value) > width
   OR (value IS NULL AND column_name IN ('do_piece', 'do_date', 'do_totalttc', 'ec_no', 'ec_piece'))
"""


VALIDATE_SOURCES = f"""
SELECT * EXCLUDE (change_seq) FROM ({_build_validation_sql("src_accounts", "src_documents", "src_entries", "NULL")})
"""

VALIDATE_CHANGES = f"""
SELECT DISTINCT * FROM ({_build_validation_sql("account_changes", "document_changes", "entry_changes", "change_seq")})
"""

CAPTURED_OUTSIDE_BACKFILL = f"""
WITH {ELIGIBLE_CHANGES}, checked AS (
    SELECT 'customers' AS entity, sage_id, change_seq, if(company_name IS NULL, 'no_name', NULL) AS reason,
           credit_limit AS amount
    FROM changed_customers
    UNION ALL
    SELECT 'invoices', sage_id, change_seq,
           CASE WHEN year(invoice_date) < 2020 THEN 'too_old' WHEN total_amount <= 0 THEN 'not_positive' END,
           total_amount
    FROM changed_invoices
)
SELECT * FROM checked QUALIFY change_seq = max(change_seq) OVER (PARTITION BY entity, sage_id) AND reason IS NOT NULL
"""

BACKFILL_RESENDS = f"""
WITH {LOADABLE_ROWS}, {STAGED}, {PARSED_RESPONSES}, reloaded AS (
    SELECT entity, sage_id, count(*) AS source_rows FROM rebuilt ANTI JOIN staged USING (entity, sage_id) GROUP BY ALL
)
SELECT entity, sage_id, source_rows, max(sent_at) AS last_accepted_at
FROM reloaded JOIN acceptances USING (entity, sage_id) GROUP BY ALL
"""

LOAD_FUNNEL = """
WITH outcomes AS (
    SELECT 'customers' AS entity, ct_encours AS value,
           CASE WHEN (ct_num LIKE '411%') IS NOT TRUE THEN 'not_customer'
                WHEN ct_intitule IS NULL THEN 'no_name'
                WHEN ct_num IN (SELECT sage_id FROM stg_customers) THEN 'staged'
                ELSE 'candidate' END AS outcome
    FROM src_accounts
    UNION ALL
    SELECT 'invoices', do_totalttc,
           CASE WHEN do_type IS DISTINCT FROM 7 THEN 'wrong_type'
                WHEN (do_tiers LIKE '411%') IS NOT TRUE THEN 'not_customer'
                WHEN (do_date >= DATE '2020-01-01') IS NOT TRUE THEN 'too_old'
                WHEN (do_totalttc > 0) IS NOT TRUE THEN 'not_positive'
                WHEN do_piece IS NULL THEN 'no_key'
                WHEN do_piece IN (SELECT sage_id FROM stg_invoices) THEN 'staged'
                ELSE 'candidate' END
    FROM src_documents
    UNION ALL
    SELECT 'due_dates', ec_montant,
           CASE WHEN n_reglement IS DISTINCT FROM 1 THEN 'wrong_type'
                WHEN (ct_num LIKE '411%') IS NOT TRUE THEN 'not_customer'
                WHEN (ec_echeance > DATE '2020-01-01') IS NOT TRUE THEN 'too_old'
                WHEN (ec_montant > 0) IS NOT TRUE THEN 'not_positive'
                WHEN ec_no IS NULL THEN 'no_key'
                WHEN ec_no IN (SELECT sage_ecriture_id FROM stg_due_dates) THEN 'staged'
                WHEN (left(ec_piece, 50) IN (SELECT sage_id FROM stg_invoices)) IS NOT TRUE THEN 'no_invoice'
                ELSE 'candidate' END
    FROM src_entries
)
SELECT entity, outcome, count(*) AS row_count, sum(coalesce(value, 0))::DECIMAL(25,2) AS amount
FROM outcomes GROUP BY ALL
"""

CONTROL_TOTALS = f"""
WITH sides AS (
    SELECT do_date AS day, do_totalttc AS source, NULL AS staged, NULL AS synced
    FROM src_documents WHERE {IS_LOADED_INVOICE}
    UNION ALL
    SELECT invoice_date, NULL, total_amount, if(synced, total_amount, NULL) FROM stg_invoices
)
SELECT coalesce(month, year, 'all') AS period,
       count(source) AS source_rows, coalesce(sum(source), 0)::DECIMAL(25,2) AS source_amount,
       count(staged) AS staged_rows, coalesce(sum(staged), 0)::DECIMAL(25,2) AS staged_amount,
       count(synced) AS synced_rows, coalesce(sum(synced), 0)::DECIMAL(25,2) AS synced_amount,
       (source_amount - staged_amount)::DECIMAL(25,2) AS gap
FROM (SELECT *, strftime(day, '%Y') AS year, strftime(day, '%Y-%m') AS month FROM sides) GROUP BY ROLLUP (year, month)
"""


def _build_field_drift_sql(
    staging_table: str, expected_sql: str, key: str, fields: str
) -> str:
    checks = ", ".join(
        f"if(bool_and(s.{name} IS DISTINCT FROM e.{name}), ['{name}'], [])"
        for name in fields.split()
    )
    return f"""
SELECT id, {key}, synced, flatten([{checks}]) AS drifted_fields
FROM {staging_table} s JOIN ({expected_sql}) e USING ({key}) GROUP BY id, {key}, synced HAVING len(drifted_fields) > 0
"""


CUSTOMER_FIELD_DRIFT = _build_field_drift_sql(
    "stg_customers",
    f"SELECT {CUSTOMER_COLUMNS} FROM src_accounts",
    "sage_id",
    "address company_name contact_name credit_limit email is_active notes payment_delay phone risk_level",
)

DUE_DATE_FIELD_DRIFT = _build_field_drift_sql(
    "stg_due_dates",
    f"SELECT {DUE_DATE_COLUMNS} FROM src_entries",
    "sage_ecriture_id",
    "amount customer_sage_id date_regle due_date invoice_sage_id montant_regle reference status_regle",
)

INVOICE_DRIFT = f"""
WITH source AS (
    SELECT do_piece AS sage_id, count(*) AS source_rows,
           list_sort(list(DISTINCT [do_tiers, do_date::VARCHAR, do_totalttc::VARCHAR, coalesce(do_ref, '')])
                     FILTER ({IS_LOADED_INVOICE})) AS in_scope
    FROM src_documents WHERE do_piece IS NOT NULL GROUP BY ALL
), staged AS (
    SELECT sage_id, count(*) AS staged_rows, bool_or(synced) AS delivered,
           list_sort(list(DISTINCT [customer_sage_id, invoice_date::VARCHAR, total_amount::VARCHAR,
                                    coalesce(reference, '')])) AS held
    FROM stg_invoices GROUP BY ALL
)
SELECT sage_id,
       CASE WHEN held IS NULL THEN 'missing' WHEN source.source_rows IS NULL THEN 'deleted'
            WHEN in_scope IS NULL THEN 'out_of_scope' ELSE 'stale' END AS finding,
       coalesce(source_rows, 0) AS source_rows, coalesce(staged_rows, 0) AS staged_rows, delivered IS TRUE AS delivered
FROM source FULL JOIN staged USING (sage_id) WHERE in_scope IS DISTINCT FROM held
"""

ORPHAN_ROWS = """
SELECT 'invoices' AS entity, i.id, 'no_customer' AS problem, customer_sage_id, total_amount AS amount
FROM stg_invoices i ANTI JOIN stg_customers c ON c.sage_id = customer_sage_id
UNION ALL
SELECT 'invoices', i.id, 'no_due_date', i.customer_sage_id, total_amount
FROM stg_invoices i ANTI JOIN stg_due_dates ON invoice_sage_id = sage_id
UNION ALL
SELECT 'due_dates', d.id, 'no_customer', customer_sage_id, amount
FROM stg_due_dates d ANTI JOIN stg_customers ON sage_id = customer_sage_id
UNION ALL
SELECT 'due_dates', d.id, if(invoice_sage_id IN (SELECT sage_id FROM stg_invoices), 'other_customer', 'no_invoice'),
       d.customer_sage_id, amount
FROM stg_due_dates d ANTI JOIN stg_invoices i ON sage_id = invoice_sage_id AND i.customer_sage_id = d.customer_sage_id
"""

DOUBLE_BILLED_INVOICES = f"""
WITH {CURRENT_ROWS}
SELECT sage_id, customer_sage_id, total_amount, lag(sage_id) OVER alike AS earlier_sage_id,
       (invoice_date - lag(invoice_date) OVER alike)::INT AS days_apart,
       (nullif(reference, '') = lag(reference) OVER alike) IS TRUE AS same_reference
FROM current_invoices WHERE total_amount > 0
WINDOW alike AS (PARTITION BY customer_sage_id, total_amount ORDER BY invoice_date, sage_id)
QUALIFY days_apart <= 7
"""

DUPLICATE_CUSTOMER_CLUSTERS = f"""
WITH RECURSIVE {CURRENT_ROWS}, contacts AS (
    SELECT sage_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM current_customers WHERE email LIKE '%@%'
    UNION ALL
    SELECT sage_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM current_customers WHERE length(digits) >= 8
), genuine AS (
    SELECT * FROM contacts QUALIFY count(*) OVER (PARTITION BY contact) <= 20
), links AS (
    SELECT DISTINCT a.sage_id, b.sage_id AS other FROM genuine a JOIN genuine b USING (contact)
), reach AS (
    SELECT sage_id, other FROM links
    UNION
    SELECT r.sage_id, l.other FROM reach r JOIN links l ON l.sage_id = r.other
)
SELECT sage_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY sage_id HAVING count(*) > 1
"""

DOCUMENT_CHAINS = """
WITH RECURSIVE parents AS (
    SELECT do_piece, min(do_ref) AS parent_piece FROM src_documents
    WHERE do_ref <> do_piece AND do_ref IN (SELECT do_piece FROM src_documents) GROUP BY do_piece
), descent AS (
    SELECT do_piece, parent_piece AS root_piece, 1 AS depth
    FROM parents WHERE parent_piece NOT IN (SELECT do_piece FROM parents)
    UNION ALL
    SELECT p.do_piece, root_piece, depth + 1 FROM descent d JOIN parents p ON p.parent_piece = d.do_piece
)
SELECT do_piece, parent_piece, root_piece, depth, depth IS NULL AS circular
FROM parents LEFT JOIN descent USING (do_piece)
"""
