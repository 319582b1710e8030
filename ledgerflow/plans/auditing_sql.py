"""DuckDB reference queries for the plans in `auditing`."""

from ledgerflow.plans.common_sql import (
    PARSED_RESPONSES,
    CURRENT_ROWS,
    CUSTOMER_COLUMNS,
    DUE_DATE_COLUMNS,
    IS_DUE_DATE,
    IS_SALES_INVOICE,
    OUTBOUND_CHANGES,
)
from ledgerflow.plans.delivering_sql import CHUNK_BACKLOG

PARSE_ACKS = f"WITH {PARSED_RESPONSES} SELECT request_id, item_no, entity, sage_id, status, was_sent, accepted FROM items"

DELIVERY_SUMMARY = f"""
WITH {PARSED_RESPONSES}
SELECT entity, sent_at::DATE AS sent_day, count(*) AS requests, count(*) FILTER (NOT succeeded) AS failed,
       sum(len(sent_keys))::BIGINT AS keys_sent, sum(if(succeeded, a.imported, 0))::BIGINT AS imported,
       sum(if(succeeded, a.updated, 0))::BIGINT AS updated,
       sum(if(succeeded, a.imported + a.updated, 0))::BIGINT AS reported
FROM answers a GROUP BY ALL
"""

ACK_ANOMALIES = f"""
WITH {PARSED_RESPONSES}, listed AS (
    SELECT *, count(*) OVER (PARTITION BY request_id, sage_id) AS times FROM items
)
SELECT request_id, a.entity,
       (any_value(list_unique(sent_keys)) - count(DISTINCT sage_id) FILTER (was_sent))::INT AS unanswered,
       (count(*) FILTER (NOT was_sent))::INT AS never_sent,
       (count(DISTINCT sage_id) FILTER (times > 1))::INT AS repeated,
       imported <> count(*) FILTER (status = 'created')
           OR updated <> count(*) FILTER (status = 'updated') AS counts_differ
FROM answers a LEFT JOIN listed USING (request_id) WHERE succeeded
GROUP BY request_id, a.entity, imported, updated HAVING unanswered + never_sent + repeated > 0 OR counts_differ
"""

RETRY_HISTORY = f"""
WITH {PARSED_RESPONSES}, sent AS (
    SELECT DISTINCT entity, request_id, sent_at, succeeded, unnest(sent_keys) AS sage_id FROM answers
), attempts AS (
    SELECT s.*, a.sent_at AS accepted_at, max(a.sent_at) OVER (PARTITION BY s.entity, s.sage_id) AS cleared_at
    FROM sent s LEFT JOIN acceptances a USING (request_id, sage_id) WHERE s.sage_id IS NOT NULL
)
SELECT entity, sage_id, count(*) AS attempts, count(accepted_at) AS acceptances, min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at, max(accepted_at) AS last_accepted_at,
       count(*) FILTER (succeeded AND accepted_at IS NULL AND (sent_at <= cleared_at) IS NOT TRUE) AS open_refusals,
       open_refusals >= 3 AS needs_review
FROM attempts GROUP BY entity, sage_id
"""

QUEUE_BLOCKERS = f"""
SELECT entity, id, sage_id, batch_no, place, open_refusals,
       row_number() OVER (PARTITION BY entity ORDER BY batch_no, place) AS blocked_places
FROM ({CHUNK_BACKLOG}) JOIN ({RETRY_HISTORY}) USING (entity, sage_id) WHERE open_refusals > 0
"""

OUTAGE_PERIODS = f"""
WITH {PARSED_RESPONSES}, timeline AS (
    SELECT *, count(*) FILTER (succeeded) OVER so_far AS run, lead(sent_at) OVER so_far AS next_at
    FROM answers WINDOW so_far AS (PARTITION BY entity ORDER BY sent_at, request_id)
)
SELECT entity, first(request_id ORDER BY sent_at, request_id) AS first_request_id, min(sent_at) AS started_at,
       max(sent_at) AS ended_at, count(*) AS failures, list_unique(flatten(list(sent_keys)))::BIGINT AS keys_delayed,
       last(next_at ORDER BY sent_at, request_id) AS recovered_at
FROM timeline WHERE NOT succeeded GROUP BY entity, run HAVING count(*) >= 2
"""

INVOICES_AHEAD_OF_CUSTOMER = f"""
WITH {PARSED_RESPONSES}, {CURRENT_ROWS}, firsts AS (
    SELECT entity, sage_id, min(sent_at) AS first_at FROM acceptances GROUP BY ALL
)
SELECT i.sage_id, customer_sage_id, own.first_at AS invoice_accepted_at, theirs.first_at AS customer_accepted_at,
       customer_sage_id IN (SELECT sage_id FROM stg_customers) AS customer_staged
FROM current_invoices i
JOIN firsts own ON own.entity = 'invoices' AND own.sage_id = i.sage_id
LEFT JOIN firsts theirs ON theirs.entity = 'customers' AND theirs.sage_id = customer_sage_id
WHERE customer_sage_id NOT IN (SELECT sage_id FROM stg_customers WHERE synced)
  AND (theirs.first_at <= own.first_at) IS NOT TRUE
"""

DELIVERY_LAG = f"""
WITH {PARSED_RESPONSES}, {OUTBOUND_CHANGES}
SELECT c.entity, change_seq, c.sage_id, request_id, (epoch_us(sent_at) - epoch_us(changed_at)) // 1000 AS lag_ms
FROM changes c LEFT JOIN acceptances a ON a.entity = c.entity AND a.sage_id = c.sage_id AND sent_at >= changed_at
QUALIFY row_number() OVER (PARTITION BY c.entity, change_seq ORDER BY sent_at, request_id) = 1
"""

LOST_UPDATES = f"""
WITH {PARSED_RESPONSES}, {OUTBOUND_CHANGES}
SELECT entity, change_seq, request_id, sage_id,
       EXISTS (FROM acceptances b WHERE b.entity = c.entity AND b.sage_id = c.sage_id AND b.sent_at >= changed_at)
           AS repaired
FROM changes c JOIN acceptances USING (entity, sage_id)
WHERE changed_at > sent_at AND changed_at <= sent_at + to_milliseconds(duration_ms)
"""

DAILY_BACKLOG = f"""
WITH {PARSED_RESPONSES}, {OUTBOUND_CHANGES}, days AS (
    SELECT unnest(['customers', 'invoices']) AS entity, DATE '2025-09-01' + n::INT AS backlog_day FROM range(30) t(n)
), waiting AS (
    SELECT * FROM days JOIN changes c USING (entity)
    WHERE changed_at < backlog_day + 1 AND NOT EXISTS (
        FROM acceptances a
        WHERE a.entity = c.entity AND a.sage_id = c.sage_id AND sent_at >= changed_at AND sent_at < backlog_day + 1
    )
)
SELECT entity, backlog_day, count(change_seq) AS waiting_changes, count(DISTINCT sage_id) AS waiting_keys,
       min(changed_at) AS oldest_change_at
FROM days LEFT JOIN waiting USING (entity, backlog_day) GROUP BY entity, backlog_day
"""

CUSTOMER_HISTORY = f"""
WITH mapped AS (
    SELECT DISTINCT change_seq, changed_at, {CUSTOMER_COLUMNS} FROM account_changes WHERE ct_num LIKE '411%'
), openings AS (
    SELECT *, row(company_name, credit_limit, risk_level, is_active) AS tracked FROM mapped
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY sage_id ORDER BY change_seq)
)
SELECT sage_id, (row_number() OVER versions)::INT AS version_no, change_seq, company_name, credit_limit, risk_level,
       is_active, changed_at AS valid_from, lead(changed_at) OVER versions AS valid_to
FROM openings WINDOW versions AS (PARTITION BY sage_id ORDER BY change_seq)
"""

LEDGER_AS_OF = """
WITH images AS (
    SELECT DISTINCT * EXCLUDE (change_seq, changed_at, arrived_at), change_seq FROM entry_changes
    WHERE ec_no IS NOT NULL AND changed_at < TIMESTAMP '2025-09-16'
    QUALIFY change_seq = max(change_seq) OVER (PARTITION BY ec_no)
)
SELECT * FROM images UNION ALL SELECT *, NULL FROM src_entries ANTI JOIN images USING (ec_no)
"""

DUE_DATE_MOVES = f"""
WITH {CURRENT_ROWS}, counted AS (
    SELECT DISTINCT change_seq, ec_no, left(ec_piece, 50) AS new_invoice, ec_echeance AS new_due_date
    FROM entry_changes WHERE {IS_DUE_DATE} AND ec_no IS NOT NULL AND ec_piece IS NOT NULL
)
SELECT change_seq, ec_no, lag(new_invoice, 1, invoice_sage_id) OVER entry AS old_invoice, new_invoice,
       lag(new_due_date, 1, due_date) OVER entry AS old_due_date, new_due_date,
       (new_due_date - old_due_date)::INT AS days_moved
FROM counted LEFT JOIN current_due_dates ON sage_ecriture_id = ec_no
WINDOW entry AS (PARTITION BY ec_no ORDER BY change_seq)
QUALIFY old_invoice <> new_invoice OR old_due_date <> new_due_date
"""

NEEDLESS_CHANGES = f"""
WITH {CURRENT_ROWS}, counted AS (
    SELECT DISTINCT change_seq, changed_at, do_piece AS sage_id,
           row(do_tiers, do_date, do_totalttc, coalesce(do_ref, ''), coalesce(cbcreateur, 'SAGE')) AS image
    FROM document_changes
    WHERE {IS_SALES_INVOICE} AND do_piece IS NOT NULL AND do_date IS NOT NULL AND do_totalttc IS NOT NULL
), held AS (
    SELECT sage_id, id, row(customer_sage_id, invoice_date, total_amount, reference, created_by) AS staged_image
    FROM current_invoices
), effects AS (
    SELECT changed_at, row_number() OVER invoice = 1 AND id IS NULL AS inserted,
           image IS NOT DISTINCT FROM lag(image, 1, staged_image) OVER invoice AS needless
    FROM counted LEFT JOIN held USING (sage_id) WINDOW invoice AS (PARTITION BY sage_id ORDER BY change_seq)
)
SELECT changed_at::DATE AS change_day, count(*) FILTER (inserted) AS inserts,
       count(*) FILTER (NOT inserted AND NOT needless) AS real_updates, count(*) FILTER (needless) AS needless_updates
FROM effects GROUP BY ALL
"""

LEDGER_CHANGE_EFFECTS = f"""
WITH {CURRENT_ROWS}, timeline AS (
    SELECT DISTINCT change_seq, changed_at, {DUE_DATE_COLUMNS}
    FROM entry_changes WHERE {IS_DUE_DATE} AND ec_no IS NOT NULL AND ec_piece IS NOT NULL
    UNION ALL
    SELECT NULL, NULL, * EXCLUDE (id, synced, sync_date) FROM current_due_dates
), effects AS (
    SELECT changed_at, row(invoice_sage_id, due_date, amount) AS sent,
           row(customer_sage_id, status_regle, montant_regle, date_regle, reference) AS unsent,
           CASE WHEN row_number() OVER entry = 1 THEN 'insert'
                WHEN sent IS DISTINCT FROM lag(sent) OVER entry THEN 'sent_fields'
                WHEN unsent IS DISTINCT FROM lag(unsent) OVER entry THEN 'unsent_fields'
                ELSE 'nothing' END AS effect
    FROM timeline WINDOW entry AS (PARTITION BY sage_ecriture_id ORDER BY change_seq NULLS FIRST)
)
SELECT changed_at::DATE AS change_day, effect, count(*) AS changes
FROM effects WHERE changed_at IS NOT NULL GROUP BY ALL
"""

OVERTAKEN_CHANGES = """
WITH arrivals AS (
    SELECT 'accounts' AS feed_name, change_seq, ct_num AS business_key, arrived_at FROM account_changes
    UNION SELECT 'documents', change_seq, do_piece, arrived_at FROM document_changes
    UNION SELECT 'entries', change_seq, ec_no::VARCHAR, arrived_at FROM entry_changes
)
SELECT feed_name, own.change_seq, business_key, own.arrived_at, min(newer.arrived_at) AS overtaken_at
FROM arrivals own JOIN arrivals newer USING (feed_name, business_key)
WHERE newer.change_seq > own.change_seq AND newer.arrived_at < own.arrived_at GROUP BY ALL
"""
