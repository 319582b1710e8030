"""DuckDB SQL equivalents of the plans in `replaying`."""

from ledgerflow.plans.common_sql import (
    PARSED_RESPONSES,
    ELIGIBLE_CHANGES,
    CURRENT_ROWS,
    IS_DUE_DATE,
    IS_SALES_INVOICE,
    OUTBOUND_CHANGES,
    STAGED,
    captured,
    delivered,
)

_FINAL_ROWS = "SELECT entity, business_key, id AS old_id, amount, synced, sync_date FROM afterwards"

CAPTURE_CHANGES = f"""WITH {STAGED}, {ELIGIBLE_CHANGES}, {captured("afterwards", "staged")} {_FINAL_ROWS}"""


def _build_two_round_sync_sql(stays: str, result: str = _FINAL_ROWS) -> str:
    return f"""
WITH {STAGED}, {ELIGIBLE_CHANGES},
{captured("first_wave", "staged", among="arrived_at < TIMESTAMP '2025-09-16'")},
{delivered("first_delivery", "first_wave", "2025-09-16")},
in_between AS (FROM first_delivery WHERE {stays}),
{captured("second_wave", "in_between", applied_if="arrived_at >= TIMESTAMP '2025-09-16'")},
{delivered("second_delivery", "second_wave", "2025-10-01")},
afterwards AS (FROM second_delivery WHERE {stays})
{result}
"""


CONTINUOUS_SYNC = _build_two_round_sync_sql(stays="true")
CONTINUOUS_SYNC_DELETE_MODE = _build_two_round_sync_sql(stays="NOT accepted")

_WARNINGS = """, posted_rows AS (
    SELECT TIMESTAMP '2025-09-16' AS warned_at, * FROM first_delivery WHERE posted
    UNION ALL
    SELECT TIMESTAMP '2025-10-01', * FROM second_delivery WHERE posted
), nested AS (
    SELECT warned_at, sage_id, count(*) AS due_count, sum(amount)::DECIMAL(25,2) AS due_total
    FROM posted_rows WHERE entity = 'due_dates' GROUP BY ALL
)
SELECT warned_at, sage_id, id AS old_id, amount AS total_amount, due_count, due_total,
       (amount - due_total)::DECIMAL(25,2) AS gap, accepted
FROM posted_rows JOIN nested USING (warned_at, sage_id) WHERE entity = 'invoices' AND abs(gap) > 0.01
"""
DELIVERY_WARNINGS = _build_two_round_sync_sql(stays="true", result=_WARNINGS)

STREAM_INGEST_CHANGES = """
SELECT changed_at::DATE AS change_day, count(*) AS changes, min(change_seq) AS first_seq, max(change_seq) AS last_seq,
       count(*) FILTER (arrived_at > changed_at + INTERVAL 300 SECOND) AS late_changes,
       sum(coalesce(ec_montant, 0))::DECIMAL(25,2) AS amount
FROM (SELECT DISTINCT * FROM entry_changes) GROUP BY ALL
"""

STREAM_CHANGE_RATES = f"""
WITH {OUTBOUND_CHANGES}
SELECT entity, time_bucket(INTERVAL 300 SECOND, changed_at) AS window_start, count(*) AS changes,
       count(DISTINCT sage_id) AS changed_keys, changed_keys > 50 AS over_capacity
FROM changes GROUP BY entity, window_start
"""

STREAM_RECONCILIATION = f"""
WITH {CURRENT_ROWS}, totals AS (
    SELECT * FROM (
        SELECT sage_id, total_amount, NULL AS change_seq FROM current_invoices
        UNION ALL
        SELECT do_piece, do_totalttc, change_seq FROM document_changes
        WHERE {IS_SALES_INVOICE} AND do_piece IS NOT NULL AND do_totalttc IS NOT NULL
    ) QUALIFY row_number() OVER (PARTITION BY sage_id ORDER BY change_seq DESC NULLS LAST) = 1
), instalments AS (
    SELECT * FROM (
        SELECT sage_ecriture_id, invoice_sage_id AS sage_id, amount, NULL AS change_seq FROM current_due_dates
        UNION ALL
        SELECT ec_no, left(ec_piece, 50), ec_montant, change_seq FROM entry_changes
        WHERE {IS_DUE_DATE} AND ec_no IS NOT NULL AND ec_piece IS NOT NULL
    ) QUALIFY row_number() OVER (PARTITION BY sage_ecriture_id ORDER BY change_seq DESC NULLS LAST) = 1
)
SELECT sage_id, total_amount, count(amount) AS due_count, coalesce(sum(amount), 0)::DECIMAL(25,2) AS due_total,
       CASE WHEN due_count = 0 THEN 'no_due_dates' WHEN abs(total_amount - due_total) < 1 THEN 'ok'
            ELSE 'difference' END AS verdict
FROM totals t LEFT JOIN instalments i USING (sage_id)
GROUP BY sage_id, total_amount HAVING count(t.change_seq) + count(i.change_seq) > 0
"""

STREAM_APPLY_ACKS = f"""
WITH {STAGED}, {PARSED_RESPONSES}
SELECT s.entity, id, max(sent_at) AS sync_date, count(*) AS acceptances
FROM staged s JOIN acceptances a ON a.entity = route AND a.sage_id = s.sage_id GROUP BY s.entity, id
"""

STREAM_UNDELIVERED_CHANGES = f"""
WITH {PARSED_RESPONSES}, {OUTBOUND_CHANGES}
SELECT * FROM changes c ANTI JOIN acceptances a
ON a.entity = c.entity AND a.sage_id = c.sage_id AND sent_at BETWEEN changed_at AND changed_at + INTERVAL 900 SECOND
"""
