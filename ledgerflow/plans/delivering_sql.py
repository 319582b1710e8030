"""DuckDB SQL equivalents of the plans in `delivering`."""

from ledgerflow.plans.common_sql import (
    PARSED_RESPONSES,
    ELIGIBLE_CHANGES,
    IS_ACCEPTABLE,
    LOADABLE_ROWS,
    OUTBOUND_CHANGES,
    STAGED,
    captured,
    delivered,
)

_QUEUES = """
pending_due_dates AS (
    SELECT * FROM stg_due_dates WHERE synced IS NOT TRUE
), ready_invoices AS (
    SELECT * FROM stg_invoices i SEMI JOIN pending_due_dates ON invoice_sage_id = sage_id WHERE i.synced IS NOT TRUE
), queues AS (
    SELECT 'customers' AS route, id, sage_id, row_number() OVER (ORDER BY id) AS turn
    FROM stg_customers WHERE synced IS NOT TRUE
    UNION ALL
    SELECT 'invoices', id, sage_id, row_number() OVER (ORDER BY invoice_date DESC, sage_id, id) FROM ready_invoices
)"""

_ONE_CYCLE = f"""{STAGED}, {_QUEUES},
batches AS (
    SELECT * FROM queues WHERE turn <= 50
), matched AS (
    SELECT *, EXISTS (FROM batches b WHERE b.route = s.route AND b.sage_id = s.sage_id) AS key_posted,
           EXISTS (FROM batches b WHERE b.route = s.entity AND b.id = s.id) AS row_posted
    FROM staged s
), cycled AS (
    SELECT *, key_posted AND {IS_ACCEPTABLE} AS accepted,
           row_posted OR (entity = 'due_dates' AND key_posted AND synced IS NOT TRUE) AS posted
    FROM matched
)"""

_LOG_APPLIED = f"""{STAGED}, {PARSED_RESPONSES},
answered AS (
    SELECT *, EXISTS (FROM acceptances a WHERE (a.entity, a.sage_id) = (s.route, s.sage_id)) AS marked FROM staged s
)"""

_DUE_DATES_JSON = """'[' || string_agg('{"due_date":"' || d.due_date || '","amount":' || d.amount || '}', ','
                                      ORDER BY d.due_date, d.sage_ecriture_id, d.id) || ']'"""


def _build_json_object_sql(columns: str, **json_exprs: str) -> str:
    """Build SQL that serializes the space-separated `columns` as a JSON object.

    `json_exprs` overrides individual columns with SQL expressions that already yield valid JSON.
    """
    values = {
        name: json_exprs.get(name, f"to_json({name})") for name in columns.split()
    }
    pairs = (
        f"""'"{name}":' || coalesce(({value})::VARCHAR, 'null')"""
        for name, value in values.items()
    )
    return "'{' || " + " || ',' || ".join(pairs) + " || '}'"


_CUSTOMER_JSON = _build_json_object_sql(
    "sage_id code company_name contact_name email phone address payment_delay currency credit_limit "
    "max_days_overdue risk_level notes is_active",
    credit_limit="credit_limit",
)
_INVOICE_JSON = _build_json_object_sql(
    "sage_id invoice_number customer_sage_id reference type invoice_date currency total_amount notes created_by "
    "due_dates",
    invoice_date="to_json(invoice_date || 'T00:00:00.000Z')",
    total_amount="total_amount",
    due_dates=f"SELECT {_DUE_DATES_JSON} FROM pending_due_dates d WHERE invoice_sage_id = sage_id",
)

NEXT_CUSTOMER_BATCH = """
SELECT * EXCLUDE (synced, sync_date) FROM stg_customers WHERE synced IS NOT TRUE ORDER BY id LIMIT 50
"""

NEXT_INVOICE_BATCH = f"""
WITH {_QUEUES}, nested AS (
    SELECT invoice_sage_id, sum(amount) AS due_total,
           list({{'due_date': due_date::VARCHAR, 'amount': amount}} ORDER BY due_date, sage_ecriture_id, id)
               AS due_dates
    FROM pending_due_dates GROUP BY ALL
)
SELECT i.* EXCLUDE (synced, sync_date), due_dates, abs(total_amount - due_total) > 0.01 AS flagged
FROM ready_invoices i JOIN nested ON invoice_sage_id = sage_id ORDER BY invoice_date DESC, sage_id, id LIMIT 50
"""

CHUNK_BACKLOG = f"""
WITH {_QUEUES}
SELECT route AS entity, id, sage_id, (turn - 1) // 50 + 1 AS batch_no, ((turn - 1) % 50 + 1)::INT AS place,
       300 * (batch_no - 1) AS wait_seconds
FROM queues
"""

CUSTOMER_PAYLOADS = f"""
WITH batched AS (
    SELECT *, (row_number() OVER (ORDER BY id) - 1) // 50 + 1 AS batch_no FROM stg_customers WHERE synced IS NOT TRUE
)
SELECT batch_no, count(*)::INT AS row_count, '[' || string_agg({_CUSTOMER_JSON}, ',' ORDER BY id) || ']' AS body
FROM batched GROUP BY batch_no
"""

INVOICE_PAYLOADS = (
    f"WITH {_QUEUES} SELECT id, sage_id, {_INVOICE_JSON} AS payload FROM ready_invoices"
)

INVOICE_REQUEST_BODIES = f"""
SELECT batch_no, count(*)::INT AS row_count, '[' || string_agg(payload, ',' ORDER BY place) || ']' AS body
FROM ({INVOICE_PAYLOADS}) JOIN ({CHUNK_BACKLOG}) USING (id) WHERE entity = 'invoices' GROUP BY batch_no
"""

PAYLOAD_PREVIEW = f"""
WITH nested AS (SELECT invoice_sage_id, {_DUE_DATES_JSON} AS due_dates_json FROM stg_due_dates d GROUP BY ALL)
SELECT i.* EXCLUDE (id, synced, sync_date) REPLACE (invoice_date::VARCHAR AS invoice_date), due_dates_json
FROM stg_invoices i JOIN nested ON invoice_sage_id = sage_id ORDER BY i.invoice_date DESC, sage_id, id LIMIT 2
"""

SYNC_CYCLE = f"""
WITH {_ONE_CYCLE}
SELECT entity, id, sage_id, posted, if(accepted, true, synced) AS synced,
       if(accepted, TIMESTAMP '2025-10-01', sync_date) AS sync_date
FROM cycled WHERE posted OR accepted
"""

SYNC_CYCLE_DELETE_MODE = f"""
WITH {_ONE_CYCLE}
SELECT entity, count(id) AS rows_before, count(id) FILTER (posted) AS rows_posted,
       coalesce(list(id ORDER BY id) FILTER (accepted), []) AS deleted_ids,
       count(id) FILTER (NOT accepted) AS rows_after,
       count(id) FILTER (NOT accepted AND synced IS NOT TRUE) AS pending_after
FROM (VALUES ('customers'), ('invoices'), ('due_dates')) e(entity) LEFT JOIN cycled USING (entity) GROUP BY entity
"""

DELIVER_BACKLOG = f"""
WITH {STAGED}, {delivered("afterwards", "staged")} SELECT entity, id, posted, synced, sync_date FROM afterwards
"""

REPEATED_CYCLES = f"""
WITH RECURSIVE {_QUEUES}, cycles AS (
    SELECT 1 AS cycle, route, id, sage_id, turn FROM queues
    UNION ALL
    SELECT cycle + 1, route, id, sage_id, row_number() OVER (PARTITION BY route ORDER BY turn)
    FROM (SELECT * FROM cycles QUALIFY NOT ({IS_ACCEPTABLE} AND min(turn) OVER (PARTITION BY route, sage_id) <= 50))
    WHERE cycle < 12
)
SELECT route AS entity, id, sage_id, min(cycle) AS first_cycle, count(*)::INT AS attempts, {IS_ACCEPTABLE} AS accepted
FROM cycles WHERE turn <= 50 GROUP BY route, id, sage_id
"""

DELIVERY_RESUME = f"""
WITH {_LOG_APPLIED}, {_QUEUES}
SELECT entity, id, sage_id,
       CASE WHEN marked THEN 'recovered'
            WHEN NOT EXISTS (FROM queues q WHERE (q.route, q.id) = (a.entity, a.id)) THEN 'waiting'
            WHEN {IS_ACCEPTABLE} THEN 'delivered' ELSE 'refused' END AS outcome
FROM answered a WHERE synced IS NOT TRUE AND entity <> 'due_dates'
"""

END_TO_END_SYNC = f"""
WITH {LOADABLE_ROWS}, {ELIGIBLE_CHANGES}, loaded AS (
    SELECT *, NULL::BIGINT AS id, false AS synced, NULL::TIMESTAMP AS sync_date FROM rebuilt
), {captured("captured", "loaded")}, {delivered("delivered", "captured")}, stages AS (
    SELECT 'loaded' AS stage, entity, amount, synced FROM loaded
    UNION ALL SELECT 'captured', entity, amount, synced FROM captured
    UNION ALL SELECT 'delivered', entity, amount, synced FROM delivered
), grid AS (
    SELECT stage, unnest(['customers', 'invoices', 'due_dates']) AS entity
    FROM (VALUES ('loaded'), ('captured'), ('delivered')) s(stage)
)
SELECT stage, entity, count(synced) AS total_rows, count(*) FILTER (synced) AS synced_rows,
       count(*) FILTER (NOT synced) AS pending_rows, (sum(amount) FILTER (NOT synced))::DECIMAL(25,2) AS pending_amount
FROM grid LEFT JOIN stages USING (stage, entity) GROUP BY stage, entity
"""

MONITORED_SYNC = f"""
WITH {STAGED}, {ELIGIBLE_CHANGES}, {PARSED_RESPONSES}, {OUTBOUND_CHANGES},
{captured("merged", "staged")}, {delivered("afterwards", "merged")}, attempts AS (
    SELECT entity, unnest(sent_keys) AS sage_id, sent_at, false AS accepted FROM api_responses
    UNION ALL SELECT entity, sage_id, sent_at, true FROM acceptances
    UNION ALL SELECT route, sage_id, TIMESTAMP '2025-10-01', accepted FROM afterwards WHERE posted
)
SELECT c.entity, change_seq, c.sage_id, min(sent_at) FILTER (accepted) AS accepted_at,
       CASE WHEN accepted_at <= changed_at + INTERVAL 900 SECOND THEN 'on_time' WHEN accepted_at IS NOT NULL THEN 'late'
            WHEN count(sent_at) > 0 THEN 'unaccepted' ELSE 'unsent' END AS outcome
FROM (FROM changes SEMI JOIN counted USING (entity, change_seq)) c
LEFT JOIN attempts a ON a.entity = c.entity AND a.sage_id = c.sage_id AND sent_at >= changed_at
GROUP BY c.entity, change_seq, c.sage_id, changed_at
UNION ALL
SELECT entity, change_seq, sage_id, NULL, 'quarantined' FROM changes ANTI JOIN counted USING (entity, change_seq)
"""

MARK_SYNCED = f"""
WITH {_LOG_APPLIED}
SELECT entity, id, marked, if(marked, true, synced) AS synced,
       if(marked, TIMESTAMP '2025-10-01', sync_date) AS sync_date
FROM answered
"""

PURGE_SYNCED = f"WITH {_LOG_APPLIED} SELECT entity, id, sage_id, synced FROM answered WHERE NOT marked"
