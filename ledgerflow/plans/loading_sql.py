"""DuckDB SQL equivalents of the plans in `loading`."""

from ledgerflow.plans.common_sql import (
    PARSED_RESPONSES,
    ELIGIBLE_CHANGES,
    IS_DUE_DATE,
    LOADABLE_ROWS,
    SOURCES,
    STAGED,
    Source,
    captured,
)

_ADDED_ROWS = f"""{LOADABLE_ROWS},
added_customers AS (
    SELECT * FROM loadable_customers ANTI JOIN stg_customers USING (sage_id)
), added_invoices AS (
    SELECT * FROM loadable_invoices ANTI JOIN stg_invoices USING (sage_id)
), unstaged_due_dates AS (
    SELECT * FROM loadable_due_dates ANTI JOIN stg_due_dates USING (sage_ecriture_id)
)"""
_PENDING = "false AS synced, NULL::TIMESTAMP AS sync_date"

REBUILD_STAGING = f"WITH {LOADABLE_ROWS} SELECT entity, business_key, parent_key, amount, false AS synced FROM rebuilt"

BACKFILL_STAGING = f"""
WITH {_ADDED_ROWS}, {STAGED}, afterwards AS (
    SELECT entity, synced, false AS added FROM staged
    UNION ALL SELECT 'customers', false, true FROM added_customers
    UNION ALL SELECT 'invoices', false, true FROM added_invoices
    UNION ALL SELECT 'due_dates', false, true FROM unstaged_due_dates
    SEMI JOIN (SELECT sage_id FROM stg_invoices UNION SELECT sage_id FROM added_invoices) ON invoice_sage_id = sage_id
)
SELECT 'RÉSUMÉ SYNCHRONISATION' AS statistiques,
       count(*) FILTER (entity = 'customers' AND added) AS clients_ajoutes,
       count(*) FILTER (entity = 'invoices' AND added) AS factures_ajoutees,
       count(*) FILTER (entity = 'due_dates' AND added) AS echeances_ajoutees,
       count(*) FILTER (entity = 'customers') AS total_clients,
       count(*) FILTER (entity = 'invoices') AS total_factures,
       count(*) FILTER (entity = 'due_dates') AS total_echeances,
       count(*) FILTER (entity = 'customers' AND NOT synced) AS clients_a_synchroniser,
       count(*) FILTER (entity = 'invoices' AND NOT synced) AS factures_a_synchroniser,
       count(*) FILTER (entity = 'due_dates' AND NOT synced) AS echeances_a_synchroniser
FROM afterwards
"""

# A backfill assigns ids in nondeterministic order, so these three queries omit the id column.
BACKFILLED_CUSTOMER_VALUES = (
    f"WITH {_ADDED_ROWS} SELECT *, {_PENDING} FROM added_customers"
)
BACKFILLED_INVOICE_VALUES = (
    f"WITH {_ADDED_ROWS} SELECT *, {_PENDING} FROM added_invoices"
)
BACKFILLED_DUE_DATE_VALUES = f"""
WITH {_ADDED_ROWS} SELECT *, {_PENDING} FROM unstaged_due_dates SEMI JOIN stg_invoices ON invoice_sage_id = sage_id
"""


def _merged(entity: str, key: str) -> str:
    return f"""
WITH {ELIGIBLE_CHANGES}, winners AS (
    SELECT * EXCLUDE (change_seq, arrived_at), min(change_seq) OVER (PARTITION BY {key}) AS first_seq
    FROM changed_{entity} QUALIFY change_seq = max(change_seq) OVER (PARTITION BY {key})
)
SELECT * FROM stg_{entity} ANTI JOIN winners USING ({key})
UNION ALL
SELECT s.id, w.* EXCLUDE (first_seq), {_PENDING} FROM stg_{entity} s JOIN winners w ON s.{key} = w.{key}
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stg_{entity}) + row_number() OVER (ORDER BY first_seq),
       * EXCLUDE (first_seq), {_PENDING}
FROM winners ANTI JOIN stg_{entity} USING ({key})
"""


UPSERT_CUSTOMERS = _merged("customers", "sage_id")
UPSERT_INVOICES = _merged("invoices", "sage_id")
UPSERT_DUE_DATES = _merged("due_dates", "sage_ecriture_id")

DEDUPE_STAGING = f"""
WITH {STAGED}, variants AS (
    SELECT 'customers' AS entity, sage_id AS business_key
    FROM (SELECT DISTINCT * EXCLUDE (id, synced, sync_date) FROM stg_customers)
    UNION ALL
    SELECT 'invoices', sage_id FROM (SELECT DISTINCT * EXCLUDE (id, synced, sync_date) FROM stg_invoices)
    UNION ALL
    SELECT 'due_dates', sage_ecriture_id::VARCHAR
    FROM (SELECT DISTINCT * EXCLUDE (id, synced, sync_date) FROM stg_due_dates)
), conflicts AS (
    SELECT entity, business_key, count(*) > 1 AS conflicting FROM variants GROUP BY ALL
), repeated AS (
    SELECT entity, business_key, max(id) AS kept_id, array_pop_back(list(id ORDER BY id)) AS dropped_ids,
           bool_and(synced IS TRUE) AS all_synced, last(sync_date ORDER BY id) AS own_date
    FROM staged GROUP BY ALL HAVING count(*) > 1
)
SELECT entity, business_key, kept_id, dropped_ids, conflicting, all_synced AND NOT conflicting AS synced,
       if(synced, own_date, NULL) AS sync_date
FROM repeated JOIN conflicts USING (entity, business_key)
"""

REQUEUE_STUCK_INVOICES = f"""
WITH {STAGED}
SELECT sage_id,
       CASE WHEN bool_and(synced IS TRUE) FILTER (entity = 'due_dates') THEN 'invoice_only'
            WHEN bool_and(synced IS TRUE) FILTER (entity = 'invoices') THEN 'due_dates_only'
            ELSE 'partial' END AS reason,
       count(*) FILTER (entity = 'invoices' AND synced) AS invoices_reset,
       count(*) FILTER (entity = 'due_dates' AND synced) AS due_dates_reset,
       coalesce(sum(amount) FILTER (entity = 'due_dates' AND synced IS NOT TRUE), 0)::DECIMAL(25,2) AS pending_amount
FROM staged WHERE route = 'invoices'
GROUP BY sage_id HAVING count(DISTINCT entity) = 2 AND count(DISTINCT synced IS TRUE) = 2
"""

RETIRE_STALE_DUE_DATES = f"""
SELECT id, sage_ecriture_id, invoice_sage_id, amount,
       if(EXISTS (FROM src_entries WHERE ec_no = sage_ecriture_id), 'out_of_scope', 'deleted') AS reason,
       synced IS TRUE AS delivered
FROM stg_due_dates WHERE NOT EXISTS (FROM src_entries WHERE ec_no = sage_ecriture_id AND {IS_DUE_DATE})
"""


def _build_resync_sql(source: Source) -> str:
    entity, key = source.entity, source.staged_key
    return f"""(
WITH in_scope AS (
    SELECT {source.mapping}, ({source.fits}) IS TRUE AS fits FROM {source.table} WHERE {source.scope}
), images AS (
    SELECT DISTINCT * EXCLUDE (fits) FROM in_scope WHERE fits
), uncaptured AS (
    SELECT s.id, s.{key}, s.{source.staged_amount} AS amount, s.synced, s.sync_date,
           CASE WHEN NOT EXISTS (FROM in_scope i WHERE i.{key} = s.{key}) THEN 'removed'
                WHEN s.image IN (SELECT to_json(images) FROM images) THEN 'current'
                WHEN (SELECT count(*) FROM images i WHERE i.{key} = s.{key}) = 1 THEN 'refreshed'
                ELSE 'unresolved' END AS action
    FROM (SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (id, synced, sync_date)))) AS image FROM stg_{entity}) s
    ANTI JOIN changed_{entity} USING ({key})
)
SELECT '{entity}', {key}::VARCHAR, id, action, amount, synced, sync_date FROM uncaptured WHERE action <> 'refreshed'
UNION ALL
SELECT '{entity}', {key}::VARCHAR, id, action, images.{source.staged_amount}, false, NULL
FROM uncaptured JOIN images USING ({key}) WHERE action = 'refreshed'
)"""


RESYNC_STAGING = f"""
WITH {STAGED}, {ELIGIBLE_CHANGES}, {captured("merged", "staged")}
SELECT entity, business_key, id AS old_id, 'captured' AS action, amount, synced, sync_date
FROM merged SEMI JOIN counted USING (entity, business_key)
UNION ALL {" UNION ALL ".join(map(_build_resync_sql, SOURCES))}
"""

RESTORE_STAGING = f"""
WITH {STAGED}, {ELIGIBLE_CHANGES}, {PARSED_RESPONSES}, {captured("merged", "staged")}, matched AS (
    SELECT m.entity, m.business_key, m.id, m.amount, w.change_seq, m.synced AS flag, m.sync_date AS stamp,
           count(a.sent_at) AS requests,
           max(a.sent_at) FILTER (w.arrived_at IS NULL OR a.sent_at >= w.arrived_at) AS covered_at
    FROM merged m LEFT JOIN merged_winners w USING (entity, business_key)
    LEFT JOIN acceptances a ON a.entity = m.route AND a.sage_id = m.sage_id GROUP BY ALL
)
SELECT entity, business_key, id AS old_id, amount, change_seq, if(covered_at IS NULL, flag, true) AS synced,
       coalesce(covered_at, stamp) AS sync_date, requests > 0 AND covered_at IS NULL AS outdated_ack
FROM matched
"""
