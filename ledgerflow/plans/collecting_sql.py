"""DuckDB reference queries for the plans in `collecting` that produce exact results."""

from ledgerflow.plans.common_sql import CURRENT_ROWS

_OPEN_ITEMS = f"""{CURRENT_ROWS},
open_items AS (
    SELECT customer_sage_id, due_date, DATE '2025-09-01' - due_date AS age,
           if(status_regle = 1, 0, greatest(amount - coalesce(montant_regle, 0), 0)) AS owed
    FROM current_due_dates
)"""

RECEIVABLES_AGEING = f"""
WITH {_OPEN_ITEMS}
SELECT customer_sage_id, count(*) AS open_items,
       sum(if(age <= 0, owed, 0))::DECIMAL(25,2) AS not_due,
       sum(if(age > 0 AND age <= 30, owed, 0))::DECIMAL(25,2) AS days_1_30,
       sum(if(age > 30 AND age <= 60, owed, 0))::DECIMAL(25,2) AS days_31_60,
       sum(if(age > 60 AND age <= 90, owed, 0))::DECIMAL(25,2) AS days_61_90,
       sum(if(age > 90, owed, 0))::DECIMAL(25,2) AS days_over_90,
       sum(owed)::DECIMAL(25,2) AS open_total, min(due_date) AS oldest_due_date
FROM open_items WHERE owed > 0 GROUP BY ALL
"""

CREDIT_ALERTS = f"""
WITH {_OPEN_ITEMS}
SELECT sage_id, risk_level, credit_limit, sum(owed)::DECIMAL(25,2) AS open_total,
       sum(if(age > coalesce(max_days_overdue, 30), owed, 0))::DECIMAL(25,2) AS overdue_total,
       coalesce(credit_limit > 0 AND open_total > credit_limit, false) AS over_limit
FROM current_customers JOIN open_items ON customer_sage_id = sage_id
GROUP BY sage_id, risk_level, credit_limit HAVING over_limit OR overdue_total > 0
"""

PAYMENT_BEHAVIOUR = f"""
WITH {CURRENT_ROWS}, settled AS (
    SELECT *, date_regle - due_date AS days FROM current_due_dates
    WHERE status_regle = 1 AND amount > 0 AND date_regle > DATE '1900-01-01'
)
SELECT customer_sage_id, count(*) AS settled_items, sum(amount)::DECIMAL(25,2) AS settled_amount,
       count(*) FILTER (days > 0) AS late_items,
       sum(amount::DECIMAL(25,2) * days)::DOUBLE / sum(amount)::DOUBLE AS weighted_days_late,
       median(days::DOUBLE) AS median_days_late, max(days)::INT AS worst_days_late
FROM settled GROUP BY ALL
"""

CUSTOMER_STATEMENT = f"""
WITH {CURRENT_ROWS}, lines AS (
    SELECT customer_sage_id, due_date AS line_date, 'due' AS kind, sage_ecriture_id, amount AS movement
    FROM current_due_dates
    UNION ALL
    SELECT customer_sage_id, coalesce(date_regle, due_date), 'payment', sage_ecriture_id, -montant_regle
    FROM current_due_dates WHERE montant_regle > 0
)
SELECT customer_sage_id, row_number() OVER so_far AS line_no, line_date, kind, sage_ecriture_id, movement,
       (sum(movement) OVER so_far)::DECIMAL(25,2) AS balance
FROM lines WINDOW so_far AS (PARTITION BY customer_sage_id ORDER BY line_date, kind, sage_ecriture_id)
"""

MONTH_END_RECEIVABLES = f"""
WITH {CURRENT_ROWS}, month_ends AS (
    SELECT last_day(month) AS month_end
    FROM generate_series(DATE '2020-01-01', DATE '2025-08-01', INTERVAL 1 MONTH) t(month)
), owing AS (
    SELECT month_end, customer_sage_id,
           amount - if(coalesce(date_regle, due_date) <= month_end, coalesce(montant_regle, 0), 0) AS owed
    FROM current_due_dates JOIN month_ends ON due_date < month_end
)
SELECT month_end, coalesce(c.risk_level, 'unknown') AS risk_level, count(*) AS overdue_items,
       count(DISTINCT customer_sage_id) AS overdue_customers, sum(owed)::DECIMAL(25,2) AS overdue_amount
FROM owing LEFT JOIN current_customers c ON sage_id = customer_sage_id WHERE owed > 0 GROUP BY ALL
"""

NET_BILLING = """
WITH billed AS (
    SELECT year(do_date)::INT AS billing_year, do_tiers AS customer_sage_id,
           sum(if(do_type = 7, do_totalttc, 0))::DECIMAL(25,2) AS invoiced,
           sum(if(do_type = 6, abs(do_totalttc), 0))::DECIMAL(25,2) AS credited,
           (invoiced - credited)::DECIMAL(25,2) AS net_amount
    FROM (SELECT DISTINCT * FROM src_documents)
    WHERE do_type IN (6, 7) AND do_tiers LIKE '411%' AND do_date >= DATE '2020-01-01' AND do_totalttc IS NOT NULL
    GROUP BY billing_year, customer_sage_id
)
SELECT *, row_number() OVER so_far AS place,
       (sum(net_amount) OVER so_far)::DOUBLE / nullif(sum(net_amount) OVER (PARTITION BY billing_year), 0)::DOUBLE
           AS cumulative_share
FROM billed WINDOW so_far AS (PARTITION BY billing_year ORDER BY net_amount DESC, customer_sage_id)
"""
