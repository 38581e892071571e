-- uses: contract_terms_asof, client_payment_stats
WITH c AS (
    SELECT i.*, CAST(COALESCE(invoice_amount, 0) - COALESCE(payment_received, 0) AS DECIMAL(19,2)) AS pending_amount,
           CASE WHEN i.status = 'Invoice Added' THEN 35 ELSE t.terms_days END AS contract_terms,
           CASE WHEN i.status = 'Invoice Added' THEN CAST(i.date_added AS DATE) + 35
                ELSE i.sent_date + COALESCE(t.terms_days, 60) END AS due_date
    FROM invoices i LEFT JOIN contract_terms_asof t ON t.invoice_id = i.invoice_id
    WHERE i.status IN ('Sent', 'Invoice Added')
), o AS (
    SELECT *, date_diff('day', due_date, DATE '2026-07-01') AS overdue_days FROM c WHERE pending_amount > 0
), owners AS (
    SELECT invoice_id, string_agg(DISTINCT name, ', ' ORDER BY name) AS consultants
    FROM (SELECT o.invoice_id, trim(COALESCE(r.english_name, '') || ' ' || COALESCE(r.chinese_name, '')) AS name
          FROM (SELECT invoice_id, UNNEST(splits) AS e FROM o WHERE overdue_days > 0) o
          JOIN recruiters r ON r.user_id = o.e.user_id)
    GROUP BY invoice_id
)
SELECT o.invoice_id, o.status, o.client_id, o.pending_amount, CAST(o.contract_terms AS INTEGER) AS contract_terms,
       o.due_date, CAST(o.overdue_days AS INTEGER) AS overdue_days, COALESCE(w.consultants, '') AS consultants,
       h.avg_actual_days AS hist_avg_days, h.overdue_rate AS hist_overdue_rate
FROM o LEFT JOIN owners w ON w.invoice_id = o.invoice_id LEFT JOIN client_payment_stats h ON h.client_id = o.client_id
WHERE o.overdue_days > 0
