WITH o AS (SELECT DISTINCT * FROM activities WHERE kind IN ('offersign', 'onboard') AND active = 1
           AND CAST(event_time AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'),
s AS (SELECT invoice_id, payment_received_date, UNNEST(splits) AS e FROM invoices
      WHERE status = 'Received' AND payment_received_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31')
SELECT CASE kind WHEN 'offersign' THEN 'offers' ELSE 'onboards' END AS metric, user_id, strftime(event_time, '%Y-%m') AS month,
       COUNT(*) AS events, CASE WHEN kind = 'offersign' THEN CAST(SUM(COALESCE(revenue, 0)) AS DOUBLE) ELSE 0.0 END AS amount
FROM o GROUP BY kind, user_id, strftime(event_time, '%Y-%m')
UNION ALL
SELECT 'collections', s.e.user_id, strftime(payment_received_date, '%Y-%m'), COUNT(DISTINCT invoice_id), SUM(s.e.revenue)
FROM s GROUP BY s.e.user_id, strftime(payment_received_date, '%Y-%m')
