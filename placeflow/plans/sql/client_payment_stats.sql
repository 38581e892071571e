WITH q AS (
    SELECT j.client_id, date_diff('day', i.sent_date, i.payment_received_date) AS days, i.payment_days
    FROM invoices i JOIN job_orders j ON j.job_id = i.job_id
    WHERE i.status = 'Received' AND i.sent_date IS NOT NULL AND i.payment_received_date IS NOT NULL
)
SELECT q.client_id, c.name AS client_name, COUNT(*) AS invoice_count,
       CAST(round_even(AVG(days), 0) AS INTEGER) AS avg_actual_days,
       CAST(COALESCE(round_even(AVG(payment_days), 0), 0) AS INTEGER) AS avg_contract_terms,
       COUNT(*) FILTER (WHERE days > COALESCE(payment_days, 60)) AS overdue_count,
       round_even(COUNT(*) FILTER (WHERE days > COALESCE(payment_days, 60)) * 100.0 / COUNT(*), 1) AS overdue_rate
FROM q LEFT JOIN companies c ON c.client_id = q.client_id
GROUP BY q.client_id, c.name
