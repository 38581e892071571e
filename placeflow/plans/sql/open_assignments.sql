WITH q AS (
    SELECT *, (status = 'Received' AND payment_received_date >= DATE '2026-01-01') AS received
    FROM invoices
    WHERE (status = 'Received' AND payment_received_date >= DATE '2026-01-01')
       OR ((status IS NULL OR status <> 'Received')
           AND (sent_date >= DATE '2025-01-01' OR CAST(date_added AS DATE) >= DATE '2025-01-01'))
), s AS (
    SELECT invoice_id, status, job_id, received, UNNEST(splits) AS e, generate_subscripts(splits, 1) AS split_no FROM q
)
SELECT s.invoice_id, CAST(s.split_no AS INTEGER) AS split_no, s.e.user_id AS user_id, s.e.revenue AS assigned_amount,
       s.e.role AS role, s.status AS invoice_status, s.job_id, COALESCE(s.received, false) AS received
FROM s JOIN recruiters r ON r.user_id = s.e.user_id
