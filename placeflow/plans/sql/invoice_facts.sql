SELECT i.invoice_id, i.job_id, j.job_title, i.client_id, c.name AS client_name, i.user_id,
       CASE WHEN r.user_id IS NOT NULL
            THEN trim(COALESCE(r.english_name, '') || ' ' || COALESCE(r.chinese_name, '')) END AS consultant,
       i.status, i.invoice_amount, i.payment_received,
       CAST(COALESCE(i.invoice_amount, 0) - COALESCE(i.payment_received, 0) AS DECIMAL(19,2)) AS pending,
       i.date_added, i.sent_date, i.payment_received_date
FROM invoices i
LEFT JOIN job_orders j ON j.job_id = i.job_id
LEFT JOIN companies c ON c.client_id = i.client_id
LEFT JOIN recruiters r ON r.user_id = i.user_id
WHERE CAST(i.date_added AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
