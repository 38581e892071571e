SELECT job_id, CAST(SUM(invoice_amount) AS DECIMAL(28,2)) AS total_invoiced,
       CAST(SUM(payment_received) AS DECIMAL(28,2)) AS total_received,
       CAST(COALESCE(SUM(payment_received) FILTER (WHERE year(payment_received_date) = 2026), 0) AS DECIMAL(28,2)) AS received_year,
       MAX(payment_received_date) AS payment_date
FROM invoices WHERE job_id IS NOT NULL GROUP BY job_id
