SELECT invoice_id, status, estimate_payment_date,
       CAST(date_diff('day', estimate_payment_date, DATE '2026-07-01') AS INTEGER) AS days_past,
       CAST(COALESCE(invoice_amount, 0) - COALESCE(payment_received, 0) AS DECIMAL(19,2)) AS pending
FROM invoices
WHERE (status IS NULL OR status NOT IN ('Received', 'Cancelled')) AND estimate_payment_date < DATE '2026-07-01'
  AND COALESCE(invoice_amount, 0) - COALESCE(payment_received, 0) > 0
