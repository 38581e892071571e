WITH inv AS (SELECT invoice_id, client_id, sent_date FROM invoices WHERE status = 'Sent' AND sent_date IS NOT NULL),
cand AS (
    SELECT i.invoice_id, k.contract_id, k.payment_terms,
           row_number() OVER (PARTITION BY i.invoice_id ORDER BY k.start_date DESC, k.contract_id DESC) AS rn
    FROM inv i JOIN contracts k ON k.client_id = i.client_id
    WHERE COALESCE(k.is_deleted, 0) = 0 AND COALESCE(k.invalid, 0) <> 1
      AND k.start_date <= i.sent_date AND (k.expire_date IS NULL OR k.expire_date >= i.sent_date)
)
SELECT i.invoice_id, i.client_id, i.sent_date, c.contract_id,
       COALESCE(CAST(trunc(TRY_CAST(trim(c.payment_terms) AS DECIMAL(38,6))) AS INTEGER), 60) AS terms_days
FROM inv i LEFT JOIN cand c ON c.invoice_id = i.invoice_id AND c.rn = 1
