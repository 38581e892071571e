WITH s AS (
    SELECT invoice_id, status, job_id, UNNEST(splits) AS e, generate_subscripts(splits, 1) AS split_no
    FROM invoices WHERE CAST(date_added AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
)
SELECT s.invoice_id, CAST(s.split_no AS INTEGER) AS split_no, s.e.user_id AS user_id,
       trim(COALESCE(r.english_name, '') || ' ' || COALESCE(r.chinese_name, '')) AS consultant,
       s.e.role AS role, s.e.revenue AS revenue, s.e.tax_included_revenue AS tax_included_revenue, s.status, s.job_id
FROM s JOIN recruiters r ON r.user_id = s.e.user_id
