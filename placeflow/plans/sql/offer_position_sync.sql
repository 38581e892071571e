WITH o AS (
    SELECT DISTINCT a.activity_id AS offer_id, s.job_id, a.user_id, CAST(a.event_time AS DATE) AS offer_date,
           a.annual_salary, a.revenue
    FROM activities a LEFT JOIN submissions s ON s.submission_id = a.submission_id
    WHERE a.kind = 'offersign' AND a.active = 1 AND CAST(a.event_time AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
), inv AS (
    SELECT job_id, SUM(COALESCE(invoice_amount, 0)) AS invoiced, SUM(COALESCE(payment_received, 0)) AS received,
           SUM(CASE WHEN year(payment_received_date) = 2026 THEN COALESCE(payment_received, 0) ELSE 0 END) AS received_year,
           MAX(payment_received_date) AS payment_date
    FROM invoices WHERE job_id IS NOT NULL GROUP BY job_id
), r AS (
    SELECT o.*, row_number() OVER (PARTITION BY job_id ORDER BY offer_date DESC NULLS LAST, offer_id) AS rn FROM o
)
SELECT r.offer_id, r.job_id, r.user_id, r.offer_date, r.annual_salary,
       CAST(CASE WHEN revenue > 0 THEN revenue ELSE COALESCE(annual_salary * 0.20, 0) END AS DECIMAL(38,2)) AS fee_amount,
       CASE WHEN COALESCE(i.received, 0) > 0 AND COALESCE(i.received, 0) >= 0.99 * i.invoiced THEN 'paid'
            WHEN COALESCE(i.received, 0) > 0 THEN 'part_paid' ELSE 'unpaid' END AS payment_status,
       CAST(CASE WHEN r.job_id IS NOT NULL AND rn = 1 THEN COALESCE(i.received_year, 0) ELSE 0 END AS DECIMAL(38,2)) AS actual_payment,
       i.payment_date
FROM r LEFT JOIN inv i ON i.job_id = r.job_id
