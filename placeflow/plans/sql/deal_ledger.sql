-- One deal per distinct active signed offer; a job's cash goes to its latest deal.
WITH offers AS (
    SELECT DISTINCT activity_id, event_time, user_id, submission_id, annual_salary, revenue
    FROM activities WHERE kind = 'offersign' AND active = 1
), d AS (
    SELECT o.activity_id AS deal_id, CAST(o.event_time AS DATE) AS deal_date, o.user_id, s.job_id,
           j.client_id, o.annual_salary,
           CASE WHEN o.revenue > 0 THEN o.revenue ELSE COALESCE(o.annual_salary * 0.20, 0) END AS fee_amount,
           CASE WHEN j.fee_rate IS NULL OR j.fee_rate <= 0 THEN 20.0
                WHEN j.fee_rate < 1 THEN j.fee_rate * 100 ELSE j.fee_rate END AS fee_rate
    FROM offers o
    LEFT JOIN submissions s ON s.submission_id = o.submission_id
    LEFT JOIN job_orders j ON j.job_id = s.job_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY deal_date DESC NULLS LAST, deal_id) AS rn FROM d
), cash AS (
    SELECT job_id, SUM(COALESCE(payment_received, 0)) AS c, MAX(payment_received_date) AS pd
    FROM invoices WHERE job_id IS NOT NULL GROUP BY job_id
)
SELECT deal_id, deal_date, user_id, r.job_id, client_id, annual_salary,
       CAST(fee_amount AS DECIMAL(38,2)) AS fee_amount, fee_rate,
       CAST(CASE WHEN r.job_id IS NOT NULL AND rn = 1 THEN COALESCE(cash.c, 0) ELSE 0 END AS DECIMAL(38,2)) AS collected,
       CASE WHEN r.job_id IS NOT NULL AND rn = 1 THEN cash.pd END AS payment_date
FROM ranked r LEFT JOIN cash ON cash.job_id = r.job_id
