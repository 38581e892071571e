-- uses: deal_ledger
-- Deals with lifecycle columns and direct cost by the automatic rule (as of 2026-07-01).
WITH d AS (
    SELECT d.*, s.onboard_date, COALESCE(CAST(j.date_added AS DATE), d.deal_date) AS created_date
    FROM deal_ledger d
    LEFT JOIN (SELECT DISTINCT activity_id, submission_id FROM activities) a ON a.activity_id = d.deal_id
    LEFT JOIN submissions s ON s.submission_id = a.submission_id
    LEFT JOIN job_orders j ON j.job_id = d.job_id
), l AS (
    SELECT d.*,
           CAST(CASE WHEN created_date IS NULL THEN 0
                     WHEN fee_amount > 0 AND deal_date IS NOT NULL THEN date_diff('day', created_date, deal_date)
                     ELSE date_diff('day', created_date, DATE '2026-07-01') END AS INTEGER) AS cycle_days,
           CAST(date_diff('day', created_date, deal_date) AS INTEGER) AS to_offer_days,
           CAST(date_diff('day', onboard_date, payment_date) AS INTEGER) AS to_payment_days,
           CASE WHEN payment_date IS NOT NULL THEN 'payment' WHEN onboard_date IS NOT NULL THEN 'onboard'
                WHEN deal_date IS NOT NULL THEN 'offer' ELSE 'created' END AS current_stage,
           CASE WHEN r.user_id IS NULL THEN 15000.0 ELSE COALESCE(CAST(r.base_salary AS DOUBLE), 20000.0) END AS salary
    FROM d LEFT JOIN recruiters r ON r.user_id = d.user_id
), c AS (
    SELECT l.*, salary * 3 * (CASE WHEN cycle_days > 0 THEN cycle_days ELSE 30 END) / 30 / 6 AS time_cost,
           CASE WHEN collected > 0 THEN CAST(fee_amount AS DOUBLE) * 0.30
                ELSE salary * 3 * (CASE WHEN cycle_days > 0 THEN cycle_days ELSE 30 END) / 30 / 6 END AS direct_cost
    FROM l
)
SELECT c.*, CAST(collected AS DOUBLE) - direct_cost AS mc,
       CASE WHEN cycle_days > 0 THEN (CAST(collected AS DOUBLE) - direct_cost) / cycle_days ELSE 0 END AS mc_per_day,
       CAST(collected AS DOUBLE) - direct_cost > 0 AS is_profitable
FROM c
