-- uses: deal_ledger
WITH fees AS (SELECT user_id, SUM(fee_amount) AS fee FROM deal_ledger WHERE user_id IS NOT NULL GROUP BY user_id),
j AS (
    SELECT COALESCE(f.user_id, r.user_id) AS user_id, CAST(COALESCE(f.fee, 0) AS DECIMAL(38,2)) AS total_fee,
           CAST(COALESCE(r.base_salary, 0) AS DECIMAL(18,2)) AS base
    FROM fees f FULL OUTER JOIN recruiters r ON r.user_id = f.user_id
)
SELECT user_id, total_fee, base, CAST(total_fee AS DOUBLE) / 150000 * 100 AS kpi_completion,
       CAST(base AS DOUBLE) * 3 + CAST(total_fee AS DOUBLE) * 0.30 AS cost,
       CAST(total_fee AS DOUBLE) - (CAST(base AS DOUBLE) * 3 + CAST(total_fee AS DOUBLE) * 0.30) AS profit
FROM j
