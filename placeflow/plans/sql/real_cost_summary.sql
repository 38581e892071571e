-- uses: cost_lines_typed
WITH c AS (
    SELECT COALESCE(SUM(amount) FILTER (WHERE cost_type = 'salary'), 0) AS s,
           COALESCE(SUM(amount) FILTER (WHERE cost_type = 'reimbursement'), 0) AS r,
           COALESCE(SUM(amount) FILTER (WHERE cost_type = 'fixed'), 0) AS f
    FROM cost_lines_typed WHERE booked_on BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
), k AS (
    SELECT COALESCE(SUM(COALESCE(payment_received, 0)), 0) AS collected FROM invoices
    WHERE payment_received_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
)
SELECT CAST(collected AS DECIMAL(38,2)) AS collected, CAST(s AS DECIMAL(38,2)) AS salary_cost,
       CAST(r AS DECIMAL(38,2)) AS reimbursement_cost, CAST(f AS DECIMAL(38,2)) AS fixed_cost,
       CAST(s + r + f AS DECIMAL(38,2)) AS total_cost, CAST(collected - (s + r + f) AS DECIMAL(38,2)) AS operating_profit,
       CASE WHEN collected = 0 THEN 0 ELSE CAST(collected - (s + r + f) AS DOUBLE) / CAST(collected AS DOUBLE) * 100 END AS margin_pct
FROM c, k
