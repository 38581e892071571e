-- uses: deal_ledger, cost_lines_typed
WITH d AS (SELECT COALESCE(SUM(collected), 0) AS collected, COALESCE(SUM(fee_amount), 0) AS fees FROM deal_ledger
           WHERE deal_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'),
l AS (SELECT COALESCE(SUM(amount), 0) AS op FROM cost_lines_typed
      WHERE booked_on BETWEEN DATE '2026-01-01' AND DATE '2026-12-31' AND cost_type IN ('reimbursement', 'fixed')),
b AS (SELECT COALESCE(SUM(base_salary), 0) AS base FROM recruiters WHERE lower(trim(status)) = 'active'),
x AS (SELECT collected, op, CAST(base AS DOUBLE) * (364 / 30.0) + CAST(fees AS DOUBLE) * 0.30 AS personnel FROM d, l, b)
SELECT CAST(collected AS DECIMAL(38,2)) AS collected, CAST(op AS DECIMAL(38,2)) AS operating_cost,
       personnel AS personnel_cost, CAST(op AS DOUBLE) + personnel AS total_cost,
       CAST(collected AS DOUBLE) - (CAST(op AS DOUBLE) + personnel) AS profit,
       CASE WHEN collected = 0 THEN 0 ELSE (CAST(collected AS DOUBLE) - (CAST(op AS DOUBLE) + personnel)) / CAST(collected AS DOUBLE) * 100 END AS margin_pct
FROM x
