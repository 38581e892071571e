-- Active recruiters over 2026-01-01..2026-12-31: 364 days / 30 months.
SELECT user_id, team_name AS team, CAST(COALESCE(base_salary, 0) AS DECIMAL(18,2)) AS base,
       364 / 30.0 AS months, CAST(COALESCE(base_salary, 0) AS DOUBLE) * 3 * 1.2 AS monthly_cost,
       CAST(COALESCE(base_salary, 0) AS DOUBLE) * 3 * 1.2 * (364 / 30.0) AS total_cost
FROM recruiters WHERE lower(trim(status)) = 'active'
