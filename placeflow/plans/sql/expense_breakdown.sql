-- uses: cost_lines_typed
WITH t AS (SELECT COALESCE(SUM(amount), 0) AS total FROM cost_lines_typed),
dims AS (
    SELECT 'cost_type' AS dimension, cost_type AS value, amount FROM cost_lines_typed
    UNION ALL
    SELECT 'department', CASE WHEN COALESCE(trim(department), '') = '' THEN 'unclassified' ELSE trim(department) END, amount
    FROM cost_lines_typed
    UNION ALL
    SELECT 'month', strftime(booked_on, '%Y-%m'), amount FROM cost_lines_typed WHERE booked_on IS NOT NULL
)
SELECT dimension, value, COUNT(*) AS lines, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount,
       CASE WHEN MAX(t.total) = 0 THEN 0 ELSE CAST(SUM(amount) AS DOUBLE) / CAST(MAX(t.total) AS DOUBLE) * 100 END AS share_pct
FROM dims, t GROUP BY dimension, value
