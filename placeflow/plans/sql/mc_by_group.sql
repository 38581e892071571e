-- uses: positions
WITH d AS (
    SELECT 'consultant' AS dimension, COALESCE(CAST(user_id AS VARCHAR), 'unknown') AS value, * FROM positions
    UNION ALL SELECT 'stage', COALESCE(current_stage, 'unknown'), * FROM positions
    UNION ALL SELECT 'client', COALESCE(CAST(client_id AS VARCHAR), 'unknown'), * FROM positions
)
SELECT dimension, value, COUNT(*) AS positions, CAST(SUM(collected) AS DECIMAL(38,2)) AS total_collected,
       SUM(direct_cost) AS total_direct_cost, SUM(mc) AS total_mc, SUM(cycle_days) AS total_days,
       CASE WHEN SUM(cycle_days) > 0 THEN SUM(mc) / SUM(cycle_days) ELSE 0 END AS mc_per_day
FROM d GROUP BY dimension, value
