-- uses: positions
SELECT COUNT(*) AS positions, COUNT(*) FILTER (WHERE fee_amount > 0) AS successful,
       CASE WHEN COUNT(*) = 0 THEN 0 ELSE COUNT(*) FILTER (WHERE fee_amount > 0) * 100.0 / COUNT(*) END AS success_rate,
       CAST(COALESCE(SUM(collected), 0) AS DECIMAL(38,2)) AS total_collected, COALESCE(SUM(direct_cost), 0) AS total_direct_cost,
       COALESCE(SUM(mc), 0) AS total_mc,
       CASE WHEN COUNT(*) = 0 THEN 0 ELSE COUNT(*) FILTER (WHERE mc > 0) * 100.0 / COUNT(*) END AS profitable_share,
       COALESCE(AVG(mc_per_day) FILTER (WHERE cycle_days > 0), 0) AS avg_mc_per_day
FROM positions
