-- uses: cashflow_calendar_daily, consultant_velocity_rows, positions
SELECT 'cash_gap' AS category, CAST(NULL AS BIGINT) AS subject_id, MIN(expected_balance) AS value
FROM cashflow_calendar_daily HAVING MIN(expected_balance) < 0
UNION ALL SELECT 'overloaded', user_id, use FROM consultant_velocity_rows WHERE use > 95
UNION ALL SELECT 'idle', user_id, use FROM consultant_velocity_rows WHERE use < 30
UNION ALL SELECT * FROM (SELECT 'stale_positions', deal_id, CAST(cycle_days AS DOUBLE) FROM positions
                         WHERE payment_date IS NULL AND cycle_days > 90 ORDER BY cycle_days DESC, deal_id LIMIT 3)
UNION ALL SELECT 'loss_making', NULL, CAST(COUNT(*) AS DOUBLE) FROM positions WHERE mc < 0 HAVING COUNT(*) > 3
