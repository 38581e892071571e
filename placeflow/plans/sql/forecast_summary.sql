-- uses: forecast_values
WITH d AS (
    SELECT 'total' AS dimension, 'all' AS value, fee, probability FROM forecast_values
    UNION ALL SELECT 'consultant', CAST(added_by_id AS VARCHAR), fee, probability FROM forecast_values
    UNION ALL SELECT 'stage', CASE WHEN COALESCE(trim(last_stage), '') = '' THEN 'unknown' ELSE trim(last_stage) END,
                     fee, probability FROM forecast_values
    UNION ALL SELECT 'close_month', strftime(close_date, '%Y-%m'), fee, probability FROM forecast_values
              WHERE close_date IS NOT NULL
)
SELECT dimension, value, COUNT(*) AS forecasts, SUM(fee) AS total_fee, SUM(fee * probability / 100) AS weighted_revenue,
       0.4 * SUM(fee * probability / 100) AS estimated_profit, AVG(probability) AS avg_probability
FROM d GROUP BY dimension, value
