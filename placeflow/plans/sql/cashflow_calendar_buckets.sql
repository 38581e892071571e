-- uses: cashflow_calendar_daily
WITH b AS (
    SELECT 'month' AS grain, strftime(day, '%Y-%m') AS bucket, * FROM cashflow_calendar_daily
    UNION ALL
    SELECT 'half_month', CAST(CAST(floor(date_diff('day', DATE '2026-07-01', day) / 15) AS BIGINT) AS VARCHAR), *
    FROM cashflow_calendar_daily
)
SELECT grain, bucket, MIN(day) AS first_day, MAX(day) AS last_day, SUM(confirmed_net) AS confirmed_net,
       SUM(expected_net) AS expected_net, arg_max(expected_balance, day) AS expected_balance
FROM b GROUP BY grain, bucket
