-- uses: deal_ledger, forecast_values, historical_payment_cycle, monthly_cost_estimate
WITH p AS (SELECT expected_offset_days AS off FROM historical_payment_cycle), c AS (SELECT estimate FROM monthly_cost_estimate),
inflows AS (
    SELECT 'payment' AS source, deal_id AS source_id, payment_date AS event_date, CAST(collected AS DOUBLE) AS amount,
           100.0 AS probability FROM deal_ledger WHERE collected > 0
    UNION ALL
    SELECT 'offer', deal_id, deal_date + (SELECT off FROM p), CAST(fee_amount AS DOUBLE), 80.0 FROM deal_ledger
    WHERE collected = 0 AND fee_amount > 0
    UNION ALL
    SELECT 'forecast', forecast_id, close_date + (SELECT off FROM p), fee, probability FROM forecast_values
    WHERE close_date IS NOT NULL
)
SELECT source, source_id, event_date, 'inflow' AS direction, amount, probability FROM inflows
WHERE event_date BETWEEN DATE '2026-07-01' AND DATE '2026-07-01' + 179
UNION ALL
SELECT 'cost', NULL, CAST(d AS DATE), 'outflow', (SELECT estimate FROM c) / 30, 100.0
FROM generate_series(DATE '2026-07-01', DATE '2026-07-01' + 179, INTERVAL 1 DAY) t(d)
