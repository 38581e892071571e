-- uses: forecast_values
WITH j AS (
    SELECT f.forecast_id, f.fee * f.probability / 100 AS weighted, COALESCE(jo.open_date, CAST(jo.date_added AS DATE)) AS start_date,
           CASE WHEN r.user_id IS NULL THEN 15000.0 ELSE COALESCE(CAST(r.base_salary AS DOUBLE), 20000.0) END AS salary
    FROM forecast_values f LEFT JOIN job_orders jo ON jo.job_id = f.job_id LEFT JOIN recruiters r ON r.user_id = f.added_by_id
), c AS (
    SELECT forecast_id, weighted, CAST(COALESCE(date_diff('day', start_date, DATE '2026-07-01'), 0) AS INTEGER) AS days,
           CASE WHEN start_date IS NULL THEN 0.0 ELSE salary * 3 * date_diff('day', start_date, DATE '2026-07-01') / 30 / 6 END AS sunk_cost
    FROM j
)
SELECT forecast_id, weighted, days, sunk_cost, weighted - sunk_cost AS expected_mc,
       CASE WHEN sunk_cost > 0 THEN (weighted - sunk_cost) / sunk_cost ELSE 0 END AS roi, weighted - sunk_cost > 0 AS keep_going
FROM c
