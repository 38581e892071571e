-- uses: positions
WITH s AS (
    SELECT CAST(date_diff('day', deal_date, payment_date) AS DOUBLE) AS x,
           (CAST(collected AS DOUBLE) - time_cost) / CAST(collected AS DOUBLE) AS y_time,
           (CAST(collected AS DOUBLE) - CAST(fee_amount AS DOUBLE) * 0.30) / CAST(collected AS DOUBLE) AS y_flat
    FROM positions WHERE collected > 0 AND deal_date IS NOT NULL AND payment_date IS NOT NULL
), m AS (SELECT 'time_cost' AS model, x, y_time AS y FROM s UNION ALL SELECT 'flat_rate', x, y_flat FROM s),
a AS (SELECT model, COUNT(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy, AVG(x) AS mean_days,
             median(x) AS median_days, AVG(y) AS mean_margin FROM m GROUP BY model),
b AS (SELECT *, CASE WHEN vx > 0 THEN cxy / vx END AS slope,
             CASE WHEN vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS r FROM a WHERE n >= 5)
SELECT model, n, r AS pearson_r, slope, mean_margin - slope * mean_days AS intercept,
       CASE WHEN vy > 0 THEN greatest(0, COALESCE(r * r, 0)) ELSE 0 END AS r_squared,
       CASE WHEN abs(slope) >= 1e-10 THEN -(mean_margin - slope * mean_days) / slope END AS break_even_days,
       mean_days, median_days, mean_margin
FROM b
