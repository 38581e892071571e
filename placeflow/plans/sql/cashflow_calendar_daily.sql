-- uses: cashflow_events
WITH d AS (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2026-07-01', DATE '2026-07-01' + 179, INTERVAL 1 DAY) t(x)),
e AS (
    SELECT event_date AS day,
           SUM(CASE WHEN probability >= 100 THEN CASE WHEN direction = 'outflow' THEN -amount ELSE amount END END) AS c,
           SUM(CASE WHEN direction = 'outflow' THEN -amount ELSE amount END * probability / 100) AS x
    FROM cashflow_events GROUP BY event_date
), j AS (SELECT d.day, COALESCE(e.c, 0) AS confirmed_net, COALESCE(e.x, 0) AS expected_net FROM d LEFT JOIN e ON e.day = d.day)
SELECT day, confirmed_net, expected_net, SUM(confirmed_net) OVER (ORDER BY day) AS confirmed_balance,
       SUM(expected_net) OVER (ORDER BY day) AS expected_balance, SUM(expected_net) OVER (ORDER BY day) < 0 AS warning
FROM j
