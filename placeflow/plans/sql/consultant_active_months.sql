WITH r AS (
    SELECT user_id, greatest(COALESCE(join_date, DATE '2026-01-01'), DATE '2026-01-01') AS s,
           least(COALESCE(leave_date, DATE '2026-12-31'), DATE '2026-12-31') AS e
    FROM recruiters
), m AS (
    SELECT user_id, s, e, UNNEST(generate_series(date_trunc('month', s), date_trunc('month', e), INTERVAL 1 MONTH)) AS m
    FROM r WHERE s <= e
)
SELECT r.user_id, COALESCE(SUM(CASE WHEN m.m IS NULL THEN 0.0 WHEN date_diff('day', greatest(CAST(m.m AS DATE), m.s),
                                                   least(CAST(last_day(m.m) AS DATE), m.e)) + 1 > 15 THEN 1.0 ELSE 0.5 END), 0.0)
       AS active_months
FROM r LEFT JOIN m ON m.user_id = r.user_id GROUP BY r.user_id
