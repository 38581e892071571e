-- uses: deal_ledger
WITH base AS (
    SELECT COUNT(*) AS deal_count, COALESCE(AVG(fee_rate), 20.0) AS avg_fee_rate,
           COALESCE(AVG(CASE WHEN date_diff('day', deal_date, payment_date) >= 0
                             THEN CAST(date_diff('day', deal_date, payment_date) AS DOUBLE) END), 0) AS avg_collection_days
    FROM deal_ledger
), clients AS (
    SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE k >= 2) AS repeat_n
    FROM (SELECT client_id, COUNT(*) AS k FROM deal_ledger GROUP BY client_id)
), top AS (
    SELECT user_id AS top_user_id FROM deal_ledger WHERE user_id IS NOT NULL
    GROUP BY user_id ORDER BY SUM(fee_amount) DESC, user_id LIMIT 1
)
SELECT deal_count, avg_fee_rate, avg_collection_days,
       CASE WHEN n = 0 THEN 0 ELSE repeat_n * 100.0 / n END AS client_retention,
       (SELECT top_user_id FROM top) AS top_user_id
FROM base, clients
