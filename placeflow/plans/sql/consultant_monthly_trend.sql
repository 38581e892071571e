WITH j AS (
    SELECT added_by_id AS user_id, strftime(date_added, '%Y-%m') AS month FROM job_orders
    WHERE COALESCE(is_deleted, 0) <> 1 AND added_by_id IS NOT NULL
), kept AS (SELECT DISTINCT month FROM j WHERE month IS NOT NULL ORDER BY month DESC LIMIT 6),
k AS (SELECT * FROM j WHERE month IN (SELECT month FROM kept)),
top AS (SELECT user_id FROM k GROUP BY user_id ORDER BY COUNT(*) DESC, user_id LIMIT 10)
SELECT t.user_id, m.month, COUNT(k.user_id) AS jobs
FROM top t CROSS JOIN kept m LEFT JOIN k ON k.user_id = t.user_id AND k.month = m.month
GROUP BY t.user_id, m.month
