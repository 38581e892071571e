WITH j AS (
    SELECT strftime(j.date_added, '%Y-%m') AS month,
           CASE WHEN COALESCE(trim(r.team_name), '') = '' THEN 'unassigned' ELSE trim(r.team_name) END AS team
    FROM job_orders j LEFT JOIN recruiters r ON r.user_id = j.added_by_id WHERE COALESCE(j.is_deleted, 0) <> 1
), kept AS (SELECT DISTINCT month FROM j WHERE month IS NOT NULL ORDER BY month DESC LIMIT 12)
SELECT month, team, COUNT(*) AS jobs FROM j WHERE month IN (SELECT month FROM kept) GROUP BY month, team
UNION ALL
SELECT month, 'total', COUNT(*) FROM j WHERE month IN (SELECT month FROM kept) GROUP BY month
