WITH j AS (
    SELECT j.*, CASE WHEN COALESCE(trim(r.team_name), '') = '' THEN 'unassigned' ELSE trim(r.team_name) END AS team
    FROM job_orders j LEFT JOIN recruiters r ON r.user_id = j.added_by_id
    WHERE COALESCE(j.is_deleted, 0) <> 1 AND CAST(j.date_added AS DATE) BETWEEN DATE '2026-01-02' AND DATE '2026-07-01'
)
SELECT team, COUNT(*) AS jobs, COUNT(*) FILTER (WHERE job_status = 'Live') * 100.0 / COUNT(*) AS live_rate,
       COUNT(DISTINCT client_id) AS clients, COUNT(DISTINCT added_by_id) AS consultants,
       CASE WHEN COUNT(DISTINCT added_by_id) > 0 THEN COUNT(*) * 1.0 / COUNT(DISTINCT added_by_id) ELSE 0 END AS jobs_per_head,
       COUNT(*) / (180 / 30.0) AS jobs_per_month
FROM j GROUP BY team
