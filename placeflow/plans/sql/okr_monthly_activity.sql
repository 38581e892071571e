WITH a AS (
    SELECT DISTINCT * FROM activities WHERE active = 1 AND kind IN ('cvsent', 'clientinterview', 'offersign')
), e AS (
    SELECT CASE WHEN a.kind = 'clientinterview' THEN s.user_id ELSE a.user_id END AS user_id,
           strftime(CASE WHEN a.kind = 'cvsent' THEN a.date_added ELSE a.event_time END, '%Y-%m') AS month, a.kind
    FROM a LEFT JOIN submissions s ON s.submission_id = a.submission_id
    UNION ALL
    SELECT added_by_id, strftime(date_added, '%Y-%m'), 'job' FROM job_orders WHERE COALESCE(is_deleted, 0) <> 1
)
SELECT user_id, month, COUNT(*) FILTER (WHERE kind = 'cvsent') AS cvs,
       COUNT(*) FILTER (WHERE kind = 'clientinterview') AS interviews, COUNT(*) FILTER (WHERE kind = 'offersign') AS offers,
       COUNT(*) FILTER (WHERE kind = 'job') AS new_jobs
FROM e WHERE user_id IS NOT NULL AND month IS NOT NULL GROUP BY user_id, month
