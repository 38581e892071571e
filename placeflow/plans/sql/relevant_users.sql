WITH since AS (SELECT DATE '2026-07-01' - INTERVAL 365 DAY AS d),
keys AS (
    SELECT user_id FROM activities, since WHERE kind = 'cvsent' AND CAST(date_added AS DATE) >= since.d
    UNION SELECT added_by_id FROM job_orders, since WHERE CAST(date_added AS DATE) >= since.d
    UNION SELECT user_id FROM activities, since WHERE kind = 'offersign' AND CAST(event_time AS DATE) >= since.d
    UNION SELECT UNNEST(list_transform(splits, lambda x: x.user_id)) FROM invoices, since WHERE CAST(date_added AS DATE) >= since.d
    UNION SELECT s.user_id FROM activities a JOIN submissions s ON s.submission_id = a.submission_id, since
          WHERE a.kind = 'clientinterview' AND CAST(a.event_time AS DATE) >= since.d
)
SELECT user_id, english_name, chinese_name, team_id, status, join_date, leave_date FROM recruiters
WHERE lower(trim(status)) = 'active' OR user_id IN (SELECT user_id FROM keys WHERE user_id IS NOT NULL)
