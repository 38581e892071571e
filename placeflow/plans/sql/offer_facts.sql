WITH o AS (
    SELECT DISTINCT * FROM activities
    WHERE kind = 'offersign' AND active = 1 AND CAST(event_time AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
)
SELECT o.activity_id AS offer_id, o.submission_id, s.job_id, j.job_title, j.client_id, c.name AS client_name,
       s.candidate_id, trim(COALESCE(cd.english_name, '') || ' ' || COALESCE(cd.chinese_name, '')) AS candidate_name,
       o.user_id, trim(COALESCE(r.english_name, '') || ' ' || COALESCE(r.chinese_name, '')) AS consultant,
       o.event_time AS offer_date, o.annual_salary, o.revenue, o.status AS offer_status
FROM o
LEFT JOIN submissions s ON s.submission_id = o.submission_id
LEFT JOIN job_orders j ON j.job_id = s.job_id
LEFT JOIN companies c ON c.client_id = j.client_id
LEFT JOIN candidates cd ON cd.candidate_id = s.candidate_id
LEFT JOIN recruiters r ON r.user_id = o.user_id
