WITH ob AS (
    SELECT DISTINCT * FROM activities
    WHERE kind = 'onboard' AND active = 1 AND CAST(event_time AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
), offers AS (
    SELECT submission_id, activity_id, annual_salary, revenue,
           row_number() OVER (PARTITION BY submission_id ORDER BY event_time DESC NULLS LAST, activity_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM activities WHERE kind = 'offersign' AND active = 1)
)
SELECT ob.activity_id AS onboard_id, ob.submission_id, ob.event_time AS onboard_date, ob.probation_date, ob.contract_type,
       ob.user_id, s.job_id, j.client_id, s.candidate_id, o.activity_id AS offer_id, o.annual_salary AS offer_salary,
       o.revenue AS offer_revenue
FROM ob
LEFT JOIN submissions s ON s.submission_id = ob.submission_id
LEFT JOIN job_orders j ON j.job_id = s.job_id
LEFT JOIN offers o ON o.submission_id = ob.submission_id AND o.rn = 1
