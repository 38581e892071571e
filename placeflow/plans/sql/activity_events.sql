-- The stacked business events of 2026 with the interview round.
WITH a AS (
    SELECT DISTINCT * FROM activities WHERE active = 1 AND kind IN ('cvsent', 'clientinterview', 'offersign')
), dated AS (
    SELECT a.*, CASE WHEN kind = 'cvsent' THEN CAST(date_added AS DATE) ELSE CAST(event_time AS DATE) END AS event_date FROM a
)
SELECT CASE kind WHEN 'cvsent' THEN 'cvsent' WHEN 'clientinterview' THEN 'interview' ELSE 'offer' END AS kind,
       d.activity_id AS event_id, CASE WHEN kind = 'clientinterview' THEN s.user_id ELSE d.user_id END AS user_id,
       event_date, d.submission_id, d.round
FROM dated d LEFT JOIN submissions s ON s.submission_id = d.submission_id
WHERE event_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
UNION ALL
SELECT 'onboard', submission_id, user_id, onboard_date, submission_id, NULL FROM submissions
WHERE onboard_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
