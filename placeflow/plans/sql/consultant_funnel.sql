-- uses: activity_events
WITH c AS (
    SELECT user_id, COUNT(*) FILTER (WHERE kind = 'cvsent') AS cvs, COUNT(*) FILTER (WHERE kind = 'interview') AS interviews,
           COUNT(*) FILTER (WHERE kind = 'offer') AS offers, COUNT(*) FILTER (WHERE kind = 'onboard') AS onboards,
           SUM(round) FILTER (WHERE kind = 'interview') AS round_sum, COUNT(round) FILTER (WHERE kind = 'interview') AS round_n
    FROM activity_events WHERE user_id IS NOT NULL GROUP BY user_id
), both_ AS (
    SELECT user_id, COUNT(*) AS cvs_with_interview FROM (
        SELECT DISTINCT user_id, submission_id FROM activity_events WHERE kind = 'cvsent' AND submission_id IS NOT NULL
        INTERSECT
        SELECT DISTINCT user_id, submission_id FROM activity_events WHERE kind = 'interview' AND submission_id IS NOT NULL
    ) GROUP BY user_id
), per AS (
    SELECT c.*, COALESCE(b.cvs_with_interview, 0) AS cvs_with_interview FROM c LEFT JOIN both_ b ON b.user_id = c.user_id
    WHERE c.cvs > 0
), rows AS (
    SELECT user_id, cvs, interviews, cvs_with_interview, offers, onboards, round_sum, round_n FROM per
    UNION ALL
    SELECT NULL, SUM(cvs), SUM(interviews), SUM(cvs_with_interview), SUM(offers), SUM(onboards), SUM(round_sum), SUM(round_n)
    FROM per
)
SELECT user_id, cvs, interviews, cvs_with_interview, offers, onboards,
       round_even(CASE WHEN cvs = 0 THEN 0 ELSE cvs_with_interview * 100.0 / cvs END, 1) AS interview_rate,
       round_even(CASE WHEN cvs_with_interview = 0 THEN 0 ELSE offers * 100.0 / cvs_with_interview END, 1) AS offer_from_interview,
       round_even(CASE WHEN cvs = 0 THEN 0 ELSE offers * 100.0 / cvs END, 1) AS offer_rate,
       round_even(CASE WHEN cvs = 0 THEN 0 ELSE onboards * 100.0 / cvs END, 1) AS onboard_rate,
       round_even(COALESCE(CAST(round_sum AS DOUBLE) / NULLIF(round_n, 0), 0), 1) AS avg_round
FROM rows
