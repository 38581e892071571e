-- uses: relevant_users
WITH ev AS (
    SELECT CASE WHEN a.kind = 'clientinterview' THEN s.user_id ELSE a.user_id END AS user_id, a.kind, a.revenue
    FROM (SELECT DISTINCT * FROM activities WHERE active = 1 AND kind IN ('cvsent', 'clientinterview', 'offersign')) a
    LEFT JOIN submissions s ON s.submission_id = a.submission_id
    WHERE CASE WHEN a.kind = 'cvsent' THEN CAST(a.date_added AS DATE) ELSE CAST(a.event_time AS DATE) END
          BETWEEN DATE '2025-07-01' AND DATE '2026-07-01'
), c AS (
    SELECT user_id, COUNT(*) FILTER (WHERE kind = 'cvsent') AS cvs, COUNT(*) FILTER (WHERE kind = 'clientinterview') AS interviews,
           COUNT(*) FILTER (WHERE kind = 'offersign') AS offers,
           CAST(COALESCE(SUM(COALESCE(revenue, 0)) FILTER (WHERE kind = 'offersign'), 0) AS DOUBLE) AS offer_revenue
    FROM ev GROUP BY user_id
), coll AS (
    SELECT s.e.user_id AS user_id, SUM(s.e.revenue) AS collected
    FROM (SELECT UNNEST(splits) AS e FROM invoices WHERE status = 'Received'
          AND payment_received_date BETWEEN DATE '2025-07-01' AND DATE '2026-07-01') s GROUP BY 1
), fc AS (
    SELECT a.e.user_id AS user_id, SUM(a.e.amount_after_tax) AS forecast
    FROM (SELECT UNNEST(assignments) AS e FROM forecasts f
          WHERE close_date BETWEEN DATE '2025-07-01' AND DATE '2026-07-01' AND COALESCE(trim(last_stage), '') <> ''
            AND EXISTS (SELECT 1 FROM job_orders j WHERE j.job_id = f.job_id AND j.job_status = 'Live')) a GROUP BY 1
), jb AS (
    SELECT added_by_id AS user_id, COUNT(*) AS jobs, COUNT(*) FILTER (WHERE job_status = 'Live') AS live_jobs
    FROM job_orders WHERE CAST(date_added AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2026-07-01' GROUP BY 1
), x AS (
    SELECT u.user_id, COALESCE(c.cvs, 0) AS cvs, COALESCE(c.interviews, 0) AS interviews, COALESCE(c.offers, 0) AS offers,
           COALESCE(coll.collected, 0) AS collected, COALESCE(fc.forecast, 0) AS forecast, COALESCE(jb.jobs, 0) AS jobs,
           COALESCE(jb.live_jobs, 0) AS live_jobs, COALESCE(c.offer_revenue, 0) AS offer_revenue
    FROM relevant_users u LEFT JOIN c ON c.user_id = u.user_id LEFT JOIN coll ON coll.user_id = u.user_id
    LEFT JOIN fc ON fc.user_id = u.user_id LEFT JOIN jb ON jb.user_id = u.user_id
)
SELECT user_id, cvs, interviews, offers, collected, forecast, jobs, live_jobs,
       round_even(CASE WHEN cvs = 0 THEN 0 ELSE interviews * 100.0 / cvs END, 1) AS cv_to_interview,
       round_even(CASE WHEN interviews = 0 THEN 0 ELSE offers * 100.0 / interviews END, 1) AS interview_to_offer,
       round_even(CASE WHEN offer_revenue = 0 THEN 0 ELSE collected / offer_revenue * 100 END, 1) AS offer_to_collected
FROM x
