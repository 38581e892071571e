WITH f AS (
    SELECT f.* FROM forecasts f
    WHERE f.close_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
      AND COALESCE(trim(f.last_stage), '') <> ''
      AND EXISTS (SELECT 1 FROM job_orders j WHERE j.job_id = f.job_id AND j.job_status = 'Live')
), a AS (
    SELECT forecast_id, job_id, forecast_fee, last_stage, close_date, UNNEST(assignments) AS e,
           generate_subscripts(assignments, 1) AS n FROM f
)
SELECT forecast_id, CAST(n AS INTEGER) AS assignment_no, job_id, a.e.user_id AS user_id, a.e.role AS role,
       a.e.ratio AS ratio, a.e.amount_after_tax AS amount_after_tax, forecast_fee, last_stage AS stage,
       CASE WHEN regexp_matches(lower(last_stage), 'shortlist|简历推荐|longlist') THEN 10
            WHEN regexp_matches(lower(last_stage), '1st|客户1面') THEN 25
            WHEN regexp_matches(lower(last_stage), '2nd|客户2面') THEN 30
            WHEN regexp_matches(lower(last_stage), '3rd|客户3面') THEN 40
            WHEN regexp_matches(lower(last_stage), 'final|终面') THEN 50
            WHEN lower(last_stage) LIKE '%offer%' AND lower(last_stage) NOT LIKE '%签署%' THEN 80
            WHEN regexp_matches(lower(last_stage), 'onboard|入职') THEN 100
            WHEN regexp_matches(lower(last_stage), 'new|加入项目') THEN 5
            ELSE 10 END AS success_rate,
       close_date
FROM a
