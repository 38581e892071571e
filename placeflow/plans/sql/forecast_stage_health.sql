-- uses: forecast_assignment_facts
WITH r AS (
    SELECT *, CASE WHEN COALESCE(trim(stage), '') = '' THEN 5
                   WHEN regexp_matches(lower(stage), 'shortlist|简历|longlist') THEN 10
                   WHEN regexp_matches(lower(stage), '1st|客户1面') THEN 25
                   WHEN regexp_matches(lower(stage), '2nd|客户2面') THEN 30
                   WHEN regexp_matches(lower(stage), '3rd|客户3面') THEN 40
                   WHEN regexp_matches(lower(stage), 'final|终面') THEN 50
                   WHEN lower(stage) LIKE '%offer%' AND stage NOT LIKE '%签署%' THEN 80
                   WHEN regexp_matches(lower(stage), 'onboard|入职') THEN 100
                   WHEN regexp_matches(lower(stage), 'new|加入') THEN 5 ELSE 10 END AS rate
    FROM forecast_assignment_facts WHERE user_id IS NOT NULL
)
SELECT user_id, COUNT(*) AS forecasts, COUNT(*) FILTER (WHERE stage LIKE '%Shortlist%') AS stage_shortlist,
       COUNT(*) FILTER (WHERE stage LIKE '%1st%') AS stage_1st, COUNT(*) FILTER (WHERE stage LIKE '%2nd%') AS stage_2nd,
       COUNT(*) FILTER (WHERE stage LIKE '%3rd%') AS stage_3rd, COUNT(*) FILTER (WHERE stage LIKE '%Final%') AS stage_final,
       COUNT(*) FILTER (WHERE stage LIKE '%Offer%') AS stage_offer, COUNT(*) FILTER (WHERE stage LIKE '%Onboard%') AS stage_onboard,
       round_even(COALESCE(SUM(CAST(forecast_fee AS DOUBLE) * rate / 100), 0), 0) AS weighted_revenue,
       round_even(AVG(rate), 1) AS avg_rate
FROM r GROUP BY user_id
