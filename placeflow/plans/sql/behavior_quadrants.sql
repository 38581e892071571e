-- uses: consultant_funnel
WITH f AS (SELECT * FROM consultant_funnel WHERE user_id IS NOT NULL AND cvs >= 10),
m AS (SELECT median(cvs) AS vm, median(offer_rate) AS rm FROM f)
SELECT user_id, cvs, offer_rate,
       CASE WHEN cvs >= vm AND offer_rate >= rm THEN 'all_round' WHEN cvs >= vm THEN 'volume'
            WHEN offer_rate >= rm THEN 'precise' ELSE 'watch' END AS quadrant
FROM f, m
