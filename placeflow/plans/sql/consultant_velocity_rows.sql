-- uses: positions
-- Per recruiter velocity measures with the use share (active positions over a capacity of eight).
WITH a AS (
    SELECT user_id, COUNT(*) AS positions, COUNT(*) FILTER (WHERE deal_date IS NOT NULL) AS offers,
           COUNT(*) FILTER (WHERE fee_amount > 0) AS deals, COUNT(*) FILTER (WHERE payment_date IS NULL) AS active,
           COALESCE(AVG(to_offer_days) FILTER (WHERE to_offer_days <> 0), 0) AS avg_offer_cycle,
           COALESCE(AVG(to_payment_days) FILTER (WHERE fee_amount > 0 AND to_payment_days <> 0), 0) AS avg_payment_cycle,
           CAST(COALESCE(SUM(collected) FILTER (WHERE fee_amount > 0), 0) AS DOUBLE) AS dc,
           COALESCE(SUM(mc) FILTER (WHERE fee_amount > 0), 0) AS dm
    FROM positions WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT *, deals / 3.0 AS deals_per_month, dc / 3 AS revenue_per_month, dm / 3 AS mc_per_month, active / 8.0 * 100 AS use,
       CASE WHEN avg_offer_cycle = 0 THEN 50.0 ELSE greatest(0, 100 - avg_offer_cycle) END AS cycle_score
FROM a
