-- uses: consultant_funnel, forecast_stage_health
SELECT f.user_id, f.cvs, f.interviews, f.offers, f.onboards, f.offer_rate, COALESCE(h.forecasts, 0) AS forecasts,
       COALESCE(h.weighted_revenue, 0) AS weighted_revenue, COALESCE(h.avg_rate, 0) AS avg_rate
FROM consultant_funnel f LEFT JOIN forecast_stage_health h ON h.user_id = f.user_id WHERE f.user_id IS NOT NULL
