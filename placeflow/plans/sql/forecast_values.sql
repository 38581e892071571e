-- Forecast fee, stage probability and weighted value.
SELECT f.*,
       CASE WHEN forecast_fee > 0 THEN CAST(forecast_fee AS DOUBLE)
            ELSE COALESCE(CAST(charge_package AS DOUBLE) *
                 (CASE WHEN fee_rate IS NULL OR fee_rate <= 0 THEN 20.0 WHEN fee_rate < 1 THEN fee_rate * 100 ELSE fee_rate END) / 100, 0)
       END AS fee,
       CAST(CASE WHEN regexp_matches(lower(COALESCE(last_stage, '')), 'shortlist|简历推荐|longlist') THEN 10
            WHEN regexp_matches(lower(COALESCE(last_stage, '')), '1st|客户1面') THEN 25
            WHEN regexp_matches(lower(COALESCE(last_stage, '')), '2nd|客户2面') THEN 30
            WHEN regexp_matches(lower(COALESCE(last_stage, '')), '3rd|客户3面') THEN 40
            WHEN regexp_matches(lower(COALESCE(last_stage, '')), 'final|终面') THEN 50
            WHEN lower(COALESCE(last_stage, '')) LIKE '%offer%' AND COALESCE(last_stage, '') NOT LIKE '%签署%' THEN 80
            WHEN regexp_matches(lower(COALESCE(last_stage, '')), 'onboard|入职') THEN 100
            WHEN regexp_matches(lower(COALESCE(last_stage, '')), 'new|加入项目') THEN 5
            ELSE 10 END AS DOUBLE) AS probability
FROM forecasts f
