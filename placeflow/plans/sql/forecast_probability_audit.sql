WITH f AS (
    SELECT forecast_id, CAST(forecast_fee AS DOUBLE) AS fee, COALESCE(assignments, []) AS a,
           CASE WHEN fee_rate IS NULL OR fee_rate <= 0 THEN NULL WHEN fee_rate < 1 THEN fee_rate * 100 ELSE fee_rate END AS rate,
           CAST(charge_package AS DOUBLE) AS pkg
    FROM forecasts
)
SELECT forecast_id, rate,
       CASE WHEN pkg * rate / 100 IS NULL OR pkg * rate / 100 = 0 OR fee IS NULL THEN NULL ELSE fee / (pkg * rate / 100) * 100 END
           AS implied_probability,
       COALESCE(list_sum(list_transform(a, lambda e: COALESCE(e.amount_before_tax, 0.0))), 0.0) AS assignment_total,
       COALESCE(list_sum(list_transform(a, lambda e: COALESCE(e.ratio, 0.0))), 0.0) AS ratio_total,
       CASE WHEN fee IS NULL THEN NULL WHEN len(a) = 0 THEN false
            ELSE COALESCE(list_bool_or(list_transform(a, lambda e: abs(e.amount_before_tax - fee * e.ratio) > 0.01)), false)
       END AS split_mismatch
FROM f
