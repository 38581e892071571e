-- uses: positions
SELECT COUNT(*) AS samples, CAST(CASE WHEN COUNT(*) = 0 THEN 60 ELSE floor(AVG(to_payment_days)) END AS INTEGER) AS cycle_days,
       CAST(30 + CASE WHEN COUNT(*) = 0 THEN 60 ELSE floor(AVG(to_payment_days)) END AS INTEGER) AS expected_offset_days
FROM positions WHERE to_payment_days > 0
