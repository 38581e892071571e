-- uses: deal_ledger
SELECT COUNT(*) AS total_deals,
       CAST(COALESCE(SUM(fee_amount), 0) AS DECIMAL(38,2)) AS total_fee,
       CAST(COALESCE(SUM(collected), 0) AS DECIMAL(38,2)) AS total_collected,
       CASE WHEN COALESCE(SUM(fee_amount), 0) = 0 THEN 0
            ELSE CAST(SUM(collected) AS DOUBLE) / CAST(SUM(fee_amount) AS DOUBLE) * 100 END AS collection_rate,
       CASE WHEN COUNT(*) = 0 THEN 0 ELSE CAST(SUM(fee_amount) AS DOUBLE) / COUNT(*) END AS avg_deal_size,
       COALESCE(AVG(CASE WHEN annual_salary > 0 THEN CAST(annual_salary AS DOUBLE) END), 0) AS avg_annual_salary
FROM deal_ledger
