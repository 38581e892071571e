-- uses: deal_ledger
SELECT strftime(deal_date, '%Y-%m') AS month, COUNT(*) AS deals,
       CAST(SUM(fee_amount) AS DECIMAL(38,2)) AS total_fee, CAST(SUM(collected) AS DECIMAL(38,2)) AS total_collected
FROM deal_ledger WHERE deal_date IS NOT NULL GROUP BY 1
