-- uses: deal_ledger
SELECT d.client_id, c.name AS client_name, COUNT(*) AS deals, CAST(SUM(fee_amount) AS DECIMAL(38,2)) AS total_fee,
       AVG(CASE WHEN annual_salary > 0 THEN CAST(annual_salary AS DOUBLE) END) AS avg_annual_salary
FROM deal_ledger d LEFT JOIN companies c ON c.client_id = d.client_id
GROUP BY d.client_id, c.name
