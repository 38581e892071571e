-- uses: cost_lines_typed
SELECT 'ledger' AS method,
       CASE WHEN COALESCE(SUM(amount), 0) / 4.0 <= 0 THEN 1.0 ELSE CAST(SUM(amount) AS DOUBLE) / 4.0 END AS estimate
FROM cost_lines_typed WHERE booked_on >= DATE '2026-04-01' AND booked_on < DATE '2026-08-01'
