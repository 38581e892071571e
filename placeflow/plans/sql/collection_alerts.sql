-- uses: overdue_invoices
WITH b AS (
    SELECT CASE WHEN overdue_days <= 30 THEN '1-30' WHEN overdue_days <= 60 THEN '31-60'
                WHEN overdue_days <= 90 THEN '61-90' ELSE 'over_90' END AS band, pending_amount, overdue_days
    FROM overdue_invoices
), bands AS (SELECT * FROM (VALUES ('1-30'), ('31-60'), ('61-90'), ('over_90')) v(band)),
per AS (
    SELECT bands.band, COUNT(b.band) AS invoices, CAST(COALESCE(SUM(b.pending_amount), 0) AS DECIMAL(38,2)) AS pending,
           MAX(b.overdue_days) AS worst_days
    FROM bands LEFT JOIN b ON b.band = bands.band GROUP BY bands.band
)
SELECT band, invoices, pending, CAST(worst_days AS INTEGER) AS worst_days FROM per
UNION ALL
SELECT 'all', COUNT(*), CAST(COALESCE(SUM(pending_amount), 0) AS DECIMAL(38,2)), CAST(MAX(overdue_days) AS INTEGER) FROM b
