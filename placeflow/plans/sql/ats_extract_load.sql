-- Rows read, quarantined (null key, missing job or submission), re-exported copies dropped and loaded.
WITH t AS (
    SELECT 'recruiters' AS table_name, COUNT(*) AS r, COUNT(*) FILTER (WHERE user_id IS NULL) AS q, 0 AS d FROM recruiters
    UNION ALL SELECT 'companies', COUNT(*), COUNT(*) FILTER (WHERE client_id IS NULL), 0 FROM companies
    UNION ALL SELECT 'contracts', COUNT(*), COUNT(*) FILTER (WHERE contract_id IS NULL), 0 FROM contracts
    UNION ALL SELECT 'job_orders', COUNT(*), COUNT(*) FILTER (WHERE job_id IS NULL), 0 FROM job_orders
    UNION ALL SELECT 'submissions', COUNT(*), COUNT(*) FILTER (WHERE submission_id IS NULL
              OR job_id IS NULL OR job_id NOT IN (SELECT job_id FROM job_orders WHERE job_id IS NOT NULL)), 0 FROM submissions
    UNION ALL SELECT 'activities', COUNT(*), COUNT(*) FILTER (WHERE activity_id IS NULL OR submission_id IS NULL
              OR submission_id NOT IN (SELECT submission_id FROM submissions WHERE submission_id IS NOT NULL)),
              (SELECT COUNT(*) FROM activities WHERE activity_id IS NOT NULL AND submission_id IN (SELECT submission_id FROM submissions))
              - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM activities WHERE activity_id IS NOT NULL
                                       AND submission_id IN (SELECT submission_id FROM submissions))) FROM activities
    UNION ALL SELECT 'invoices', COUNT(*), COUNT(*) FILTER (WHERE invoice_id IS NULL OR (job_id IS NOT NULL
              AND job_id NOT IN (SELECT job_id FROM job_orders WHERE job_id IS NOT NULL))), 0 FROM invoices
    UNION ALL SELECT 'forecasts', COUNT(*), COUNT(*) FILTER (WHERE forecast_id IS NULL), 0 FROM forecasts
    UNION ALL SELECT 'org_charts', COUNT(*), COUNT(*) FILTER (WHERE mapping_id IS NULL), 0 FROM org_charts
    UNION ALL SELECT 'candidates', COUNT(*), COUNT(*) FILTER (WHERE candidate_id IS NULL), 0 FROM candidates
    UNION ALL SELECT 'cost_lines', COUNT(*), COUNT(*) FILTER (WHERE source_file IS NULL), 0 FROM cost_lines
    UNION ALL SELECT 'sheet_cells', COUNT(*), COUNT(*) FILTER (WHERE file_path IS NULL), 0 FROM sheet_cells
)
SELECT table_name, r AS rows_read, q AS rows_quarantined, d AS duplicates_dropped, r - q - d AS rows_loaded FROM t
