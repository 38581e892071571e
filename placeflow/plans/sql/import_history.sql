WITH l AS (
    SELECT file_path AS path, imported_at, CASE WHEN file_path LIKE '%/okr/%' THEN 'okr'
           WHEN file_path LIKE '%/finance/%' THEN 'statement' ELSE 'other' END AS dataset, COUNT(*) AS rows
    FROM sheet_cells GROUP BY file_path, imported_at
    UNION ALL
    SELECT source_file, imported_at, CASE WHEN source_file LIKE '%工资%' THEN 'payroll'
           WHEN source_file LIKE '%报销%' THEN 'reimbursement' ELSE 'cost' END, COUNT(*)
    FROM cost_lines GROUP BY source_file, imported_at
)
SELECT path, imported_at, dataset, rows, imported_at = MAX(imported_at) OVER (PARTITION BY path) AS is_latest FROM l
