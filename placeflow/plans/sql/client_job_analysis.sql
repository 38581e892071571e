WITH j AS (
    SELECT * FROM job_orders
    WHERE COALESCE(is_deleted, 0) <> 1 AND CAST(date_added AS DATE) BETWEEN DATE '2026-01-02' AND DATE '2026-07-01'
      AND client_id IS NOT NULL
)
SELECT j.client_id, c.name AS client_name, COUNT(*) AS jobs, COUNT(*) FILTER (WHERE job_status = 'Live') AS live_jobs,
       CAST(COALESCE(SUM(total_count), 0) AS BIGINT) AS headcount,
       COALESCE(list_sort(list_distinct(list(added_by_id) FILTER (WHERE added_by_id IS NOT NULL))), []) AS owners
FROM j LEFT JOIN companies c ON c.client_id = j.client_id GROUP BY j.client_id, c.name
