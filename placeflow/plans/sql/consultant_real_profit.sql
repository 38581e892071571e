-- uses: collection_by_consultant, consultant_name_resolution, cost_lines_typed
WITH own AS (
    SELECT m.user_id, SUM(CASE WHEN l.cost_type = 'salary' THEN l.amount ELSE 0 END) AS salary_cost,
           SUM(CASE WHEN l.cost_type = 'reimbursement' THEN l.amount ELSE 0 END) AS reimbursement_cost
    FROM cost_lines_typed l JOIN consultant_name_resolution m ON m.name = l.consultant AND m.user_id IS NOT NULL
    WHERE l.booked_on >= DATE '2026-01-01' AND l.cost_type IN ('salary', 'reimbursement') GROUP BY m.user_id
), j AS (
    SELECT COALESCE(c.user_id, o.user_id) AS user_id, COALESCE(c.total_received, 0) AS collected,
           CAST(COALESCE(o.salary_cost, 0) AS DECIMAL(38,2)) AS salary_cost,
           CAST(COALESCE(o.reimbursement_cost, 0) AS DECIMAL(38,2)) AS reimbursement_cost
    FROM collection_by_consultant c FULL OUTER JOIN own o ON o.user_id = c.user_id
)
SELECT user_id, collected, salary_cost, reimbursement_cost,
       collected - CAST(salary_cost AS DOUBLE) - CAST(reimbursement_cost AS DOUBLE) AS profit,
       CASE WHEN collected = 0 OR collected - CAST(salary_cost AS DOUBLE) - CAST(reimbursement_cost AS DOUBLE) < 0 THEN NULL
            ELSE (collected - CAST(salary_cost AS DOUBLE) - CAST(reimbursement_cost AS DOUBLE)) / collected * 100 END AS margin_pct
FROM j WHERE collected > 0 OR salary_cost + reimbursement_cost > 0
