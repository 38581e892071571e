-- uses: consultant_project_stats
WITH s AS (
    SELECT user_id,
           CASE WHEN monthly_jobs >= 8 THEN 25 WHEN monthly_jobs >= 5 THEN 20 WHEN monthly_jobs >= 3 THEN 15
                WHEN monthly_jobs >= 1 THEN 10 ELSE CAST(trunc(5 * monthly_jobs) AS INTEGER) END
         + CASE WHEN live_rate >= 70 THEN 20 WHEN live_rate >= 50 THEN 15 WHEN live_rate >= 30 THEN 10
                ELSE CAST(trunc(live_rate / 4) AS INTEGER) END
         + CASE WHEN clients >= 12 THEN 20 WHEN clients >= 8 THEN 16 WHEN clients >= 5 THEN 12 WHEN clients >= 2 THEN 6
                ELSE CAST(2 * clients AS INTEGER) END
         + CASE WHEN offer_revenue / 12 >= 150000 THEN 25 WHEN offer_revenue / 12 >= 80000 THEN 20
                WHEN offer_revenue / 12 >= 40000 THEN 15 WHEN offer_revenue / 12 >= 20000 THEN 10
                WHEN offer_revenue = 0 THEN 0 ELSE greatest(2, CAST(trunc(offer_revenue / 12 / 2000) AS INTEGER)) END AS workload,
           CASE WHEN repeat_rate >= 50 THEN 50 WHEN repeat_rate >= 30 THEN 40 WHEN repeat_rate >= 15 THEN 30
                WHEN repeat_rate >= 5 THEN 15 WHEN repeat_rate = 0 THEN 0 ELSE greatest(3, CAST(trunc(2 * repeat_rate) AS INTEGER)) END
         + CASE WHEN new_clients >= 8 THEN 50 WHEN new_clients >= 5 THEN 40 WHEN new_clients >= 3 THEN 30
                ELSE CAST(8 * new_clients AS INTEGER) END AS client_care
    FROM consultant_project_stats
)
SELECT user_id, CAST(workload AS INTEGER) AS workload, CAST(client_care AS INTEGER) AS client_care,
       CASE WHEN workload >= 70 THEN 'high' WHEN workload >= 40 THEN 'medium' ELSE 'low' END AS tier
FROM s
