-- uses: cost_lines_typed
WITH l AS (SELECT * FROM cost_lines_typed WHERE booked_on IS NOT NULL),
a AS (
    SELECT CAST(COALESCE(SUM(amount) FILTER (WHERE cost_type = 'salary'), 0) AS DOUBLE) AS s,
           CAST(COALESCE(SUM(amount) FILTER (WHERE cost_type <> 'salary'), 0) AS DOUBLE) AS o,
           greatest(COUNT(DISTINCT strftime(booked_on, '%Y-%m')) FILTER (WHERE cost_type = 'salary'), 1) AS sm,
           greatest(COUNT(DISTINCT strftime(booked_on, '%Y-%m')) FILTER (WHERE cost_type <> 'salary'), 1) AS om
    FROM l
), r AS (SELECT COALESCE(SUM(COALESCE(CAST(base_salary AS DOUBLE), 15000) * 3), 0) AS assumed FROM recruiters
         WHERE lower(trim(status)) = 'active'),
x AS (SELECT assumed, CAST(sm AS INTEGER) AS salary_months, CAST(om AS INTEGER) AS expense_months, s / sm AS avg_salary,
             o / om AS avg_expense, s / sm + o / om AS avg_total FROM a, r)
SELECT *, CASE WHEN assumed = 0 THEN 0 ELSE avg_total / assumed * 100 END AS coverage_pct,
       CASE WHEN (CASE WHEN assumed = 0 THEN 0 ELSE avg_total / assumed * 100 END) < 220 THEN 'below'
            WHEN (CASE WHEN assumed = 0 THEN 0 ELSE avg_total / assumed * 100 END) <= 280 THEN 'matched' ELSE 'above' END AS band
FROM x
