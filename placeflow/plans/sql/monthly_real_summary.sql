-- uses: cost_lines_typed
WITH costs AS (
    SELECT strftime(booked_on, '%Y-%m') AS month,
           SUM(CASE WHEN cost_type = 'salary' THEN amount ELSE 0 END) AS salary_cost,
           SUM(CASE WHEN cost_type = 'reimbursement' THEN amount ELSE 0 END) AS reimbursement_cost,
           SUM(CASE WHEN cost_type = 'fixed' THEN amount ELSE 0 END) AS fixed_cost,
           SUM(CASE WHEN COALESCE(category, '') LIKE '%递延%' OR COALESCE(description, '') LIKE '%递延%'
                         OR lower(COALESCE(category, '')) LIKE '%deferred%' OR lower(COALESCE(description, '')) LIKE '%deferred%'
                    THEN amount ELSE 0 END) AS deferred_bonus
    FROM cost_lines_typed WHERE booked_on IS NOT NULL GROUP BY 1
), cash AS (
    SELECT strftime(payment_received_date, '%Y-%m') AS month, SUM(COALESCE(payment_received, 0)) AS cash_in
    FROM invoices WHERE payment_received_date IS NOT NULL GROUP BY 1
), j AS (
    SELECT COALESCE(c.month, k.month) AS month, COALESCE(k.cash_in, 0) AS cash_in, COALESCE(c.salary_cost, 0) AS s,
           COALESCE(c.reimbursement_cost, 0) AS r, COALESCE(c.fixed_cost, 0) AS f, COALESCE(c.deferred_bonus, 0) AS d
    FROM costs c FULL OUTER JOIN cash k ON k.month = c.month
)
SELECT month, CAST(cash_in AS DECIMAL(38,2)) AS cash_in, CAST(s AS DECIMAL(38,2)) AS salary_cost,
       CAST(r AS DECIMAL(38,2)) AS reimbursement_cost, CAST(f AS DECIMAL(38,2)) AS fixed_cost,
       CAST(d AS DECIMAL(38,2)) AS deferred_bonus, CAST(s + r + f AS DECIMAL(38,2)) AS total_cost,
       CAST(cash_in - (s + r + f) AS DECIMAL(38,2)) AS profit, CAST(cash_in - (s + r + f) + d AS DECIMAL(38,2)) AS profit_before_deferred
FROM j
