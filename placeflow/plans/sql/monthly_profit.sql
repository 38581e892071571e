-- uses: deal_ledger, cost_lines_typed
WITH d AS (SELECT strftime(deal_date, '%Y-%m') AS month, SUM(collected) AS collected FROM deal_ledger
           WHERE deal_date IS NOT NULL GROUP BY 1),
c AS (SELECT strftime(booked_on, '%Y-%m') AS month, SUM(amount) AS expense FROM cost_lines_typed
      WHERE booked_on IS NOT NULL GROUP BY 1)
SELECT COALESCE(d.month, c.month) AS month, CAST(COALESCE(collected, 0) AS DECIMAL(38,2)) AS collected,
       CAST(COALESCE(expense, 0) AS DECIMAL(38,2)) AS expense,
       CAST(COALESCE(collected, 0) - COALESCE(expense, 0) AS DECIMAL(38,2)) AS profit
FROM d FULL OUTER JOIN c ON c.month = d.month
