-- uses: cashflow_calendar_daily
WITH b AS (SELECT arg_max(expected_balance, day) AS base_balance FROM cashflow_calendar_daily),
g AS (SELECT c.change, s.salary, e.effective_day FROM (VALUES (-2), (-1), (1), (2), (3)) c(change),
      (VALUES (15000), (20000), (30000)) s(salary), (VALUES (0), (30), (60)) e(effective_day))
SELECT CAST(change AS INTEGER) AS change, CAST(salary AS INTEGER) AS salary, CAST(effective_day AS INTEGER) AS effective_day,
       base_balance, change * salary * 3.0 * greatest(0, 180 - effective_day) / 30 AS extra_cost,
       base_balance - change * salary * 3.0 * greatest(0, 180 - effective_day) / 30 AS balance
FROM g, b
