-- uses: deal_ledger, historical_payment_cycle
WITH kw AS (SELECT DISTINCT trim(name) AS keyword FROM companies WHERE trim(name) <> ''),
d AS (SELECT d.fee_amount, lower(c.name) AS lname FROM deal_ledger d JOIN companies c ON c.client_id = d.client_id
      WHERE d.collected = 0 AND d.fee_amount > 0),
h AS (SELECT kw.keyword, COUNT(d.fee_amount) AS offers, COALESCE(SUM(d.fee_amount), 0) AS value
      FROM kw LEFT JOIN d ON contains(d.lname, lower(kw.keyword)) GROUP BY kw.keyword),
n AS (SELECT * FROM (VALUES (30), (60), (90), (120)) v(new_days))
SELECT keyword, CAST(new_days AS INTEGER) AS new_days, offers, CAST(value AS DECIMAL(38,2)) AS value,
       CAST(new_days - (SELECT cycle_days FROM historical_payment_cycle) AS INTEGER) AS extra_days,
       new_days - (SELECT cycle_days FROM historical_payment_cycle) > 30 AS caution
FROM h, n
