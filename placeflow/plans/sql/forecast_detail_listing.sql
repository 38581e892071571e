-- uses: forecast_values
SELECT forecast_id, added_by_id AS user_id, last_stage AS stage, fee, probability, fee * probability / 100 AS weighted,
       CAST(row_number() OVER (ORDER BY fee * probability / 100 DESC, forecast_id) AS INTEGER) AS rank,
       SUM(fee) OVER () AS total_fee, SUM(fee * probability / 100) OVER () AS total_weighted
FROM forecast_values
