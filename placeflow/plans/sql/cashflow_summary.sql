-- uses: cashflow_events
WITH s AS (
    SELECT source, COUNT(*) AS events,
           COALESCE(SUM(amount * probability / 100) FILTER (WHERE direction = 'inflow'), 0) AS inflow,
           COALESCE(SUM(amount * probability / 100) FILTER (WHERE direction = 'outflow'), 0) AS outflow
    FROM cashflow_events GROUP BY source
)
SELECT source, events, inflow, outflow, inflow - outflow AS net FROM s
UNION ALL
SELECT 'all', SUM(events), SUM(inflow), SUM(outflow), SUM(inflow) - SUM(outflow) FROM s
