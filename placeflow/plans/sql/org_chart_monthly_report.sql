-- uses: current_chart_nodes
-- Snapshots of July 2026 (charts added before 1 August) and June 2026 (before 1 July), compared.
WITH q AS (
    SELECT 'cur' AS snap, organization_id, MAX(mapping_id) AS last_mapping, COUNT(*) AS total_nodes,
           COUNT(*) FILTER (WHERE category IN ('template', 'symbols')) AS lq, COUNT(*) FILTER (WHERE category = 'descriptive') AS dq
    FROM current_chart_nodes WHERE date_added < TIMESTAMP '2026-08-01' GROUP BY organization_id
    UNION ALL
    SELECT 'prev', organization_id, MAX(mapping_id), COUNT(*), COUNT(*) FILTER (WHERE category IN ('template', 'symbols')),
           COUNT(*) FILTER (WHERE category = 'descriptive')
    FROM current_chart_nodes WHERE date_added < TIMESTAMP '2026-07-01' GROUP BY organization_id
), s AS (
    SELECT q.*, o.org_name, CAST(greatest(0, 100 - 5 * lq - 2 * dq) AS INTEGER) AS score
    FROM q JOIN org_charts o ON o.mapping_id = q.last_mapping
), c AS (SELECT * FROM s WHERE snap = 'cur'), p AS (SELECT * FROM s WHERE snap = 'prev')
SELECT COALESCE(c.organization_id, p.organization_id) AS organization_id, COALESCE(c.org_name, p.org_name) AS org_name,
       c.total_nodes, c.score AS quality_score, c.total_nodes - p.total_nodes AS node_delta,
       CAST(c.score - p.score AS INTEGER) AS score_delta,
       CASE WHEN (SELECT COUNT(*) FROM p) = 0 THEN 'baseline' WHEN p.organization_id IS NULL THEN 'new'
            WHEN c.organization_id IS NULL THEN 'deleted' WHEN c.total_nodes - p.total_nodes > 5 THEN 'nodes_up'
            WHEN c.total_nodes - p.total_nodes < -5 THEN 'nodes_down' WHEN c.score - p.score > 5 THEN 'score_up'
            WHEN c.score - p.score < -5 THEN 'score_down' ELSE 'stable' END AS change
FROM c FULL OUTER JOIN p ON p.organization_id = c.organization_id
