-- uses: org_chart_nodes, org_chart_quality
WITH n AS (SELECT COUNT(*) AS all_nodes FROM org_chart_nodes),
q AS (SELECT COUNT(*) AS orgs, SUM(total_nodes) AS nodes, SUM(person_nodes) AS person_nodes,
             SUM(low_quality_nodes) AS low_quality_nodes, SUM(desc_nodes) AS desc_nodes,
             COUNT(*) FILTER (WHERE needs_fix) AS need_fix, AVG(quality_score) AS avg_score FROM org_chart_quality),
rows AS (
    SELECT 'category' AS measure, category AS value, COUNT(*) AS count, COUNT(*) * 100.0 / MAX(n.all_nodes) AS share_pct
    FROM org_chart_nodes, n GROUP BY category
    UNION ALL SELECT 'total', 'organizations', orgs, NULL FROM q
    UNION ALL SELECT 'total', 'nodes', COALESCE(nodes, 0), COALESCE(nodes, 0) * 100.0 / all_nodes FROM q, n
    UNION ALL SELECT 'total', 'person_nodes', COALESCE(person_nodes, 0), COALESCE(person_nodes, 0) * 100.0 / all_nodes FROM q, n
    UNION ALL SELECT 'total', 'low_quality_nodes', COALESCE(low_quality_nodes, 0), COALESCE(low_quality_nodes, 0) * 100.0 / all_nodes FROM q, n
    UNION ALL SELECT 'total', 'desc_nodes', COALESCE(desc_nodes, 0), COALESCE(desc_nodes, 0) * 100.0 / all_nodes FROM q, n
    UNION ALL SELECT 'total', 'need_fix', need_fix, need_fix * 100.0 / orgs FROM q
)
SELECT measure, value, count, share_pct, (SELECT avg_score FROM q) AS avg_score FROM rows
