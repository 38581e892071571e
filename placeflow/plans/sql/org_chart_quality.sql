-- uses: org_chart_nodes
WITH a AS (
    SELECT organization_id, MAX(mapping_id) AS last_mapping, COUNT(*) AS total_nodes,
           COUNT(*) FILTER (WHERE category IN ('person_mixed', 'person_english')) AS person_nodes,
           COUNT(*) FILTER (WHERE category IN ('template', 'symbols')) AS low_quality_nodes,
           COUNT(*) FILTER (WHERE category = 'descriptive') AS desc_nodes
    FROM org_chart_nodes GROUP BY organization_id
)
SELECT a.organization_id, o.org_name, o.client_id, o.client_name, o.added_by_id, total_nodes, person_nodes,
       low_quality_nodes, desc_nodes, CAST(greatest(0, 100 - 5 * low_quality_nodes - 2 * desc_nodes) AS INTEGER) AS quality_score,
       greatest(0, 100 - 5 * low_quality_nodes - 2 * desc_nodes) < 60 AS needs_fix
FROM a JOIN org_charts o ON o.mapping_id = a.last_mapping
