-- uses: chart_shape
WITH s AS (SELECT c.*, o.client_id, o.added_by_id, o.last_update FROM chart_shape c JOIN org_charts o ON o.mapping_id = c.mapping_id)
SELECT 'client' AS dimension, client_id AS key_id, COUNT(*) AS charts, SUM(node_count) AS nodes, AVG(max_depth) AS avg_depth,
       MAX(last_update) AS last_update FROM s GROUP BY client_id
UNION ALL
SELECT 'author', added_by_id, COUNT(*), SUM(node_count), AVG(max_depth), MAX(last_update) FROM s GROUP BY added_by_id
