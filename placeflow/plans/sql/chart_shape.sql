-- Shape of every chart whose content parses as JSON: walk the tree with a recursive query.
WITH RECURSIVE ok AS (
    SELECT mapping_id, organization_id, CAST(content AS JSON) AS j FROM org_charts
    WHERE content IS NOT NULL AND json_valid(content)
), rr AS (
    SELECT mapping_id, organization_id,
           list_filter(CASE WHEN json_type(j -> 'roots') = 'ARRAY' THEN CAST(j -> 'roots' AS JSON[]) ELSE [] END,
                       lambda x: json_type(x) = 'OBJECT') AS roots
    FROM ok
), nodes AS (
    SELECT mapping_id, UNNEST(roots) AS node, 1 AS depth FROM rr
    UNION ALL
    SELECT mapping_id, UNNEST(list_filter(CAST(node -> 'children' AS JSON[]), lambda x: json_type(x) = 'OBJECT')), depth + 1
    FROM nodes WHERE json_type(node -> 'children') = 'ARRAY'
), agg AS (SELECT mapping_id, COUNT(*) AS n, MAX(depth) AS d FROM nodes GROUP BY mapping_id)
SELECT rr.mapping_id, rr.organization_id, CAST(COALESCE(agg.n, 0) AS INTEGER) AS node_count,
       CAST(COALESCE(agg.d, 0) AS INTEGER) AS max_depth, CAST(len(rr.roots) AS INTEGER) AS root_count,
       list_transform(rr.roots[1:3], lambda x: CASE WHEN json_type(x -> 'text') = 'VARCHAR' THEN trim(x ->> 'text') ELSE '' END)
           AS first_roots
FROM rr LEFT JOIN agg ON agg.mapping_id = rr.mapping_id
