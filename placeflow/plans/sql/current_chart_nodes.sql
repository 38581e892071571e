-- Nodes of current charts with the chart's date_added: a recursive walk, pre-order number from the sorted index paths.
WITH RECURSIVE ok AS (
    SELECT mapping_id, organization_id, date_added, CAST(content AS JSON) AS j FROM org_charts
    WHERE is_current = 1 AND is_deleted = 0 AND content IS NOT NULL AND json_valid(content)
      AND json_type(CAST(content AS JSON)) = 'OBJECT'
), rr AS (
    SELECT mapping_id, organization_id, date_added,
           list_filter(CASE WHEN json_type(j -> 'roots') = 'ARRAY' THEN CAST(j -> 'roots' AS JSON[]) ELSE [] END,
                       lambda x: json_type(x) = 'OBJECT') AS roots
    FROM ok
), nodes AS (
    SELECT mapping_id, organization_id, date_added, UNNEST(roots) AS node, UNNEST(generate_series(1, len(roots))) AS i,
           [] :: INTEGER[] AS parent, 0 AS depth FROM rr
    UNION ALL
    SELECT mapping_id, organization_id, date_added, UNNEST(kids), UNNEST(generate_series(1, len(kids))), path, depth + 1
    FROM (SELECT *, list_append(parent, CAST(i AS INTEGER)) AS path,
                 list_filter(CASE WHEN json_type(node -> 'children') = 'ARRAY' THEN CAST(node -> 'children' AS JSON[])
                             ELSE [] END, lambda x: json_type(x) = 'OBJECT') AS kids FROM nodes) WHERE len(kids) > 0
), numbered AS (
    SELECT mapping_id, organization_id, date_added, depth,
           CAST(row_number() OVER (PARTITION BY mapping_id ORDER BY list_append(parent, CAST(i AS INTEGER))) AS INTEGER) AS node_no,
           CASE WHEN json_type(node -> 'text') = 'VARCHAR' THEN trim(node ->> 'text') ELSE '' END AS text,
           CASE WHEN json_type(node -> 'note') = 'VARCHAR' THEN trim(node ->> 'note') ELSE '' END AS note
    FROM nodes
)
SELECT mapping_id, node_no, organization_id, date_added, depth, text, note,
       CASE WHEN length(text) < 2 THEN 'empty'
            WHEN lower(text) IN ('subtopic', 'topic', 'children', 'root', 'mindmap', 'untitled') THEN 'template'
            WHEN NOT regexp_matches(text, '[\p{L}_]') THEN 'symbols'
            WHEN regexp_matches(text, '^[A-Z]{2,6}$') THEN 'abbreviation'
            WHEN regexp_matches(text, '部|组|中心|委员会|事业部|研究院|实验室|科室|办公室') AND length(text) < 20 THEN 'department'
            WHEN length(text) > 40 THEN 'descriptive'
            WHEN regexp_matches(text, '^[A-Za-z\s]+$') AND length(text) > 10
                 AND regexp_matches(lower(text), 'manager|director|head|lead|specialist|president') THEN 'english_title'
            WHEN regexp_matches(text, '\d+\s*[+\-]?\s*(员工|人|团队)') THEN 'team_size'
            WHEN length(regexp_replace(text, '[\x00-\x7F]', '', 'g')) > 0 THEN
                 CASE WHEN length(regexp_replace(text, '[\x00-\x7F]', '', 'g')) <= 8 THEN 'person_mixed' ELSE 'job_description' END
            WHEN regexp_matches(text, '[A-Za-z]{2}') THEN
                 CASE WHEN len(string_split_regex(text, '\s+')) BETWEEN 1 AND 4 THEN 'person_english' ELSE 'english_description' END
            ELSE 'other' END AS category
FROM numbered WHERE text <> '' OR note <> ''
