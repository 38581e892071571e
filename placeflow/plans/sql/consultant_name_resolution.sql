WITH names AS (SELECT DISTINCT trim(consultant) AS name FROM cost_lines WHERE trim(consultant) <> ''),
n AS (SELECT name, lower(regexp_replace(trim(name), '\s+', ' ', 'g')) AS nk FROM names),
r AS (
    SELECT user_id, status, lower(regexp_replace(trim(english_name), '\s+', ' ', 'g')) AS en,
           lower(regexp_replace(trim(chinese_name), '\s+', ' ', 'g')) AS cn,
           lower(regexp_replace(trim(COALESCE(english_name, '') || ' ' || COALESCE(chinese_name, '')), '\s+', ' ', 'g')) AS both_
    FROM recruiters
), keys AS (
    SELECT DISTINCT user_id, k AS key FROM (SELECT user_id, en AS k FROM r UNION ALL SELECT user_id, cn FROM r
                                            UNION ALL SELECT user_id, both_ FROM r) WHERE k IS NOT NULL AND k <> ''
), c AS (
    SELECT n.name, k.user_id, 1 AS tier, length(k.key) AS klen FROM n JOIN keys k ON n.nk = k.key
    UNION ALL
    SELECT n.name, k.user_id, 2, length(k.key) FROM n JOIN keys k
        ON (length(k.key) >= 2 AND contains(n.nk, k.key)) OR contains(k.key, n.nk)
    UNION ALL
    SELECT n.name, r.user_id, 3, length(r.en) FROM n JOIN r
        ON len(list_distinct(string_split(n.nk, ' '))) >= 2
       AND list_sort(list_distinct(string_split(n.nk, ' '))) = list_sort(list_distinct(string_split(r.en, ' ')))
), b AS (SELECT name, arg_min(user_id, (tier, -klen, user_id)) AS user_id, MIN(tier) AS tier FROM c GROUP BY name)
SELECT n.name, b.user_id, CAST(COALESCE(b.tier, 0) AS INTEGER) AS match_tier,
       CASE WHEN b.user_id IS NULL THEN NULL WHEN lower(trim(r.status)) = 'active' THEN 'active' ELSE 'left' END AS status_group
FROM n LEFT JOIN b ON b.name = n.name LEFT JOIN r ON r.user_id = b.user_id
