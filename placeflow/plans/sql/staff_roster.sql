WITH keys AS (
    SELECT user_id FROM invoices WHERE user_id IS NOT NULL
    UNION SELECT UNNEST(list_transform(splits, lambda x: x.user_id)) FROM invoices
), r AS (
    SELECT user_id, lower(trim(status)) = 'active' AS active,
           NULLIF(concat_ws(' ', NULLIF(trim(english_name), ''), NULLIF(trim(chinese_name), '')), '') AS display_name
    FROM recruiters
)
SELECT user_id, display_name, CASE WHEN COALESCE(active, false) THEN 'active' ELSE 'invoice' END AS in_roster_because
FROM r WHERE COALESCE(active, false) OR user_id IN (SELECT user_id FROM keys WHERE user_id IS NOT NULL)
