-- Team name trimmed (unassigned when missing) and the category that its words tell.
SELECT user_id, team_id, COALESCE(NULLIF(trim(team_name), ''), 'unassigned') AS team,
       CASE WHEN regexp_matches(lower(team_name), 'r&d|\bresearch\b|研发|研究') THEN 'R&D'
            WHEN regexp_matches(lower(team_name), '\b(commercial|sales|marketing)\b|销售|市场') THEN 'Commercial'
            ELSE 'Other' END AS team_category
FROM recruiters
