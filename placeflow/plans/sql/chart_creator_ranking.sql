-- uses: org_chart_quality
WITH p AS (
    SELECT added_by_id, COUNT(*) AS charts, AVG(quality_score) AS avg_score, CAST(MIN(quality_score) AS INTEGER) AS min_score,
           COUNT(*) FILTER (WHERE needs_fix) AS low_quality_charts
    FROM org_chart_quality GROUP BY added_by_id
)
SELECT p.added_by_id, CASE WHEN r.user_id IS NULL THEN NULL
                           ELSE trim(COALESCE(r.english_name, '') || ' ' || COALESCE(r.chinese_name, '')) END AS creator,
       charts, avg_score, min_score, low_quality_charts,
       CAST(row_number() OVER (ORDER BY p.added_by_id IS NULL, avg_score DESC, p.added_by_id) AS INTEGER) AS rank
FROM p LEFT JOIN recruiters r ON r.user_id = p.added_by_id
