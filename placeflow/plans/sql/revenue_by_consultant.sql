-- uses: deal_ledger
WITH per AS (
    SELECT user_id, COUNT(*) AS deals, SUM(fee_amount) AS total_fee, SUM(collected) AS total_collected
    FROM deal_ledger GROUP BY user_id
)
SELECT per.user_id,
       CASE WHEN r.user_id IS NULL OR trim(COALESCE(r.english_name, '') || ' ' || COALESCE(r.chinese_name, '')) = ''
            THEN 'unknown'
            ELSE trim(COALESCE(r.english_name, '') || ' ' || COALESCE(r.chinese_name, '')) END AS consultant,
       deals, CAST(total_fee AS DECIMAL(38,2)) AS total_fee, CAST(total_fee AS DOUBLE) / deals AS avg_fee,
       CAST(total_collected AS DECIMAL(38,2)) AS total_collected,
       CAST(row_number() OVER (ORDER BY total_fee DESC, per.user_id ASC NULLS LAST) AS INTEGER) AS fee_rank
FROM per LEFT JOIN recruiters r ON r.user_id = per.user_id
