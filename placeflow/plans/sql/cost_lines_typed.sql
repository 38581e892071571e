-- Latest landing of each cost file, typed and filtered, with its working columns.
WITH latest AS (SELECT source_file, MAX(imported_at) AS at FROM cost_lines GROUP BY source_file),
rows AS (
    SELECT c.*, COALESCE(c.amount, COALESCE(c.base_salary, 0) + COALESCE(c.social_insurance, 0)
             + COALESCE(c.housing_fund, 0) + COALESCE(c.bonus, 0) + COALESCE(c.allowance, 0)) AS amt,
           lower(COALESCE(c.category, '')) AS lc
    FROM cost_lines c JOIN latest l ON l.source_file = c.source_file AND l.at = c.imported_at
)
SELECT source_file, row_no, imported_at, booked_on,
       CASE WHEN regexp_matches(lc, '工资|社保|公积金|奖金|提成|补贴|津贴|薪酬|salary|social|housing|bonus') THEN 'salary'
            WHEN regexp_matches(lc, '差旅|招待|餐饮|交通|滴滴|打车|加油|停车|过路费|渠道|广告|推广|reimburse|travel|entertainment|transport') THEN 'reimbursement'
            ELSE 'fixed' END AS cost_type,
       category, sub_category, trim(consultant) AS consultant, department, position_ref, client_name, description,
       CAST(amt AS DECIMAL(18,2)) AS amount
FROM rows
WHERE amt IS NOT NULL AND amt > 0 AND NOT (COALESCE(trim(category), '') = '' AND amt > 100000)
