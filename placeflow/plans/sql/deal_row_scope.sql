-- uses: deal_ledger
SELECT deal_id, user_id, fee_amount FROM deal_ledger WHERE user_id = 1
