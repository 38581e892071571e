-- uses: positions
SELECT deal_id, created_date, cycle_days, to_offer_days, to_payment_days, current_stage FROM positions
