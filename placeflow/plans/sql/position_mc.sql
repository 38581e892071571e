-- uses: positions
SELECT deal_id, user_id, client_id, collected, direct_cost, mc, mc_per_day, is_profitable FROM positions
