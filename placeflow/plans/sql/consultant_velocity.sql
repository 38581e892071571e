-- uses: consultant_velocity_rows
SELECT user_id, positions, offers, deals, active, avg_offer_cycle, avg_payment_cycle, deals_per_month, revenue_per_month,
       mc_per_month, 0.4 * cycle_score + 0.4 * least(100, 20 * deals_per_month) + 0.2 * least(100, 1.25 * use) AS velocity_score
FROM consultant_velocity_rows
