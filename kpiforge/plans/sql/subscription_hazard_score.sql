SELECT customer_id,
       least(0.20, greatest(0.005, 0.028 + 0.035 * coalesce(avg_logins_per_month < 3, false)::INT
                                  + 0.03 * coalesce(nps_score < 0, false)::INT
                                  + 0.02 * coalesce(support_tickets_opened >= 3, false)::INT
                                  - 0.018 * coalesce(plan = 'Enterprise', false)::INT
                                  - 0.012 * coalesce(acquisition_channel = 'Sales-led', false)::INT)) AS hazard
FROM plan_subscriptions
