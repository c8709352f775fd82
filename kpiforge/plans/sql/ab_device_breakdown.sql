SELECT device, arm, count(*) AS users, avg(converted) AS conversion_rate FROM checkout_trial GROUP BY device, arm
