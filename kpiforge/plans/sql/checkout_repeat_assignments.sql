SELECT user_id, count(*) AS rows, count(DISTINCT arm) AS arms,
       count(DISTINCT (user_id, arm, converted, device, session_duration_sec, assigned_at)) = 1 AS identical
FROM checkout_trial GROUP BY user_id HAVING count(*) > 1
