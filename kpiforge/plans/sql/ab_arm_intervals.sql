WITH a AS (SELECT arm, count(*) AS n, avg(converted) AS rate FROM checkout_trial
           WHERE arm IN ('control', 'treatment') GROUP BY arm)
SELECT arm, n, rate, 1.96 * sqrt(rate * (1 - rate) / n) AS margin,
       rate - 1.96 * sqrt(rate * (1 - rate) / n) AS low, rate + 1.96 * sqrt(rate * (1 - rate) / n) AS high
FROM a
