-- The true numbers that the user sketches estimate.
SELECT shopping_id, coalesce(strftime(event_date, '%Y-%m'), 'all') AS period, count(DISTINCT user_id) AS users
FROM {{timed_activity}}
WHERE user_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY shopping_id, ROLLUP (strftime(event_date, '%Y-%m'))
