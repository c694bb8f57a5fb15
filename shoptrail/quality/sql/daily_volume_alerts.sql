WITH daily AS (
    SELECT shopping_id, event_date, count(*) AS loaded FROM {{timed_activity}} WHERE event_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS activity_date FROM daily
)
SELECT shopping_id, activity_date,
    coalesce(sum(loaded) FILTER (event_date = activity_date), 0)::BIGINT AS day_rows,
    coalesce(sum(loaded) FILTER (event_date < activity_date), 0)::BIGINT AS prior_rows,
    CASE WHEN prior_rows < 70 THEN NULL
        WHEN 7 * day_rows >= prior_rows THEN 'surge'
        WHEN 70 * day_rows <= prior_rows THEN 'drop'
        ELSE 'normal' END AS alert
FROM calendar JOIN daily ON event_date BETWEEN activity_date - 14 AND activity_date
GROUP BY shopping_id, activity_date
