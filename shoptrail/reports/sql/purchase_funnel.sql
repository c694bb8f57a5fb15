WITH viewed AS (
    SELECT *, min(event_at) FILTER (log_type = 'view') OVER (PARTITION BY shopping_id, user_id, item_code) AS first_view
    FROM {{journey_events}}
),
journeys AS (
    SELECT shopping_id, min(event_at) FILTER (log_type = 'cart') AS first_cart,
        max(event_at) FILTER (log_type = 'purchase') AS last_purchase
    FROM viewed
    WHERE event_at >= first_view
    GROUP BY shopping_id, user_id, item_code
)
SELECT shopping_id, count(*) AS viewed, count(first_cart) AS carted,
    count(*) FILTER (last_purchase >= first_cart) AS bought,
    carted / viewed AS cart_rate, bought / nullif(carted, 0) AS buy_rate
FROM journeys
GROUP BY shopping_id
