WITH events AS {{journey_events}}
SELECT carts.shopping_id, carts.user_id, carts.item_code, carts.event_at AS carted_at,
    min(bought.event_at) AS bought_later_at
FROM events AS carts
LEFT JOIN events AS bought
    ON bought.shopping_id = carts.shopping_id AND bought.user_id = carts.user_id
    AND bought.item_code = carts.item_code AND bought.log_type = 'purchase' AND bought.event_at >= carts.event_at
WHERE carts.log_type = 'cart' AND carts.event_at <= (SELECT max(event_at) - INTERVAL 1 DAY FROM events)
GROUP BY ALL
HAVING bought_later_at IS NULL OR date_diff('second', carted_at, bought_later_at) > 86400
