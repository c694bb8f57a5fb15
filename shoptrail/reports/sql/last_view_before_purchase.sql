WITH events AS {{journey_events}}
SELECT bought.shopping_id, bought.user_id, bought.item_code, bought.event_at AS bought_at,
    count(seen.event_at) AS prior_views, max(seen.event_at) AS last_view_at,
    min(date_diff('second', seen.event_at, bought.event_at)) AS seconds_to_buy
FROM events AS bought
LEFT JOIN events AS seen
    ON seen.shopping_id = bought.shopping_id AND seen.user_id = bought.user_id AND seen.item_code = bought.item_code
    AND seen.log_type = 'view' AND date_diff('second', seen.event_at, bought.event_at) BETWEEN 0 AND 604800
WHERE bought.log_type = 'purchase'
GROUP BY ALL
