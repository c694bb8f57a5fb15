WITH orders AS (
    SELECT DISTINCT site_id, maid, userid, "timestamp", custom, payload, event_at::DATE AS order_date,
        json_extract(payload, '/price')::VARCHAR AS price
    FROM {{annotated_logs}}
    WHERE logtype = 'purchase' AND site_id IS NOT NULL
),
priced AS (
    SELECT site_id, order_date,
        CASE WHEN json_type(payload, '/checkout/pay') = 'VARCHAR'
            THEN json_extract_string(payload, '/checkout/pay') END AS pay_method,
        CASE WHEN regexp_full_match(price, '\d{1,12}|\[\d{1,12}(,\d{1,12})*\]')
            THEN list_sum(TRY_CAST(regexp_extract_all(price, '\d+') AS BIGINT[])) END AS total
    FROM orders
)
SELECT site_id, order_date, pay_method, count(*) AS orders, count(total) AS priced_orders,
    coalesce(sum(total), 0)::BIGINT AS revenue
FROM priced
GROUP BY ALL
