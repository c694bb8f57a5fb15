SELECT maid, siteseq, userid,
    strftime(event_at, '%Y-%m-%d') AS transaction_date, strftime(event_at, '%H:%M:%S') AS transaction_time,
    logtype, productCode, productName
FROM {{product_mentions}}
