SELECT substring(coalesce(userid, maid), 1, 100) AS USER_ID, siteseq AS SHOPPING_ID,
    strftime(event_at, '%Y-%m-%d') AS TRANSACTION_DATE, strftime(event_at, '%H:%M:%S') AS TRANSACTION_TIME,
    count(*) AS log_rows
FROM {{annotated_logs}}
WHERE logtype = 'login' AND site_id IN {{listed_sites}}
GROUP BY ALL
