SELECT maid, siteseq, "timestamp",
    regexp_replace("timestamp", '(\d+-\d+-\d+T\d+:\d+:\d+)Z', '\1.000Z', 'g') AS normalized,
    strftime(event_at, '%Y-%m-%d') AS transaction_date,
    strftime(event_at, '%H:%M:%S') AS transaction_time
FROM {{annotated_logs}}
