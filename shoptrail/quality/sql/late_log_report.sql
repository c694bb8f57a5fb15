SELECT yyyymm, event_at::DATE AS event_date,
    CASE sign(year(event_at) * 100 + month(event_at) - yyyymm)
        WHEN -1 THEN 'late' WHEN 0 THEN 'on_time' WHEN 1 THEN 'early' ELSE 'unreadable' END AS arrival,
    count(*) AS log_rows, count(DISTINCT siteseq) AS sites
FROM {{annotated_logs}}
GROUP BY ALL
