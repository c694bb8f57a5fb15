WITH records AS (
    SELECT info.siteseq AS siteseq, count(*) AS copies, count(DISTINCT yyyymm) AS months
    FROM shop_logs
    GROUP BY maid, info.siteseq, userid, custid, "timestamp", logtype, custom
)
SELECT siteseq, sum(copies)::BIGINT AS log_rows, count(*) AS records,
    count(*) FILTER (copies > 1) AS repeated_records, count(*) FILTER (months > 1) AS cross_month_records,
    max(copies) AS max_copies
FROM records
GROUP BY siteseq
