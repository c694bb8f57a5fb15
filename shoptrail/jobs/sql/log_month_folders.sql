SELECT maid, info.siteseq AS siteseq, userid, custid, "timestamp", logtype, custom, yyyymm
FROM shop_logs
WHERE yyyymm = 201906
