SELECT log_format, maid, siteseq, userid, "timestamp", logtype, productCode, productName
FROM {{selected_logs}}
