SELECT siteseq, substring(full_id, 1, 100) AS user_id, count(DISTINCT full_id) AS full_ids,
    count(*) AS log_rows, max(length(full_id))::INT AS longest_id
FROM (SELECT info.siteseq AS siteseq, coalesce(userid, maid) AS full_id FROM shop_logs)
GROUP BY ALL
HAVING full_ids > 1
