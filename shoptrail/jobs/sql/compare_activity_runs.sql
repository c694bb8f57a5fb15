WITH expected AS {{shop_activity_job}},
actual AS (SELECT * EXCLUDE (yyyymm) FROM {{edited_monthly_activity}})
SELECT 'added' AS difference, * FROM (SELECT * FROM actual EXCEPT SELECT * FROM expected)
UNION ALL
SELECT 'removed', * FROM (SELECT * FROM expected EXCEPT SELECT * FROM actual)
