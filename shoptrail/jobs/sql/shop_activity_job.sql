SELECT DISTINCT * EXCLUDE (yyyymm) FROM {{monthly_activity}}
