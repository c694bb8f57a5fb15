SELECT *, count(*) AS copies FROM activity_history GROUP BY ALL
