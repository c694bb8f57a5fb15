SELECT shopping_id, transaction_date, sum(copies)::BIGINT AS stored_rows, count(*) AS distinct_rows,
    count(*) FILTER (copies > 1) AS repeated_rows, min(copies) AS full_loads
FROM (SELECT *, count(*) AS copies FROM activity_history GROUP BY ALL)
GROUP BY shopping_id, transaction_date
HAVING repeated_rows > 0
