-- Activity rows with their date, and their date and time, where these are valid.
SELECT *,
    CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d')
        THEN TRY_CAST(transaction_date AS DATE) END AS event_date,
    CASE WHEN regexp_full_match(transaction_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN event_date + TRY_CAST(transaction_time AS TIME) END AS event_at
FROM activity_history
