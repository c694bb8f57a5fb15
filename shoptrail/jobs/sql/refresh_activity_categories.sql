SELECT user_id, shopping_id, transaction_date, transaction_time, log_type, filings.intg_id, item_code,
    filings.* EXCLUDE (shopping_id, item_code, intg_id)
FROM activity_history JOIN item_categories AS filings USING (shopping_id, item_code)
UNION
SELECT * FROM activity_history ANTI JOIN item_categories USING (shopping_id, item_code)
