-- The monthly activity rows under the category table with all pending edits applied.
WITH edited AS {{category_upsert}}
SELECT * FROM (
    WITH item_categories AS (SELECT * FROM edited)
    SELECT * FROM {{monthly_activity}}
)
