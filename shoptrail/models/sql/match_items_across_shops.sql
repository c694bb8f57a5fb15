WITH items AS (
    SELECT shopping_id, item_code, min(intg_id) AS intg_id,
        list_distinct(regexp_extract_all(
            translate(min(item_name), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^ \t\r\n]+')) AS words
    FROM item_categories
    WHERE shopping_id IS NOT NULL AND item_code IS NOT NULL
    GROUP BY shopping_id, item_code
),
words AS (SELECT shopping_id, item_code, intg_id, len(words) AS size, unnest(words) AS word FROM items)
SELECT item.shopping_id, item.item_code, other.shopping_id AS match_shopping_id, other.item_code AS match_item_code,
    other.intg_id, count(*) / (any_value(item.size + other.size) - count(*)) AS similarity
FROM words AS item JOIN words AS other ON other.word = item.word AND other.shopping_id <> item.shopping_id
WHERE item.intg_id IS NULL AND other.intg_id IS NOT NULL
GROUP BY ALL
HAVING similarity >= 0.8
