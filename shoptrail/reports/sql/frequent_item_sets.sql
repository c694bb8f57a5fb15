WITH RECURSIVE lines AS {{basket_lines}},
subsets AS (
    SELECT shopping_id, shop_baskets, basket, [item_code] AS codes FROM lines
    UNION ALL
    SELECT subsets.* REPLACE (list_append(codes, item_code) AS codes)
    FROM subsets JOIN lines USING (basket)
    WHERE item_code > codes[-1] AND len(codes) < 4
)
SELECT shopping_id, codes[1] AS item_1, codes[2] AS item_2, codes[3] AS item_3, codes[4] AS item_4,
    len(codes)::INT AS set_size, count(*) AS baskets, baskets / shop_baskets AS support
FROM subsets
WHERE len(codes) > 1
GROUP BY shopping_id, shop_baskets, codes
HAVING baskets >= 2
