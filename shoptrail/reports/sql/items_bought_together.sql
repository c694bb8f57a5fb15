WITH lines AS {{basket_lines}}
SELECT item.shopping_id, item.item_code,
    row_number() OVER (
        PARTITION BY item.shopping_id, item.item_code ORDER BY count(*) DESC, other.item_code)::INT AS place,
    other.item_code AS other_code, count(*) AS baskets_together, baskets_together / item.item_baskets AS confidence,
    confidence / (other.item_baskets / item.shop_baskets) AS lift
FROM lines AS item JOIN lines AS other ON other.basket = item.basket AND other.item_code <> item.item_code
GROUP BY item.shopping_id, item.item_code, other.item_code, item.item_baskets, other.item_baskets, item.shop_baskets
HAVING baskets_together >= 2
QUALIFY place <= 5
