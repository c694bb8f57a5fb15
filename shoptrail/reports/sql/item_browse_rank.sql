WITH RECURSIVE edges AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY shopping_id, source) AS share FROM {{browse_steps}}
),
nodes AS (
    SELECT shopping_id, item_code, NOT bool_or(item_code = source) AS is_dangling,
        count(*) OVER (PARTITION BY shopping_id) AS n
    FROM (SELECT shopping_id, source, unnest([source, target]) AS item_code FROM edges)
    GROUP BY shopping_id, item_code
),
ranks AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, shopping_id, item_code, is_dangling, n,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(is_dangling::INT * score) OVER (PARTITION BY shopping_id) / n)
    FROM ranks
    LEFT JOIN (
        SELECT edges.shopping_id, target AS item_code, sum(score * share) AS inflow
        FROM ranks JOIN edges ON edges.shopping_id = ranks.shopping_id AND source = ranks.item_code
        GROUP BY ALL
    ) USING (shopping_id, item_code)
    WHERE iteration < 20
)
SELECT shopping_id, item_code, score FROM ranks WHERE iteration = 20
