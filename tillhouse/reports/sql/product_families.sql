WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM {{shared_orders}}
    WHERE pair_orders >= 2 AND 20 * pair_orders >= orders_a + orders_b - pair_orders
), reached(product_id, origin) AS (
    -- Only a product without a lower neighbour can be the lowest of its family.
    SELECT product_id, product_id FROM {{order_products}}
    WHERE product_id NOT IN (SELECT product_id FROM links WHERE neighbour < product_id)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_id) WHERE neighbour > origin
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id
