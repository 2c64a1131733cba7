-- Every pair of products that meet in an order.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders FROM {{order_products}}
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.product_orders AS orders_a, b.product_orders AS orders_b
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
