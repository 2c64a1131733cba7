SELECT *, pair_orders * (SELECT count(DISTINCT order_id) FROM {{order_products}}) / (orders_a * orders_b) AS lift
FROM {{shared_orders}}
WHERE pair_orders >= 3
