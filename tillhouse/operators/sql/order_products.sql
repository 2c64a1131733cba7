-- Each product of each order once.
SELECT DISTINCT order_id, product_id
FROM sales_fact
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
