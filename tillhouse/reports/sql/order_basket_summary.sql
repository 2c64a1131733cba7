SELECT order_id, count(transaction_id) AS line_count, count(DISTINCT product_id) AS product_count,
       count(DISTINCT store_id) AS store_count, coalesce(sum(sale), 0)::DECIMAL(20, 2) AS order_total,
       first(product_id ORDER BY product_total DESC, product_id) FILTER (product_id IS NOT NULL) AS top_product_id
FROM order_dimension
LEFT JOIN (
    SELECT *, sum(coalesce(sale, 0)) OVER (PARTITION BY order_id, product_id) AS product_total FROM sales_fact
) USING (order_id)
GROUP BY order_id
