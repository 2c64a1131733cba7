SELECT store_id, product_id, sum(sale)::DECIMAL(20, 2) AS store_total
FROM sales_fact JOIN store_dimension USING (store_id) JOIN product_dimension USING (product_id)
GROUP BY ALL
