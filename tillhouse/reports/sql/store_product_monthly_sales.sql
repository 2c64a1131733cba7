SELECT store_id, product_id, month(order_date)::INT AS sales_month,
       sum(sale)::DECIMAL(20, 2) AS store_product_monthly_sales
FROM sales_fact JOIN date_dimension USING (date_id) JOIN store_dimension USING (store_id)
JOIN product_dimension USING (product_id)
WHERE store_name = 'Tech Haven' AND product_id = 101
GROUP BY ALL
