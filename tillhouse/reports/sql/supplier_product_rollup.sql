SELECT product_id, product_name, month(order_date)::INT AS sales_month, sum(sale)::DECIMAL(20, 2) AS total_sales
FROM {{dated_sales}} JOIN product_dimension USING (product_id) JOIN supplier_dimension USING (supplier_id)
WHERE supplier_name = 'DJI' AND year(order_date) = 2019
GROUP BY product_id, ROLLUP (product_name, sales_month)
