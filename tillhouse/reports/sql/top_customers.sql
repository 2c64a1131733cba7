SELECT customer_id, customer_name, count(DISTINCT product_id) AS unique_products_purchased,
       sum(sale)::DECIMAL(20, 2) AS total_sales
FROM {{dated_sales}} JOIN customer_dimension USING (customer_id)
WHERE year(order_date) = 2019
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST, unique_products_purchased DESC, customer_id
LIMIT 5
