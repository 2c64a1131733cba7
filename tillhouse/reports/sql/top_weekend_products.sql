SELECT product_id, product_name, count(*) AS weekend_sales_count
FROM {{dated_sales}} JOIN product_dimension USING (product_id)
WHERE isodow(order_date) >= 6
GROUP BY ALL
ORDER BY weekend_sales_count DESC, product_id
LIMIT 5
