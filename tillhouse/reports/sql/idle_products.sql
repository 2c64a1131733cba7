WITH purchases AS (SELECT * FROM {{dated_sales}} WHERE sale > 0)
SELECT *, ((SELECT max(order_date) FROM purchases) - last_sale_date)::INT AS idle_days
FROM (
    SELECT product_id, product_name, max(order_date) AS last_sale_date
    FROM product_dimension LEFT JOIN purchases USING (product_id)
    GROUP BY ALL
)
WHERE idle_days IS NULL OR idle_days >= 90
