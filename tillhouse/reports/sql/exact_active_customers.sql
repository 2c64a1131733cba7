-- The numbers that approx_active_customers estimates.
SELECT DISTINCT store_id, order_date, count(*) OVER recent AS window_lines,
       count(DISTINCT customer_id) OVER recent AS customers
FROM {{dated_sales}}
WHERE store_id IS NOT NULL AND customer_id IS NOT NULL
WINDOW recent AS (PARTITION BY store_id ORDER BY order_date RANGE INTERVAL 29 DAY PRECEDING)
