-- The numbers that approx_supplier_customers estimates.
SELECT CASE grouping(supplier_id, sales_year, sales_month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'supplier' ELSE 'all'
       END AS grain,
       supplier_id, sales_year, sales_month, count(*) AS line_count, count(DISTINCT customer_id) AS customers
FROM (SELECT *, year(order_date) AS sales_year, month(order_date) AS sales_month FROM {{dated_sales}})
WHERE supplier_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY ROLLUP (supplier_id, sales_year, sales_month)
HAVING count(*) > 0
