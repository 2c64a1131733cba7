SELECT grouping(store_id, supplier_id, gender, sales_year)::INT AS grouping_level,
       store_id, supplier_id, gender, sales_year, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, coalesce(sum(sale), 0)::DECIMAL(20, 2) AS total_sales
FROM (
    SELECT *, year(order_date)::INT AS sales_year
    FROM sales_fact LEFT JOIN date_dimension USING (date_id) LEFT JOIN customer_dimension USING (customer_id)
)
GROUP BY CUBE (store_id, supplier_id, gender, sales_year)
HAVING count(*) > 0
