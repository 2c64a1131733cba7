WITH sales AS (
    SELECT supplier_id, supplier_name, year(order_date)::INT AS sales_year,
           quarter(order_date)::INT AS sales_quarter, month(order_date)::INT AS sales_month, sale
    FROM sales_fact JOIN date_dimension USING (date_id) JOIN supplier_dimension USING (supplier_id)
)
SELECT * EXCLUDE (sale), sum(sale)::DECIMAL(20, 2) AS total_sales
FROM sales
GROUP BY ROLLUP (supplier_id, supplier_name, sales_year, sales_quarter, sales_month)
HAVING count(*) > 0
