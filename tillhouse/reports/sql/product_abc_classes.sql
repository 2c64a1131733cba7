WITH totals AS (
    SELECT product_id, sum(sale)::DECIMAL(20, 2) AS total_sales
    FROM {{dated_sales}} JOIN product_dimension USING (product_id)
    WHERE year(order_date) = 2019
    GROUP BY product_id
    HAVING total_sales > 0
)
SELECT *, row_number() OVER ranking AS sales_rank, (sum(total_sales) OVER ranking)::DECIMAL(20, 2) AS cumulative_sales,
       CASE WHEN cumulative_sales - total_sales < 0.8 * sum(total_sales) OVER () THEN 'A'
            WHEN cumulative_sales - total_sales < 0.95 * sum(total_sales) OVER () THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM totals
WINDOW ranking AS (ORDER BY total_sales DESC, product_id)
