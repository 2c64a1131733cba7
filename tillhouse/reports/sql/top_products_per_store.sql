SELECT store_id, sales_year,
       row_number() OVER (PARTITION BY store_id, sales_year ORDER BY total_sales DESC, product_id)::INT AS sales_rank,
       product_id, product_name, total_sales,
       total_sales::DOUBLE / nullif(sum(total_sales) OVER (PARTITION BY store_id, sales_year), 0)::DOUBLE AS sales_share
FROM (
    SELECT store_id, year(order_date)::INT AS sales_year, product_id, product_name,
           coalesce(sum(sale), 0)::DECIMAL(20, 2) AS total_sales
    FROM {{dated_sales}} JOIN store_dimension USING (store_id) JOIN product_dimension USING (product_id)
    GROUP BY ALL
)
QUALIFY sales_rank <= 5
