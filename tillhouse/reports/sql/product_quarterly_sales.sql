SELECT product_id, product_name,
       sum(if(quarter(order_date) = 1, sale, 0))::DECIMAL(20, 2) AS q1_sales,
       sum(if(quarter(order_date) = 2, sale, 0))::DECIMAL(20, 2) AS q2_sales,
       sum(if(quarter(order_date) = 3, sale, 0))::DECIMAL(20, 2) AS q3_sales,
       sum(if(quarter(order_date) = 4, sale, 0))::DECIMAL(20, 2) AS q4_sales,
       sum(sale)::DECIMAL(20, 2) AS total_yearly_sales
FROM {{dated_sales}} JOIN product_dimension USING (product_id)
WHERE year(order_date) = 2019
GROUP BY ALL
