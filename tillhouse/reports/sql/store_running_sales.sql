WITH store_days AS (
    SELECT store_id, unnest((SELECT list(DISTINCT order_date) FROM date_dimension WHERE order_date IS NOT NULL)) AS order_date
    FROM store_dimension
), daily AS (
    SELECT store_id, order_date, coalesce(sum(sale), 0)::DECIMAL(20, 2) AS daily_sales
    FROM store_days LEFT JOIN {{dated_sales}} USING (store_id, order_date)
    GROUP BY ALL
)
SELECT *,
       sum(daily_sales) OVER (
           PARTITION BY store_id ORDER BY order_date RANGE INTERVAL 6 DAY PRECEDING
       )::DECIMAL(20, 2) AS seven_day_sales,
       sum(daily_sales) OVER (
           PARTITION BY store_id, year(order_date) ORDER BY order_date
       )::DECIMAL(20, 2) AS year_to_date_sales
FROM daily
