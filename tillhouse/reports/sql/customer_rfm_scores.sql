SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
           count(DISTINCT order_id) AS order_count, coalesce(sum(sale), 0)::DECIMAL(20, 2) AS total_sales
    FROM {{dated_sales}} JOIN customer_dimension USING (customer_id)
    GROUP BY customer_id
)
