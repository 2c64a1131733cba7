SELECT year(order_date)::INT AS sales_year, count(*) AS row_count,
       coalesce(sum(sale), 0)::DECIMAL(20, 2) AS total_sales,
       min(transaction_id) AS min_transaction_id, max(transaction_id) AS max_transaction_id
FROM sales_fact LEFT JOIN date_dimension USING (date_id)
GROUP BY ALL
